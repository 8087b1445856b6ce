"""Laws the reports must satisfy together, and invariance of results under
a different partitioning of the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import scale_dir, spark_rows
from ledgerlens.operators import feed as FD
from ledgerlens.operators import portfolio, quality
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import load_star, read_feed

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_sums_to_total(spark, scale):
    base = scale_dir(scale)
    total = jobs.run_kpi_summary(spark, base).first()["ca_total"]
    for job in (jobs.run_revenue_by_branch, jobs.run_revenue_by_product):
        s = job(spark, base).agg(F.sum("montant_eur")).first()[0] or 0.0
        assert abs(s - total) <= 0.005 + 1e-9 * abs(total)
    by_year = jobs.run_revenue_by_segment_and_year(spark, base).agg(F.sum("ca_eur")).first()[0] or 0.0
    assert abs(by_year - total) <= 0.005 + 1e-9 * abs(total)


@pytest.mark.parametrize("scale", SCALES)
def test_counts_add_up(spark, scale):
    base = scale_dir(scale)
    kpi = jobs.run_kpi_summary(spark, base).first()
    assert jobs.run_clients_by_segment(spark, base).agg(F.sum("nb_clients")).first()[0] == kpi["nb_clients"]
    assert jobs.run_branch_kpis(spark, base).agg(F.sum("nb_transactions")).first()[0] == kpi["nb_transactions"]
    shares = jobs.run_segment_share(spark, base).agg(F.sum("share_pct")).first()[0]
    assert abs(shares - 100.0) < 1e-9
    scored = jobs.run_client_risk_scores(spark, base)
    assert jobs.run_risk_band_counts(spark, base).agg(F.sum("nb_clients")).first()[0] == scored.count()
    lo, hi = scored.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 0.0 <= lo <= hi <= 100.0


@pytest.mark.parametrize("scale", SCALES)
def test_orphans_and_joined_rows_partition_the_fact_table(spark, scale):
    base = scale_dir(scale)
    star = load_star(spark, base)
    joined = star.transactions.join(star.clients.select("client_id"), "client_id").join(
        star.produits.select("produit"), "produit").join(star.agences, "agence").join(
        star.temps.select("date_transaction"), "date_transaction")
    assert jobs.run_orphan_transactions(spark, base).count() + joined.count() == star.transactions.count()


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_and_loaded_lines_partition_distinct_lines(spark, scale, scratch):
    from ledgerlens.plans import loading

    base = scale_dir(scale)
    loaded = loading.run_load_transaction_feed(spark, base, out_dir=scratch)
    quarantined = loading.run_feed_quarantine(spark, base, out_dir=scratch)
    distinct = read_feed(spark, base).select("source_file", "line_no").distinct()
    keys = loaded.select("source_file", "line_no").unionByName(quarantined.select("source_file", "line_no"))
    assert keys.count() == distinct.count() == keys.distinct().count()
    # Running the load again adds nothing.
    again = loading.run_load_transaction_feed(spark, base, out_dir=scratch)
    assert again.count() == loaded.count()


def test_restart_after_a_stop_mid_load(spark, scratch):
    """A batch folder left without its commit marker is ignored and the next
    run loads those lines exactly once."""
    from ledgerlens.plans import loading
    from ledgerlens.sources import store

    base = scale_dir("odd")
    feed = read_feed(spark, base)
    parsed = FD.parse_lines(FD.distinct_lines(feed))
    # A stop after half a batch was written: data files but no _SUCCESS.
    half = FD.valid_lines(parsed).limit(100)
    half.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/loaded/batch=00000001")
    assert store.committed_batches(spark, f"{scratch}/loaded") == []
    loaded = loading.run_load_transaction_feed(spark, base, out_dir=scratch)
    assert loaded.count() == FD.valid_lines(parsed).count()
    assert loaded.select("source_file", "line_no").distinct().count() == loaded.count()


@pytest.mark.parametrize("job", [jobs.run_kpi_summary, jobs.run_segment_detail, jobs.run_client_risk,
                                 jobs.run_default_rates, jobs.run_transaction_id_conflicts],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job, scratch):
    base = scale_dir("odd")
    star = load_star(spark, base)
    target = f"{scratch}/tables"
    for name, df in (("transactions", star.transactions.repartition(7, "transaction_id")),
                     ("client_profiles", star.clients), ("produits", star.produits),
                     ("agences", star.agences), ("temps", star.temps)):
        df.write.parquet(f"{target}/{name}.parquet")
    assert sorted(spark_rows(job(spark, target)), key=str) == sorted(spark_rows(job(spark, base)), key=str)


def test_conflicts_and_validation_agree(spark):
    base = scale_dir("odd")
    star = load_star(spark, base)
    conflicts = quality.transaction_id_conflicts(star.transactions)
    repeated_rows = conflicts.agg(F.sum("n_rows")).first()[0]
    ids_once = star.transactions.groupBy("transaction_id").count().where("count = 1").count()
    assert repeated_rows + ids_once == star.transactions.count()
    rules = dict((r[0], r[1]) for r in jobs.run_validate_transactions(spark, base).collect())
    orphans = jobs.run_orphan_transactions(spark, base)
    assert rules["unknown_branch"] == orphans.where("missing_branch").count()
    assert rules["date_outside_calendar"] == orphans.where("missing_date").count()
    assert rules["null_client"] + rules["unknown_client"] == orphans.where("missing_client").count()
    assert jobs.run_risk_counts(spark, base).first()[0] == \
        jobs.run_kpi_summary(spark, base).first()[0]


def test_row_counts_isolate_a_failing_table(spark, scratch):
    import os

    base = scale_dir("sf0.001")
    # A made-up corrupt table file next to a readable one.
    os.makedirs(f"{scratch}/t", exist_ok=True)
    with open(f"{scratch}/t/broken.parquet", "w") as fh:
        fh.write("not parquet")
    spark.read.parquet(f"{base}/agences.parquet").write.parquet(f"{scratch}/t/agences.parquet")
    got = {r[0]: (r[1], r[2]) for r in quality.table_row_counts(
        spark, f"{scratch}/t", ("agences", "missing_table", "broken")).collect()}
    assert got["agences"] == (46, None)
    assert got["missing_table"][0] is None and got["missing_table"][1]
    assert got["broken"][0] is None and got["broken"][1]
