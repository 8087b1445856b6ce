"""The shuffled join path with hot-key salting gives the same answers as the
broadcast path, and the physical plans have the intended shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, scale_dir
from ledgerlens.operators import enrich, marts, quality
from ledgerlens.operators.joins import JoinPolicy, gather_clients, hot_keys, lookup_join
from ledgerlens.plans import jobs
from ledgerlens.sources.tables import load_star

# Never broadcast, and salt any client with at least 500 rows, one bucket per 200 rows.
SHUFFLED = JoinPolicy(broadcast_max_rows=0, hot_key_min_rows=500, rows_per_salt_bucket=200)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_client_is_detected(spark):
    star = load_star(spark, scale_dir("sf0.01"))
    hot = {row.client_id: row["_buckets"] for row in hot_keys(star.transactions, "client_id", SHUFFLED).collect()}
    top = star.transactions.where("client_id IS NOT NULL").groupBy("client_id").count().orderBy(F.desc("count")).first()
    assert hot[top["client_id"]] == -(-top["count"] // 200)


def test_tasks_add_up_few_clients_each(spark):
    rows = spark.range(0, 20_000, 1, 8).select((F.col("id") % 500).alias("client_id"), "id")
    held = gather_clients(rows).select("client_id", F.spark_partition_id().alias("task")).distinct().count()
    assert held == 500
    plan = _plan(enrich.client_activity(load_star(spark, scale_dir("sf0.001")), ("categorie_risque",), one_row_per_key=True))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert "hashpartitioning(client_id" in plan  # totals don't rely on it, so a hot client can be split


def test_hot_and_missing_keys_are_spread(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 7).alias("k"), "id")
    names = spark.createDataFrame([(7, "seven"), (8, "eight")], "k int, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(rows, names, "k", SHUFFLED, how="left")
        parts = joined.groupBy("k", F.spark_partition_id()).count().groupBy("k").count().collect()
        assert joined.count() == 4000 and all(row["count"] > 2 for row in parts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.run_enrich_transactions, enrich.ENRICHED_TRANSACTIONS_SQL),
        (jobs.run_orphan_transactions, quality.ORPHAN_TRANSACTIONS_SQL),
        (jobs.run_validate_transactions, quality.VALIDATE_TRANSACTIONS_SQL),
        (jobs.run_default_rates, marts.DEFAULT_RATES_SQL),
        (jobs.run_client_risk, marts.CLIENT_RISK_SQL),
        (jobs.run_monthly_kpis, marts.MONTHLY_KPIS_SQL),
    ],
)
def test_shuffled_salted_path_matches_sql(spark, job, sql):
    base = scale_dir("odd")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(job(spark, base, policy=SHUFFLED), duck(base), sql)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_plan_has_no_broadcast_of_clients(spark):
    star = load_star(spark, scale_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = lookup_join(star.transactions, star.clients, "client_id", SHUFFLED)
        plan = _plan(out)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert "_salt" in plan
        assert out.count() == star.transactions.join(star.clients, "client_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_dimensions_are_broadcast_and_filters_pushed(spark):
    from ledgerlens.operators.selection import Selection

    star = load_star(spark, scale_dir("sf0.01"))
    tx = enrich.enrich_transactions(star, Selection(agences=("Belclair",)), columns=("agence", "montant_eur"))
    plan = tx._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3
    text = tx._jdf.queryExecution().toString()
    assert "PushedFilters: [In(agence" in text or "EqualTo(agence" in text or "In(agence" in text


def test_scan_reads_only_needed_columns(spark):
    df = jobs.run_revenue_by_branch(spark, scale_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    fact_scan = [line for line in text.splitlines() if "transactions.parquet" in line][0]
    assert "montant_eur" in fact_scan and "statut" not in fact_scan and "devise" not in fact_scan


PLANNED = [
    jobs.run_kpi_summary, jobs.run_segment_detail, jobs.run_client_exposure, jobs.run_client_risk_scores,
    jobs.run_top_risk_clients, jobs.run_default_rate_matrix, jobs.run_validate_transactions,
    jobs.run_transaction_id_conflicts, jobs.run_feed_file_audit, jobs.run_segment_share,
]


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_unpartitioned_window(spark, job):
    plan = _plan(job(spark, scale_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    assert "SinglePartition" not in plan or "Window" not in plan


def test_year_selection_prunes_a_date_partitioned_fact_table(spark, scratch):
    from ledgerlens.operators.selection import Selection

    base = scale_dir("sf0.001")
    star = load_star(spark, base)
    star.transactions.write.partitionBy("date_transaction").parquet(f"{scratch}/transactions.parquet")
    for name, df in (("client_profiles", star.clients), ("produits", star.produits), ("agences", star.agences),
                     ("temps", star.temps)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    year = Selection(year_min=2022, year_max=2022)
    pruned = jobs.run_kpi_summary(spark, scratch, year)
    assert pruned.collect() == jobs.run_kpi_summary(spark, base, year).collect()
    assert "dynamicpruning" in _plan(pruned).lower()


@pytest.mark.parametrize("limit", [0, 1_000], ids=["shuffled", "broadcast"])
def test_semi_and_anti_join_against_small_keys(spark, limit):
    from ledgerlens.operators.joins import semi_join_small

    policy = JoinPolicy(broadcast_max_rows=limit)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n"), (4, "d")], "k bigint, v string")
    keys = spark.createDataFrame([(2,), (2,), (4,), (None,), (9,)], "k bigint")
    semi = sorted(r[1] for r in semi_join_small(df, keys, "k", policy).collect())
    anti = sorted(r[1] for r in semi_join_small(df, keys, "k", policy, how="left_anti").collect())
    assert semi == ["b", "b", "d"]
    assert anti == ["a", "n"]
