"""CSV exports read back to the selected rows; publishing, incremental
refresh, parameterised SQL and the report entry points."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, scale_dir, spark_rows
from ledgerlens.operators import enrich, marts, risk
from ledgerlens.operators.selection import Selection
from ledgerlens.plans import publish, reports, sql
from ledgerlens.plans.jobs import run_active_client_risk, run_enrich_transactions, run_kpi_summary
from ledgerlens.schema import FEED as S_FEED
from ledgerlens.sources import csv_export, store
from ledgerlens.sources.csv_export import read_csv, write_csv
from ledgerlens.sources.tables import load_star


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transactions_csv_round_trip(spark, scratch, scale):
    base = scale_dir(scale)
    back = reports.run_export_transactions_csv(spark, base, out_dir=scratch)
    assert_same(back, duck(base), enrich.ENRICHED_TRANSACTIONS_SQL)
    names = os.listdir(scratch)
    assert any(n.startswith("transactions_2019_2024") for n in names), names


def test_client_risk_csv_round_trip(spark, scratch):
    base = scale_dir("odd")
    back = reports.run_export_client_risk_csv(spark, base, out_dir=scratch)
    assert_same(back, duck(base), risk.ACTIVE_CLIENT_RISK_SQL)


def test_client_risk_csv_skipped_when_empty(spark, scratch):
    base = scale_dir("sf0.001")
    back = reports.run_export_client_risk_csv(spark, base, Selection(year_min=2030, year_max=2030), out_dir=scratch)
    assert back.count() == 0
    assert os.listdir(scratch) == []


def test_publish_marts(spark, scratch):
    base = scale_dir("odd")
    counts = publish.run_publish_marts(spark, base, warehouse=scratch)
    assert_same(counts, duck(base), publish.PUBLISH_MARTS_SQL)
    again = publish.run_publish_marts(spark, base, warehouse=scratch)
    assert sorted(spark_rows(again)) == sorted(spark_rows(counts))
    assert_same(publish.read_mart(spark, scratch, "client_risk"), duck(base), marts.CLIENT_RISK_SQL)


def test_incremental_refresh_equals_full_recompute(spark, scratch):
    base = scale_dir("odd")
    refreshed = publish.run_incremental_client_risk_refresh(spark, base, warehouse=scratch)
    assert_same(refreshed, duck(base), publish.INCREMENTAL_CLIENT_RISK_REFRESH_SQL)
    rerun = publish.run_incremental_client_risk_refresh(spark, base, warehouse=scratch)
    assert_same(rerun, duck(base), publish.INCREMENTAL_CLIENT_RISK_REFRESH_SQL)


def test_parameterized_query(spark):
    base = scale_dir("sf0.01")
    assert_same(sql.run_parameterized_query(spark, base), duck(base), sql.PARAMETERIZED_QUERY_SQL)
    one = sql.run_parameterized_query(spark, base, params={"segments": ["Premium"], "year_min": 2020, "year_max": 2020})
    expected = sql.PARAMETERIZED_QUERY_SQL.replace("WHERE", "WHERE c.segment_client = 'Premium' AND").replace(
        "(SELECT MIN(annee) FROM temps) AND (SELECT MAX(annee) FROM temps)", "2020 AND 2020")
    assert_same(one, duck(base), expected)


def test_parameters_are_bound_not_pasted(spark):
    base = scale_dir("sf0.001")
    # A made-up hostile segment value: it must be compared as text, not run.
    hostile = {"segments": ["x') OR 1=1 --"], "year_min": 2019, "year_max": 2024}
    assert sql.run_parameterized_query(spark, base, params=hostile).count() == 0


def test_reports_are_stored(spark, scratch):
    base = scale_dir("sf0.001")

    def stored(run, folder):
        rows = run(spark, base, out_dir=os.path.join(scratch, folder)).collect()
        assert all(row.path.removeprefix("file:").startswith(os.path.join(scratch, folder)) for row in rows)
        tables = {row.output: spark.read.parquet(row.path) for row in rows if not row.output.endswith("_csv")}
        counts = {row.output: row.row_count for row in rows}
        assert {name: table.count() for name, table in tables.items()}.items() <= counts.items()
        return tables, counts

    tables, ex = stored(reports.run_executive_report, "ex")
    assert ex["kpi_summary"] == 1
    assert ex["export_transactions_csv"] == run_enrich_transactions(spark, base).count()
    assert spark_rows(tables["kpi_summary"]) == spark_rows(run_kpi_summary(spark, base))
    tables, rk = stored(reports.run_risk_report, "rk")
    assert rk["risk_band_counts"] == 3
    assert rk["top_risk_clients"] == min(10, rk["client_risk_scores"])
    assert rk["export_client_risk_csv"] == run_active_client_risk(spark, base).count()
    assert tables["top_risk_table"].columns == list(reports.TOP_RISK_LABELS.values())


def test_report_tables_are_relabelled(spark):
    star = load_star(spark, scale_dir("sf0.001"))
    ex = reports.executive_report(star)
    assert ex["segment_detail_table"].columns == list(reports.SEGMENT_DETAIL_LABELS.values())
    assert ex["segment_detail_table"].count() == ex["segment_detail"].count()
    rk = reports.risk_report(star)
    assert rk["top_risk_table"].columns == list(reports.TOP_RISK_LABELS.values())
    assert [r[0] for r in rk["top_risk_table"].collect()] == [r[0] for r in rk["top_risk_clients"].collect()]


def test_refresh_removes_a_client_left_without_transactions(spark, scratch):
    import datetime as dt

    from test_golden import write_fixture

    from ledgerlens.plans.loading import merged_transactions

    base = write_fixture(spark, os.path.join(scratch, "tables"))
    # Made-up feed lines: client 4's two transactions are re-delivered under client 2.
    when = dt.datetime(2024, 1, 5, 9, 30)
    fields = [("T09", "2", "Livret", "Lyon", "2022-01-10", "12.00", "EUR", "1.000000", "12.00", "", "DEPOT",
               "Complete", "false"),
              ("T10", "2", "Carte", "Lyon", "15/11/2022", "-10,00", "EUR", "1.000000", "-10,00", "", "RETRAIT",
               "Complete", "0")]
    feed = spark.createDataFrame([("f1.csv", i + 1, when) + f for i, f in enumerate(fields)], S_FEED)
    feed.write.parquet(os.path.join(base, "transaction_feed.parquet"))
    refreshed = publish.run_incremental_client_risk_refresh(spark, base, warehouse=os.path.join(scratch, "w"))
    rows_by_client = {r[0]: r for r in refreshed.collect()}
    assert 4 not in rows_by_client
    assert rows_by_client[2][4] == 5
    star = load_star(spark, base).with_transactions(merged_transactions(spark, base))
    assert sorted(spark_rows(refreshed), key=str) == sorted(spark_rows(marts.client_risk(star)), key=str)


def test_empty_text_and_null_survive_an_export(spark, scratch):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b", c')], "id int, text string")
    write_csv(rows, f"{scratch}/export")
    assert sorted(read_csv(spark, f"{scratch}/export", rows.schema).collect()) == sorted(rows.collect())


def test_export_of_one_task_is_read_by_several(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 10)
    rows = spark.range(0, 35, numPartitions=1).withColumn("text", F.lit("two\nlines"))
    write_csv(rows, f"{scratch}/parts")
    back = read_csv(spark, f"{scratch}/parts", rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())
    assert sorted(row["count"] for row in back.groupBy(F.input_file_name()).count().collect()) == [5, 10, 10, 10]


def test_published_marts_are_queried_by_name(spark, scratch):
    counts = {row.mart: row.row_count for row in publish.run_publish_marts(spark, scale_dir("sf0.001"), scratch).collect()}
    assert spark.sql("SELECT COUNT(*) AS n FROM client_risk").first().n == counts["client_risk"] > 0


def test_correlation_of_constant_inputs_is_null(spark):
    for same, varied in (("score_credit_client", "taux_defaut_client_pct"), ("taux_defaut_client_pct", "score_credit_client")):
        rows = spark.range(0, 50, 1, 5).select(F.lit(0.1).alias(same), F.col("id").cast("double").alias(varied))
        assert risk.score_default_correlation(rows).first().pearson is None


def test_reports_hold_one_row_per_client_and_risk_class(spark):
    star = load_star(spark, scale_dir("sf0.001"))
    activity = reports.report_activity(star)
    assert activity.count() == activity.select("client_id", "categorie_risque").distinct().count()
    assert set(activity.columns) == {"client_id", "segment_client", "score_credit_client", "categorie_risque", *reports.REPORT_MEASURES}
