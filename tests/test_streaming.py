"""Streaming jobs end with exactly the batch result, on the stored tables
and when the input arrives as several files with a stop and restart."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck, scale_dir
from ledgerlens import schema as S
from ledgerlens.operators import feed, marts
from ledgerlens.streaming import jobs as SJ

CASES = {
    "stream_feed_quarantine": (SJ.run_stream_feed_quarantine, feed.FEED_QUARANTINE_SQL),
    "stream_load_transaction_feed": (SJ.run_stream_load_transaction_feed, feed.LOAD_TRANSACTION_FEED_SQL),
    "stream_upsert_transactions": (SJ.run_stream_upsert_transactions, feed.UPSERT_TRANSACTIONS_FROM_FEED_SQL),
    "stream_portfolio_snapshot": (SJ.run_stream_portfolio_snapshot, marts.PORTFOLIO_SNAPSHOT_SQL),
    "stream_monthly_kpis": (SJ.run_stream_monthly_kpis, marts.MONTHLY_KPIS_SQL),
    "stream_client_risk": (SJ.run_stream_client_risk, marts.CLIENT_RISK_SQL),
    "stream_default_rates": (SJ.run_stream_default_rates, marts.DEFAULT_RATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_sql(spark, name):
    job, sql = CASES[name]
    base = scale_dir("odd")
    assert_same(job(spark, base), duck(base), sql)


def _split_copy(spark, src_base: str, dst_base: str, name: str, chunks: int, first: int) -> list:
    """Write table ``name`` as ``chunks`` files; only the first ``first`` go
    into the watched folder now, the rest are returned to add later."""
    df = spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(os.path.join(src_base, f"{name}.parquet"))
    parts = df.randomSplit([1.0] * chunks, seed=7)
    target = os.path.join(dst_base, f"{name}.parquet")
    for part in parts[:first]:
        part.coalesce(1).write.mode("append").parquet(target)
    return [(part, target) for part in parts[first:]]


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_survives_restart_and_batching(spark, scratch, name):
    job, sql = CASES[name]
    src = scale_dir("odd")
    base = os.path.join(scratch, "tables")
    later = []
    streamed = "transactions"
    if name in ("stream_load_transaction_feed", "stream_feed_quarantine", "stream_upsert_transactions"):
        streamed = "transaction_feed"
    for table in S.TABLE_SCHEMAS:
        if table == streamed:
            later += _split_copy(spark, src, base, table, chunks=4, first=2)
        else:
            spark.read.parquet(os.path.join(src, f"{table}.parquet")).write.parquet(
                os.path.join(base, f"{table}.parquet"))
    out = os.path.join(scratch, "out")
    job(spark, base, out_dir=out, max_files_per_trigger=1)
    for part, target in later:
        part.coalesce(1).write.mode("append").parquet(target)
    result = job(spark, base, out_dir=out, max_files_per_trigger=1)
    assert_same(result, duck(src), sql)


def test_stream_upsert_keeps_two_versions_of_the_table(spark, scratch):
    src, base, out = scale_dir("odd"), os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    _split_copy(spark, src, base, "transaction_feed", chunks=4, first=4)
    for table in ("transactions", "client_profiles", "produits", "agences", "temps"):
        os.symlink(os.path.join(src, f"{table}.parquet"), os.path.join(base, f"{table}.parquet"))
    result = SJ.run_stream_upsert_transactions(spark, base, out, max_files_per_trigger=1)
    assert sorted(os.listdir(os.path.join(out, "transactions"))) == ["v=00000003", "v=00000004"]
    assert_same(result, duck(src), feed.UPSERT_TRANSACTIONS_FROM_FEED_SQL)


def test_stream_upsert_without_lines_keeps_the_transactions(spark, scratch):
    src, base = scale_dir("odd"), os.path.join(scratch, "tables")
    os.makedirs(os.path.join(base, "transaction_feed.parquet"))
    os.symlink(os.path.join(src, "transactions.parquet"), os.path.join(base, "transactions.parquet"))
    spark.createDataFrame([], S.CLIENTS).write.parquet(os.path.join(base, "client_profiles.parquet"))
    for table in ("produits", "agences", "temps"):
        os.symlink(os.path.join(src, f"{table}.parquet"), os.path.join(base, f"{table}.parquet"))
    result = SJ.run_stream_upsert_transactions(spark, base, os.path.join(scratch, "out"))
    assert_same(result, duck(src), "SELECT DISTINCT * FROM transactions")
