"""Ready-to-run streaming jobs over the tables stored under ``base_dir``.

Each job processes everything that has arrived (``availableNow``), keeps its
progress under ``out_dir`` (a fresh folder below the checkpoint root when not
given) and returns the stored result. Running the same job again with the
same ``out_dir`` resumes from the checkpoint: only new files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S
from ledgerlens.plans.loading import new_run_dir
from ledgerlens.sources import store
from ledgerlens.sources.tables import load_star, table_path
from ledgerlens.streaming import feed as SF
from ledgerlens.streaming import marts as SM
from ledgerlens.streaming.sources import read_stream

MONTHLY_KPIS_SCHEMA = "annee int, mois int, total_credits_eur double, total_debits_eur double"


def _latest_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    df = store.read_version(spark, root)
    return df if df is not None else spark.createDataFrame([], schema)


def run_stream_load_transaction_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    root = out_dir or new_run_dir(spark, "stream_load_transaction_feed")
    feed = read_stream(spark, table_path(base_dir, "transaction_feed"), S.FEED, max_files_per_trigger)
    SF.stream_load_feed(feed, f"{root}/loaded", f"{root}/quarantine", f"{root}/_checkpoint")
    return store.read_batches(spark, f"{root}/loaded", S.LOADED_FEED)


def run_stream_feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Load what has arrived of the feed; returns the invalid lines, once each."""
    root = out_dir or new_run_dir(spark, "stream_feed_quarantine")
    run_stream_load_transaction_feed(spark, base_dir, root, max_files_per_trigger)
    return store.read_batches(spark, f"{root}/quarantine", S.QUARANTINE)


def run_stream_upsert_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    root = out_dir or new_run_dir(spark, "stream_upsert_transactions")
    feed = read_stream(spark, table_path(base_dir, "transaction_feed"), S.FEED, max_files_per_trigger)
    SF.stream_upsert(load_star(spark, base_dir).transactions, feed, f"{root}/transactions", f"{root}/_checkpoint")
    return store.read_version(spark, f"{root}/transactions", S.TRANSACTIONS)


def _transactions_stream(spark, base_dir, max_files_per_trigger):
    return read_stream(spark, table_path(base_dir, "transactions"), S.TRANSACTIONS, max_files_per_trigger)


def run_stream_portfolio_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    root = out_dir or new_run_dir(spark, "stream_portfolio_snapshot")
    SM.stream_portfolio_snapshot(_transactions_stream(spark, base_dir, max_files_per_trigger),
                                 f"{root}/partials", f"{root}/_checkpoint")
    schema = SM.snapshot_partials(spark.createDataFrame([], S.TRANSACTIONS)).schema
    return SM.snapshot_from_partials(store.read_merged(spark, f"{root}/partials", schema))


def run_stream_monthly_kpis(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    root = out_dir or new_run_dir(spark, "stream_monthly_kpis")
    SM.stream_monthly_kpis(_transactions_stream(spark, base_dir, max_files_per_trigger),
                           load_star(spark, base_dir).temps, f"{root}/mart", f"{root}/_checkpoint")
    return _latest_or_empty(spark, f"{root}/mart", MONTHLY_KPIS_SCHEMA)


def run_stream_client_risk(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    root = out_dir or new_run_dir(spark, "stream_client_risk")
    SM.stream_client_risk(_transactions_stream(spark, base_dir, max_files_per_trigger),
                          load_star(spark, base_dir).clients, f"{root}/mart", f"{root}/_checkpoint")
    return store.read_merged(spark, f"{root}/mart", S.CLIENT_RISK)


def run_stream_default_rates(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    root = out_dir or new_run_dir(spark, "stream_default_rates")
    star = load_star(spark, base_dir)
    SM.stream_default_rates(_transactions_stream(spark, base_dir, max_files_per_trigger),
                            f"{root}/partials", f"{root}/_checkpoint")
    schema = SM.default_rate_partials(spark.createDataFrame([], S.TRANSACTIONS)).schema
    return SM.default_rates_from_partials(store.read_merged(spark, f"{root}/partials", schema), star.clients, star.produits)
