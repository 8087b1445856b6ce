"""Jobs that write tables: feed loading, quarantine, merging the feed into
the transactions table and rebuilding the calendar.

Each job is restartable. Loaded lines and quarantined lines are append
tables made of committed batch folders; a rerun skips every line already in
a committed batch, so a stop at any point neither loses nor repeats a line.
Whole-table results (the merged transactions, the calendar) are written as
new committed versions, so a failed run leaves the previous version readable.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S
from ledgerlens.operators import feed as FD
from ledgerlens.operators import marts
from ledgerlens.session import work_dir
from ledgerlens.sources import store
from ledgerlens.sources.tables import load_star, read_feed


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return work_dir(spark, "ledgerlens", job, f"run-{uuid.uuid4().hex[:12]}")


def load_feed(feed: DataFrame, table_root: str, quarantine_root: str) -> None:
    """Append the feed lines not yet loaded: valid lines, typed, to the
    loaded table and invalid lines to the quarantine table.

    Lines already in a committed batch of either table are skipped, so
    running again, or after a stop, adds each line exactly once. The new
    lines are persisted once and both writes read that same set; a lost
    cached block is recomputed from the same inputs (the committed batches
    are listed once, before the writes), so it yields the same lines.
    """
    spark = feed.sparkSession
    parsed = FD.parse_lines(FD.distinct_lines(feed))
    done = (
        store.read_batches(spark, table_root, S.LOADED_FEED).select(*FD.LINE_KEY)
        .unionByName(store.read_batches(spark, quarantine_root, S.QUARANTINE).select(*FD.LINE_KEY))
    )
    fresh = parsed.join(done, list(FD.LINE_KEY), "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_batch(FD.quarantined_lines(fresh), quarantine_root, store.next_batch_number(spark, quarantine_root))
        store.write_batch(FD.valid_lines(fresh), table_root, store.next_batch_number(spark, table_root))
    finally:
        fresh.unpersist()


def run_load_transaction_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landing feed stored under ``base_dir``; returns every loaded line."""
    root = out_dir or new_run_dir(spark, "load_transaction_feed")
    load_feed(read_feed(spark, base_dir), f"{root}/loaded", f"{root}/quarantine")
    return store.read_batches(spark, f"{root}/loaded", S.LOADED_FEED)


def run_feed_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the landing feed; returns the quarantined lines with their reason."""
    root = out_dir or new_run_dir(spark, "feed_quarantine")
    load_feed(read_feed(spark, base_dir), f"{root}/loaded", f"{root}/quarantine")
    return store.read_batches(spark, f"{root}/quarantine", S.QUARANTINE)


def merged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions table with the valid feed lines merged in."""
    valid = FD.valid_lines(FD.parse_lines(FD.distinct_lines(read_feed(spark, base_dir))))
    return FD.upsert_transactions(load_star(spark, base_dir).transactions, valid)


def run_upsert_transactions_from_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged transactions table as a new version; returns it."""
    root = out_dir or new_run_dir(spark, "upsert_transactions_from_feed")
    store.write_version(merged_transactions(spark, base_dir), f"{root}/transactions")
    return store.read_version(spark, f"{root}/transactions", S.TRANSACTIONS)


def run_transaction_version_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each transaction with its period of validity as a
    new version of the history table; returns it."""
    root = out_dir or new_run_dir(spark, "transaction_version_history")
    # Sorting an id's lines and finding its first both read the valid lines.
    FD.valid_lines(FD.parse_lines(FD.distinct_lines(read_feed(spark, base_dir)))).write.parquet(path := work_dir(spark, "valid-lines", uuid.uuid4().hex))
    valid = spark.read.parquet(path)
    store.write_version(FD.version_history(load_star(spark, base_dir).transactions, valid), f"{root}/history")
    return store.read_version(spark, f"{root}/history")


def run_build_calendar(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar derived from the transaction dates; returns it."""
    root = out_dir or new_run_dir(spark, "build_calendar")
    store.write_version(marts.build_calendar(load_star(spark, base_dir).transactions), f"{root}/temps")
    return store.read_version(spark, f"{root}/temps", S.TEMPS)
