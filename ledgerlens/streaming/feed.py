"""Loading and merging the landing feed continuously as files arrive.

Repeated deliveries are removed by Spark's streaming ``dropDuplicates`` on
(source_file, line_no): the keys already seen live in the checkpointed state
store, so a line delivered again in any later batch is dropped, and a line
is never dropped for arriving late (no watermark). A batch replayed after a
stop rewrites its own folder, so nothing is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema as S
from ledgerlens.operators import feed as FD
from ledgerlens.schema import TRANSACTION_COLUMNS
from ledgerlens.sources import store
from ledgerlens.streaming.sources import run_to_completion


def stream_load_feed(feed: DataFrame, table_root: str, quarantine_root: str, checkpoint: str) -> None:
    """Parse and validate arriving lines; append valid lines to the loaded
    table and invalid ones to the quarantine table, batch by batch."""
    lines = feed.dropDuplicates(list(FD.LINE_KEY))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse_lines(batch).persist()
        store.write_batch(FD.quarantined_lines(parsed), quarantine_root, batch_id + 1)
        store.write_batch(FD.valid_lines(parsed), table_root, batch_id + 1)
        parsed.unpersist()

    run_to_completion(lines.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


ORDER_COLUMNS = ("received_at", "source_file", "line_no")


def stream_upsert(transactions: DataFrame, feed: DataFrame, table_root: str, checkpoint: str) -> None:
    """Merge arriving valid lines into the merged transactions table so each fed id
    holds its latest delivered version. The table starts from ``transactions``, exact
    repeats kept once.

    The latest line per id is a streaming max over (received_at,
    source_file, line_no) kept in state, so a line older than one already
    merged never wins, whatever the batch it arrives in, and a repeated
    delivery (an equal line) changes nothing. Each batch writes a new version of the
    whole table, numbered by the batch, so batches should be large: a trigger of
    minutes or hours rather than seconds. Of the versions that a run writes, the two
    latest stay, for readers of the one before and for a batch that is replayed.
    """
    spark = transactions.sparkSession
    valid = FD.valid_lines(FD.parse_lines(feed))
    fields = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    latest = valid.groupBy("transaction_id").agg(F.max(F.struct(F.struct(*ORDER_COLUMNS), *fields)).alias("_best"))
    written = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("transaction_id", *[F.col(f"_best.{c}").alias(c) for c in fields]).persist()
        stored = store.read_version_below(spark, table_root, batch_id + 1, S.TRANSACTIONS)
        rows = FD.distinct_transactions(transactions) if stored is None else stored
        replaced = FD.ids_to_replace(transactions if stored is None else stored, changed)
        written.append(store.write_version_at(FD.replace_transactions(rows, changed, replaced), table_root, batch_id + 1))
        changed.unpersist()
        if len(written) > 2:
            store.delete_version(spark, written.pop(0))

    run_to_completion(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    if store.latest_version(spark, table_root) is None:  # no line has arrived yet
        store.write_version_at(FD.distinct_transactions(transactions), table_root, 0)
