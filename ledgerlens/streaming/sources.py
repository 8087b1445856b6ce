"""Streaming sources over stored tables and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerlens.sources import store


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is; a single stored file
    as a one-file glob (a file stream source watches folders or globs)."""
    if store.is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run resumes where this one ended. State is kept on
    disk, in RocksDB, unless the session names another state store: it grows with
    the clients or lines seen, beyond what executors hold in memory."""
    spark = SparkSession.active()
    if spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
