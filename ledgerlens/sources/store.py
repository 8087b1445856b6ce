"""Tables kept by the jobs in shared storage, with all-or-nothing updates.

Plain Parquet folders have no transactions, so the jobs keep three kinds of
tables, whose updates a stop can't leave half done:

* a **versioned table** (``v=00000001``, ``v=00000002``, ...): each run writes
  a whole new version; readers take the newest version that Spark committed
  (it holds ``_SUCCESS``). A run that dies half-way leaves an uncommitted
  folder that readers ignore, so the previous version stays readable.
* an **append table** (``batch=00000001``, ...): each batch is one committed
  folder; readers union the committed batches.
* a **merged table**: Parquet partitioned by a hash of its keys; a merge
  replaces the partitions that hold changed keys.

Paths go through the Hadoop FileSystem API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _mark(spark: SparkSession, path: str) -> None:
    """Make an empty file."""
    fs, marker = _fs(spark, path)
    fs.create(marker).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _numbered_dirs(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) for every ``prefix=<n>`` folder under root."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            path = status.getPath().toString()
            committed = bool(fs.exists(status.getPath().suffix("/" + _SUCCESS)))
            out.append((n, path, committed))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of a versioned table."""
    committed = [path for _, path, ok in _numbered_dirs(spark, root, "v") if ok]
    return committed[-1] if committed else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path.

    The version number follows every existing folder, committed or not, so
    a retry never writes into a half-written folder.
    """
    spark = df.sparkSession
    existing = _numbered_dirs(spark, root, "v")
    n = (existing[-1][0] + 1) if existing else 1
    path = f"{root.rstrip('/')}/v={n:08d}"
    df.write.mode("error").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version, or None when the table has none."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def new_release(spark: SparkSession, root: str) -> str:
    """A path for the next release below ``root``: a folder of several tables
    that readers see together, once :func:`publish_release` has marked it."""
    existing = _numbered_dirs(spark, root, "release")
    return f"{root.rstrip('/')}/release={(existing[-1][0] if existing else 0) + 1:08d}"


def publish_release(spark: SparkSession, path: str) -> None:
    """Mark a release as complete, which makes all of its tables current."""
    _mark(spark, f"{path}/{_SUCCESS}")


def latest_release(spark: SparkSession, root: str) -> str | None:
    """The newest complete release below ``root``, or None."""
    complete = [path for _, path, ok in _numbered_dirs(spark, root, "release") if ok]
    return complete[-1] if complete else None


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    return [(n, path) for n, path, ok in _numbered_dirs(spark, root, "batch") if ok]


def next_batch_number(spark: SparkSession, root: str) -> int:
    existing = _numbered_dirs(spark, root, "batch")
    return (existing[-1][0] + 1) if existing else 1


def write_batch(df: DataFrame, root: str, number: int) -> str:
    """Write ``df`` as batch ``number`` of an append table, replacing any
    uncommitted leftovers of an earlier attempt at the same batch."""
    path = f"{root.rstrip('/')}/batch={number:08d}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of the committed batches of an append table (empty if none)."""
    paths = [path for _, path in committed_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_version_at(df: DataFrame, root: str, number: int) -> str:
    """Write ``df`` as version ``number``, replacing an earlier attempt at the
    same number. Streaming sinks number versions by micro-batch id, so a
    replayed batch rewrites its own version instead of adding one."""
    path = f"{root.rstrip('/')}/v={number:08d}"
    df.write.mode("overwrite").parquet(path)
    return path


def delete_version(spark: SparkSession, path: str) -> None:
    """Delete a version that the caller has written itself in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def latest_version_number(spark: SparkSession, root: str) -> int | None:
    committed = [n for n, _, ok in _numbered_dirs(spark, root, "v") if ok]
    return committed[-1] if committed else None


def read_version_below(spark: SparkSession, root: str, number: int, schema=None) -> DataFrame | None:
    """The newest committed version numbered below ``number``, or None."""
    committed = [path for n, path, ok in _numbered_dirs(spark, root, "v") if ok and n < number]
    if not committed:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(committed[-1])


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


# --- merged tables -----------------------------------------------------------

BUCKET_COLUMNS = "buckets int, bucket int"  # how many the table has, and the one of a row
ROWS_PER_BUCKET = 4_000_000
_MERGED = "_MERGED"


def merge_rows(rows: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Merge ``rows`` into the table at ``root``: they replace the stored rows with
    the same ``keys`` (NULL equal to NULL), and new keys are added.

    The table is Parquet partitioned by a hash of the keys, and only the partitions
    of merged keys are read and written again. The first merge sets their number by
    its number of rows. New partitions are complete in a staging folder before Spark
    replaces the old ones, so a stop in between loses nothing: the next merge
    replaces them again. A table has one writer at a time.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    finish_merge(spark, root)
    earlier = _numbered_dirs(spark, f"{root}/_staging", "merge")
    folder = f"{root}/_staging/merge={(earlier[-1][0] if earlier else 0) + 1:08d}"
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")

    stored = _read_buckets(spark, root, rows.schema)
    known = stored.select("buckets").first()
    buckets = known.buckets if known else max(8, rows.count() // ROWS_PER_BUCKET)
    placed = rows.withColumn("buckets", F.lit(buckets)).withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    if known:
        touched = [row.bucket for row in placed.select("bucket").distinct().collect()]
        merged = rows.select(*[F.col(key).alias(f"_{key}") for key in keys])
        same = reduce(and_, [stored[key].eqNullSafe(merged[f"_{key}"]) for key in keys])
        placed = stored.where(F.col("bucket").isin(touched)).join(merged, same, "left_anti").unionByName(placed)
    placed.repartition("bucket").write.parquet(f"{folder}/table")
    _mark(spark, f"{folder}/{_SUCCESS}")
    _replace_partitions(spark, folder, root)
    fs, made_here = _fs(spark, folder)
    fs.delete(made_here, True)


def finish_merge(spark: SparkSession, root: str) -> None:
    """Complete a merge that stopped while partitions were replaced."""
    for _, folder, complete in _numbered_dirs(spark, f"{root.rstrip('/')}/_staging", "merge"):
        if complete and not exists(spark, f"{folder}/{_MERGED}"):
            _replace_partitions(spark, folder, root)


def _replace_partitions(spark: SparkSession, folder: str, root: str) -> None:
    staged = spark.read.parquet(f"{folder}/table")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("buckets", "bucket").parquet(root)
    _mark(spark, f"{folder}/{_MERGED}")


def _read_buckets(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    stored = StructType([*schema.fields, *StructType.fromDDL(BUCKET_COLUMNS).fields])
    return spark.read.schema(stored).parquet(root) if exists(spark, root) else spark.createDataFrame([], stored)


def read_merged(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of a merged table; none if nothing was merged yet."""
    return _read_buckets(spark, root, schema).select(*schema.names)
