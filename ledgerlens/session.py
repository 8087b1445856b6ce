"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), UTC timestamps and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_conf(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a cluster reading ``input_bytes`` of Parquet with
    ``executor_cores`` task slots in total.

    Scan splits and post-shuffle partitions aim at ``target_partition_bytes``
    so a task's data fits in executor memory without spilling; the initial
    shuffle partition count is the larger of three waves of tasks and the
    input size over the target (adaptive execution then coalesces small
    partitions and splits skewed ones at run time).
    """
    waves = 3 * max(1, int(executor_cores))
    by_size = max(1, int(input_bytes) // int(target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(int(target_partition_bytes)),
        "spark.sql.shuffle.partitions": str(max(waves, by_size)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(target_partition_bytes)),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * int(target_partition_bytes)),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def build_session(
    app_name: str = "ledgerlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir``
    pointing at shared storage in ``conf`` (or in spark-defaults).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or stage table versions
    write below it. On a cluster it must be storage every executor sees, so
    an unset value is an error there; only a local-mode session (a laptop or
    a test) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)"
            )
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, for tables and progress a job keeps."""
    return "/".join([checkpoint_root(spark), *parts])
