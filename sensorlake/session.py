"""Session settings every job relies on, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results (UTC days and buckets) and
# for adaptive re-planning of shuffles and skewed joins.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for a large cluster reading the full archive: shuffle partitions
# sized from the input (see ``shuffle_partitions_for``), adaptive execution
# left to coalesce and split them, Parquet splits of 256 MiB, and keyed
# streaming state in RocksDB so it spills to local disk instead of the heap.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Shuffle partitions so each holds about ``target_bytes`` of the input.

    Adaptive execution coalesces small partitions after the shuffle, so
    erring high costs little while erring low makes tasks spill.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str = "local[*]", app_name: str = "sensorlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(REQUIRED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs need on an existing session."""
    for k, v in REQUIRED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # a static setting fixed at start-up
            pass


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for written intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    one set with ``SparkContext.setCheckpointDir``). Jobs that persist an
    intermediate table or a stream checkpoint write below it, so lost
    executors never take state with them.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df, max_rows: int = 100_000):
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows.

    Counting a lookup table is one small job; beyond the bound the table is
    left to adaptive execution, which picks a broadcast or a shuffle join from
    measured sizes.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
