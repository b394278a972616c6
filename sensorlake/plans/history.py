"""A long connection history kept small: recent connections in full, older ones as hourly totals.

A history folder holds versions. Each run writes both tables of its version into
a folder of its own and then adds one row to the list of versions, which is the
moment the run takes effect. A run that breaks off before leaves the history as
it was, and can simply be repeated; nothing is changed in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.traffic import one_per_uid

TOTALS_KEY = ["hour", "id_orig_h", "id_resp_h", "id_resp_p", "proto"]
SUMS = ["connections", "orig_bytes", "resp_bytes"]
VERSIONS_SCHEMA = "version bigint, folder string"


def hourly_totals(conn: DataFrame) -> DataFrame:
    """Connections and bytes per UTC hour, pair of hosts, port and protocol."""
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(hour_us)).cast("bigint") * F.lit(hour_us))
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
    return conn.groupBy(hour.alias("hour"), *TOTALS_KEY[1:]).agg(
        F.count(F.lit(1)).alias("connections"), total("orig_bytes"), total("resp_bytes"))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_history(spark: SparkSession, history: str) -> tuple[DataFrame, DataFrame, int] | None:
    """The newest version's detail and totals tables and its number; None before the first run."""
    if not _exists(spark, f"{history}/versions"):
        return None
    newest = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{history}/versions").agg(F.max(F.struct("version", "folder"))).first()[0]
    folder = f"{history}/{newest['folder']}"
    return spark.read.parquet(f"{folder}/detail"), spark.read.parquet(f"{folder}/totals"), newest["version"]


def roll_up_history(spark: SparkSession, history: str, new: DataFrame | None = None, keep_days: int = 7) -> DataFrame:
    """Add ``new`` connections, turn old ones into totals and return the totals table.

    A connection is old when its ``log_date`` is ``keep_days`` or more days
    before the newest one in the detail table and ``new``. Copies with one uid
    count once among these; a connection that comes again after it has become
    part of the totals can't be told from a new one. Without ``new`` rows a
    repeated run changes neither table.
    """
    before = read_history(spark, history)
    if before is None and new is None:
        raise ValueError("a new history needs connections")
    detail, totals, version = before or (None, None, 0)
    rows = detail if new is None else new if detail is None else detail.unionByName(new, allowMissingColumns=True)
    newest = rows.agg(F.max("log_date")).first()[0]
    old = F.coalesce(F.datediff(F.lit(newest), F.col("log_date")) >= keep_days, F.lit(False))
    rows = one_per_uid(rows)
    rolled = hourly_totals(rows.filter(old))
    if totals is not None:
        rolled = totals.unionByName(rolled).groupBy(*TOTALS_KEY).agg(*[F.sum(c).alias(c) for c in SUMS])

    folder = f"run-{uuid.uuid4().hex[:12]}"
    rolled.write.parquet(f"{history}/{folder}/totals")
    rows.filter(~old).write.parquet(f"{history}/{folder}/detail")
    listed = spark.createDataFrame([(version + 1, folder)], VERSIONS_SCHEMA)
    listed.coalesce(1).write.mode("append").parquet(f"{history}/versions")
    return spark.read.parquet(f"{history}/{folder}/totals")


# Reference SQL (DuckDB dialect) for a first run over the connection log.
CONN_HISTORY_ROLLUP_SQL = """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, id_orig_h, id_resp_h, id_resp_p, proto,
       count(*) AS connections, sum(coalesce(orig_bytes, 0)) AS orig_bytes, sum(coalesce(resp_bytes, 0)) AS resp_bytes
FROM (SELECT DISTINCT * FROM conn_log)
WHERE log_date <= (SELECT max(log_date) FROM conn_log) - 7
GROUP BY ALL
"""
