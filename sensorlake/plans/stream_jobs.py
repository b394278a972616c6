"""Streaming jobs over a data folder: each reads its log table as a file stream.

Every job runs its query twice on one checkpoint (a stop and a restart, the
second run finding nothing new) and returns the sink table's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import detections
from sensorlake.session import new_run_dir
from sensorlake.streaming import streams as S


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _append(spark: SparkSession, df: DataFrame, label: str, runs: int = 2) -> DataFrame:
    run = new_run_dir(spark, label)
    for _ in range(runs):
        S.run_available(df.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", f"{run}/checkpoint").option("path", f"{run}/out"))
    return spark.read.schema(df.schema).parquet(f"{run}/out")


def _upsert(spark: SparkSession, df: DataFrame, label: str, keys: list[str], runs: int = 2) -> DataFrame:
    run = new_run_dir(spark, label)
    sink = S.UpsertSink(f"{run}/out", keys)
    for _ in range(runs):
        S.run_available(df.writeStream.outputMode("update").foreachBatch(sink.write_batch)
                        .option("checkpointLocation", f"{run}/checkpoint"))
    return sink.read(spark, df.schema.simpleString()[len("struct<"):-1].replace(":", " "))


def _totals(spark: SparkSession, df: DataFrame, label: str, runs: int = 2) -> DataFrame:
    run = new_run_dir(spark, label)
    sink = S.TotalsSink(f"{run}/out")
    for _ in range(runs):
        S.run_available(df.writeStream.outputMode("append").foreachBatch(sink.write_batch)
                        .option("checkpointLocation", f"{run}/checkpoint"))
    return sink.read(spark, df.schema)


def live_conn_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    conn = S.read_table_stream(spark, _path(data_dir, "conn_log"))
    return _append(spark, S.live_conn_copy(conn), "live_conn_copy")


def stream_plaintext_http(spark: SparkSession, data_dir: str) -> DataFrame:
    http = S.read_table_stream(spark, _path(data_dir, "http_log"))
    return _append(spark, S.stream_plaintext_http(http), "plaintext_http_notices")


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    conn = S.read_table_stream(spark, _path(data_dir, "conn_log"))
    return _append(spark, S.stream_new_devices(conn), "new_device_notices")


def stream_connections_per_interval(spark: SparkSession, data_dir: str, delay_s: int = 600) -> DataFrame:
    conn = S.read_table_stream(spark, _path(data_dir, "conn_log"))
    return _upsert(spark, S.centred_window_counts(conn, 5, delay_s), "connection_counts", ["time"])


def stream_dns_volume(spark: SparkSession, data_dir: str, delay_s: int = 600) -> DataFrame:
    dns = S.read_table_stream(spark, _path(data_dir, "dns_log"))
    return _upsert(spark, S.centred_window_counts(dns, 60, delay_s), "dns_volume", ["time"])


def stream_dns_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    dns = S.read_table_stream(spark, _path(data_dir, "dns_log"))
    return _upsert(spark, S.stream_dns_query_counts(dns), "dns_query_counts", ["query"])


def stream_ssh_bruteforce(spark: SparkSession, data_dir: str, window_s: int = 3600, threshold: int = 5,
                          delay_s: int = 3600) -> DataFrame:
    ssh = S.read_table_stream(spark, _path(data_dir, "ssh_log"))
    failures = _totals(spark, S.failed_logins_once(ssh, window_s, delay_s), "ssh_bruteforce")
    return detections.bruteforce_of(failures, window_s, threshold)


def stream_sql_injection(spark: SparkSession, data_dir: str, window_s: int = 3600, threshold: int = 5,
                         delay_s: int = 3600) -> DataFrame:
    http = S.read_table_stream(spark, _path(data_dir, "http_log"))
    requests = _totals(spark, S.injections_once(http, window_s, delay_s), "sql_injection")
    return requests.withColumnRenamed("n", "requests").filter(F.col("requests") >= threshold)
