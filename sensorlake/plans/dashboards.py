"""Dashboard jobs over a data folder, with the default whole-month range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import dashboards as d
from sensorlake.tables import load

FROM_MS = d.DEFAULT_FROM_MS
TO_MS = d.DEFAULT_TO_MS


def outgoing_bytes_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.outgoing_bytes_per_host(load(spark, data_dir, "conn_log"), FROM_MS, TO_MS)


def adaptive_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.adaptive_traffic_series(load(spark, data_dir, "conn_log"), FROM_MS, TO_MS)


def connections_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.connections_per_interval(load(spark, data_dir, "conn_log"), FROM_MS, TO_MS)


def dns_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.dns_volume(load(spark, data_dir, "dns_log"), FROM_MS, TO_MS)


def top_dns_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.top_dns_queries(load(spark, data_dir, "dns_log"), FROM_MS, TO_MS)


def top_dns_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.top_dns_over_time(load(spark, data_dir, "dns_log"), FROM_MS, TO_MS)


def unique_dns_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.unique_dns_queries(load(spark, data_dir, "dns_log"), FROM_MS, TO_MS)


def bytes_between_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.bytes_between_hosts(load(spark, data_dir, "conn_log"), FROM_MS, TO_MS)


def top_originators(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.top_originators(load(spark, data_dir, "conn_log"), FROM_MS, TO_MS)


def raw_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return d.raw_connections(load(spark, data_dir, "conn_log"), FROM_MS, TO_MS)
