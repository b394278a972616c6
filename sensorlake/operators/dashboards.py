"""Dashboard time series and top lists over the connection and DNS logs.

Every query takes a range in epoch milliseconds, truncated to whole seconds,
and keeps ``S <= ts < E``. Buckets are the nearest multiple of the width, so
bucket ``T`` covers ``[T - w/2, T + w/2)``. Each plan is a pruned scan with
the range pushed to Parquet, a partial aggregate, one shuffle on the group key
and a final aggregate, followed by a sort or a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import query_key
from sensorlake.functions.timefn import adaptive_width, in_range, nearest_bucket


def sum0(c: str):
    """Sum ignoring nulls, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def outgoing_bytes_per_host(conn: DataFrame, from_ms: int, to_ms: int,
                            interval_s: int = 60) -> DataFrame:
    """Bytes sent per originator per bucket: ``time, metric, value``."""
    return (in_range(conn, from_ms, to_ms)
            .groupBy(nearest_bucket(interval_s).alias("time"), F.col("id_orig_h").alias("metric"))
            .agg(sum0("orig_bytes").alias("value"))
            .orderBy("time", "metric"))


def adaptive_traffic_series(conn: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Outgoing bytes per host with the bucket width chosen from the range length."""
    w = adaptive_width(from_ms, to_ms)
    return (outgoing_bytes_per_host(conn, from_ms, to_ms, interval_s=w)
            .withColumn("interval_s", F.lit(w).cast("int")))


def connections_per_interval(conn: DataFrame, from_ms: int, to_ms: int,
                             interval_s: int = 5) -> DataFrame:
    """Connection rows per bucket: ``time, value``."""
    return (in_range(conn, from_ms, to_ms)
            .groupBy(nearest_bucket(interval_s).alias("time"))
            .agg(F.count(F.lit(1)).alias("value"))
            .orderBy("time"))


def dns_volume(dns: DataFrame, from_ms: int, to_ms: int, interval_s: int = 60) -> DataFrame:
    """DNS rows per bucket: ``time, value``."""
    return connections_per_interval(dns, from_ms, to_ms, interval_s=interval_s)


def _name_counts(dns: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    return (in_range(dns, from_ms, to_ms)
            .groupBy(query_key().alias("query"))
            .agg(F.count(F.lit(1)).alias("count")))


def top_dns_queries(dns: DataFrame, from_ms: int, to_ms: int, limit: int = 30) -> DataFrame:
    """The ``limit`` most frequent names, ties by ascending name."""
    return (_name_counts(dns, from_ms, to_ms)
            .orderBy(F.desc("count"), F.asc("query")).limit(limit))


def top_dns_over_time(dns: DataFrame, from_ms: int, to_ms: int, limit: int | None = 20,
                      interval_s: int = 60) -> DataFrame:
    """Per-bucket counts of the names that are most frequent over the whole range.

    The top list has at most ``limit`` rows, so it is broadcast into a
    semi-join; ``limit=None`` keeps every name and skips the join.
    """
    rows = in_range(dns, from_ms, to_ms).withColumn("metric", query_key())
    if limit is not None:
        top = top_dns_queries(dns, from_ms, to_ms, limit=limit).select(F.col("query").alias("metric"))
        rows = rows.join(F.broadcast(top), "metric", "left_semi")
    return (rows.groupBy(nearest_bucket(interval_s).alias("time"), "metric")
            .agg(F.count(F.lit(1)).alias("value"))
            .select("time", "metric", "value")
            .orderBy("time", "metric"))


def unique_dns_queries(dns: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Every name with its count and first and last time seen."""
    return (in_range(dns, from_ms, to_ms)
            .groupBy(query_key().alias("query"))
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
            .orderBy(F.desc("total_count"), F.asc("query")))


def _pair_totals(conn: DataFrame, from_ms: int, to_ms: int, *extra) -> DataFrame:
    return (in_range(conn, from_ms, to_ms)
            .groupBy("id_orig_h", "id_resp_h")
            .agg(sum0("orig_bytes").alias("total_orig"), sum0("resp_bytes").alias("total_resp"),
                 *extra))


def bytes_between_hosts(conn: DataFrame, from_ms: int, to_ms: int, limit: int = 30) -> DataFrame:
    """Top directed pairs by response bytes, with bytes both ways."""
    return (_pair_totals(conn, from_ms, to_ms)
            .orderBy(F.desc("total_resp"), F.asc("id_orig_h"), F.asc("id_resp_h"))
            .limit(limit))


def top_originators(conn: DataFrame, from_ms: int, to_ms: int, limit: int = 20) -> DataFrame:
    """Hosts that sent the most bytes."""
    return (in_range(conn, from_ms, to_ms)
            .groupBy("id_orig_h").agg(sum0("orig_bytes").alias("total_orig_bytes"))
            .orderBy(F.desc("total_orig_bytes"), F.asc("id_orig_h")).limit(limit))


def raw_connections(conn: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Every directed pair with totals and the time and port of its earliest row.

    Time and port are joined into one number, whose least value is the earliest
    row's. Unlike the least of a struct, it needs no sort before the aggregate.
    """
    ports = F.lit(1 << 17).cast("decimal(6,0)")
    moment = F.unix_micros("ts").cast("decimal(20,0)") * ports + F.coalesce(F.col("id_resp_p") + 1, F.lit(0))
    return (_pair_totals(conn, from_ms, to_ms, F.min("ts").alias("ts"), F.min(moment).alias("first"))
            .select("ts", "id_orig_h", "id_resp_h",
                    F.nullif(F.pmod("first", ports).cast("int"), F.lit(0)).alias("port"), "total_orig", "total_resp")
            .select("ts", "id_orig_h", "id_resp_h", (F.col("port") - 1).alias("id_resp_p"), "total_orig", "total_resp")
            .orderBy(F.asc("ts"), F.desc("total_resp"), "id_orig_h", "id_resp_h"))


# Reference SQL (DuckDB dialect) over the tables registered as views. The
# range is 2026-03-01 00:00:00.500 to 2026-04-01 00:00:00.999 UTC, truncated
# to whole seconds as the queries do.
DEFAULT_FROM_MS = 1772323200500
DEFAULT_TO_MS = 1775001600999

_RANGE = "ts >= to_timestamp(1772323200) AND ts < to_timestamp(1775001600)"

OUTGOING_BYTES_PER_HOST_SQL = f"""
SELECT (epoch_us(ts) + 30000000) // 60000000 * 60 AS time, id_orig_h AS metric,
       CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS value
FROM conn_log WHERE {_RANGE} GROUP BY 1, 2 ORDER BY 1, 2
"""

ADAPTIVE_TRAFFIC_SERIES_SQL = f"""
SELECT (epoch_us(ts) + 150000000) // 300000000 * 300 AS time, id_orig_h AS metric,
       CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS value, CAST(300 AS INTEGER) AS interval_s
FROM conn_log WHERE {_RANGE} GROUP BY 1, 2 ORDER BY 1, 2
"""

CONNECTIONS_PER_INTERVAL_SQL = f"""
SELECT (epoch_us(ts) + 2500000) // 5000000 * 5 AS time, count(*) AS value
FROM conn_log WHERE {_RANGE} GROUP BY 1 ORDER BY 1
"""

DNS_VOLUME_SQL = f"""
SELECT (epoch_us(ts) + 30000000) // 60000000 * 60 AS time, count(*) AS value
FROM dns_log WHERE {_RANGE} GROUP BY 1 ORDER BY 1
"""

TOP_DNS_QUERIES_SQL = f"""
SELECT coalesce(query, '-') AS query, count(*) AS count
FROM dns_log WHERE {_RANGE} GROUP BY 1 ORDER BY count DESC, query LIMIT 30
"""

TOP_DNS_OVER_TIME_SQL = f"""
WITH top AS (
  SELECT coalesce(query, '-') AS q, count(*) AS c FROM dns_log WHERE {_RANGE}
  GROUP BY 1 ORDER BY c DESC, q LIMIT 20)
SELECT (epoch_us(ts) + 30000000) // 60000000 * 60 AS time, coalesce(query, '-') AS metric,
       count(*) AS value
FROM dns_log WHERE {_RANGE} AND coalesce(query, '-') IN (SELECT q FROM top)
GROUP BY 1, 2 ORDER BY 1, 2
"""

UNIQUE_DNS_QUERIES_SQL = f"""
SELECT coalesce(query, '-') AS query, count(*) AS total_count,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM dns_log WHERE {_RANGE} GROUP BY 1 ORDER BY total_count DESC, query
"""

BYTES_BETWEEN_HOSTS_SQL = f"""
SELECT id_orig_h, id_resp_h, CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS total_orig,
       CAST(coalesce(sum(resp_bytes), 0) AS BIGINT) AS total_resp
FROM conn_log WHERE {_RANGE} GROUP BY 1, 2
ORDER BY total_resp DESC, id_orig_h, id_resp_h LIMIT 30
"""

TOP_ORIGINATORS_SQL = f"""
SELECT id_orig_h, CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS total_orig_bytes
FROM conn_log WHERE {_RANGE} GROUP BY 1 ORDER BY total_orig_bytes DESC, id_orig_h LIMIT 20
"""

RAW_CONNECTIONS_SQL = f"""
SELECT min({{'ts': ts, 'p': id_resp_p}}).ts AS ts, id_orig_h, id_resp_h,
       min({{'ts': ts, 'p': id_resp_p}}).p AS id_resp_p,
       CAST(coalesce(sum(orig_bytes), 0) AS BIGINT) AS total_orig,
       CAST(coalesce(sum(resp_bytes), 0) AS BIGINT) AS total_resp
FROM conn_log WHERE {_RANGE} GROUP BY id_orig_h, id_resp_h
ORDER BY ts, total_resp DESC, id_orig_h, id_resp_h
"""
