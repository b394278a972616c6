"""Connection-log analytics: per-host traffic, failures, rollups, timing patterns.

Most jobs count a connection once: rows sharing a ``uid`` are copies from a
file imported twice, so ``one_per_uid`` removes them with one hash-aggregate
shuffle (the key includes the uid, a high-cardinality value, so no skew). Aggregates are additive where
possible so Spark combines them map-side before any shuffle, which keeps a
host that owns a large share of the rows from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.addresses import LOCAL_NETS_SQL, Network, is_local, local_addresses_sql
from sensorlake.functions.timefn import nearest_bucket, utc_day

ESTABLISHED = ("SF", "S1", "S2", "S3", "RSTO", "RSTR")


def one_per_uid(df: DataFrame) -> DataFrame:
    """One row per connection uid.

    Rows sharing a uid are identical copies, so removing duplicate rows of the
    selected columns keeps exactly one per uid. A plain hash aggregate does it;
    ``dropDuplicates(["uid"])`` would need a sort-based aggregate for its
    string columns.
    """
    return df.distinct()


def _bytes(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def total_bytes():
    """orig_bytes plus resp_bytes, nulls as 0."""
    return _bytes("orig_bytes") + _bytes("resp_bytes")


def daily_host_traffic(conn: DataFrame, nets: list[Network]) -> DataFrame:
    """Bytes out, bytes in and connections per local host per UTC day.

    Each connection contributes one entry per local endpoint; a connection
    from a host to itself gives one entry carrying the bytes both ways.
    """
    c = one_per_uid(conn.select("uid", "ts", "id_orig_h", "id_resp_h", "orig_bytes", "resp_bytes"))
    ob, rb = _bytes("orig_bytes"), _bytes("resp_bytes")
    same = F.col("id_orig_h") == F.col("id_resp_h")
    orig_local = is_local("id_orig_h", nets)
    resp_local = is_local("id_resp_h", nets)
    as_orig = F.when(orig_local, F.struct(
        F.col("id_orig_h").alias("host"),
        F.when(same, ob + rb).otherwise(ob).alias("out"),
        F.when(same, ob + rb).otherwise(rb).alias("inb")))
    as_resp = F.when(resp_local & ~same, F.struct(
        F.col("id_resp_h").alias("host"), rb.alias("out"), ob.alias("inb")))
    e = (c.select(utc_day().alias("day"), F.explode(F.array(as_orig, as_resp)).alias("e"))
         .filter(F.col("e").isNotNull()).select("day", "e.*"))
    return (e.groupBy("day", "host")
            .agg(F.sum("out").alias("bytes_out"), F.sum("inb").alias("bytes_in"),
                 F.count(F.lit(1)).alias("connections")))


def top_talkers_per_day(conn: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` originators with most bytes both ways.

    ``row_number() <= k`` lets Spark cut each day to ``k`` rows per partition
    before the shuffle (a partial window group limit).
    """
    c = one_per_uid(conn.select("uid", "ts", "id_orig_h", "orig_bytes", "resp_bytes"))
    per = (c.groupBy(utc_day().alias("day"), "id_orig_h")
           .agg(F.sum(total_bytes()).alias("total_bytes")))
    w = Window.partitionBy("day").orderBy(F.desc("total_bytes"), F.asc("id_orig_h"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "id_orig_h", "total_bytes"))


def failed_connection_rate(conn: DataFrame, min_attempts: int = 20) -> DataFrame:
    """Share of each originator's connections left unanswered (S0) or rejected (REJ)."""
    c = one_per_uid(conn.select("uid", "id_orig_h", "conn_state"))
    return (c.groupBy("id_orig_h")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("conn_state").isin("S0", "REJ")).alias("failed"))
            .filter(F.col("attempts") >= min_attempts)
            .withColumn("failed_ratio", F.col("failed") / F.col("attempts")))


def long_connections(conn: DataFrame, min_duration: float = 3600.0) -> DataFrame:
    """Connections that lasted at least ``min_duration`` seconds."""
    c = conn.filter(F.col("duration") >= F.lit(float(min_duration)))
    return one_per_uid(c).select(
        "uid", "ts", "id_orig_h", "id_resp_h", "id_resp_p", "proto", "duration",
        total_bytes().alias("total_bytes"))


def service_port_rollup(conn: DataFrame) -> DataFrame:
    """Counts, bytes and distinct originators by (proto, port), by proto and overall."""
    g = (conn.rollup("proto", "id_resp_p")
         .agg(F.count(F.lit(1)).alias("connections"),
              F.coalesce(F.sum(total_bytes()), F.lit(0)).cast("bigint").alias("bytes"),
              F.countDistinct("id_orig_h").alias("hosts"),
              F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "port").when(F.col("gid") == 1, "proto").otherwise("all")
    return g.select(level.alias("level"), "proto", "id_resp_p", "connections", "bytes", "hosts")


def capture_loss(conn: DataFrame, w: int = 900) -> DataFrame:
    """Per bucket: bytes the sensor missed, bytes seen, and their ratio."""
    g = (conn.groupBy(nearest_bucket(w).alias("time"))
         .agg(F.sum("missed_bytes").cast("bigint").alias("missed_bytes"),
              (F.coalesce(F.sum("orig_bytes"), F.lit(0))
               + F.coalesce(F.sum("resp_bytes"), F.lit(0))).cast("bigint").alias("total_bytes")))
    return g.withColumn("loss_ratio", F.when(F.col("total_bytes") != 0,
                                             F.col("missed_bytes") / F.col("total_bytes")))


def import_lag_histogram(conn: DataFrame) -> DataFrame:
    """Rows and bytes per import date and whole days of lag behind the event date."""
    lag = F.datediff(F.col("log_date"), utc_day()).cast("int")
    return (conn.groupBy("log_date", lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(total_bytes()), F.lit(0)).cast("bigint").alias("late_bytes")))


def dedup_connections(conn: DataFrame) -> DataFrame:
    """One row per uid with all connection columns."""
    return one_per_uid(conn)


def write_dedup_connections(conn: DataFrame, out_path: str) -> None:
    """Write the deduplicated connections partitioned by import date.

    Rows are first clustered by ``log_date`` so each date folder gets few files;
    adaptive execution deals a date with many rows to several tasks.
    """
    (dedup_connections(conn).hint("rebalance", "log_date")
     .write.mode("overwrite").partitionBy("log_date").parquet(out_path))


def _chunk(ts_col: str, chunk_s: int):
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(int(chunk_s) * 1_000_000)).cast("bigint")


def beaconing_candidates(conn: DataFrame, min_conns: int = 20, max_cv: float = 0.1,
                         min_gap_s: float = 10.0, chunk_s: int = 300) -> DataFrame:
    """(orig, resp, port) triples whose connections come at near-regular intervals.

    Gaps between consecutive connections are found in time chunks of
    ``chunk_s`` seconds, so a very busy triple is sorted in many small tasks
    instead of one; the gap across each chunk boundary comes from a second,
    much smaller window over per-chunk first and last times. Gap sums and
    squared sums then combine additively into mean and population deviation.
    """
    key = ["id_orig_h", "id_resp_h", "id_resp_p"]
    c = (one_per_uid(conn.select("uid", "ts", *key))
         .withColumn("t", F.unix_micros("ts"))
         .withColumn("chunk", _chunk("ts", chunk_s)))
    w_in = Window.partitionBy(*key, "chunk").orderBy("t")
    gaps_in = (c.withColumn("gap", (F.col("t") - F.lag("t").over(w_in)) / F.lit(1e6))
               .groupBy(*key, "chunk")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum("gap").alias("s1"), F.sum(F.col("gap") * F.col("gap")).alias("s2"),
                    F.min("t").alias("t_first"), F.max("t").alias("t_last")))
    w_ch = Window.partitionBy(*key).orderBy("chunk")
    edge = (F.col("t_first") - F.lag("t_last").over(w_ch)) / F.lit(1e6)
    per_chunk = gaps_in.withColumn("edge", edge)
    g = (per_chunk.groupBy(*key)
         .agg(F.sum("n").alias("connections"),
              (F.coalesce(F.sum("s1"), F.lit(0.0)) + F.coalesce(F.sum("edge"), F.lit(0.0))).alias("s1"),
              (F.coalesce(F.sum("s2"), F.lit(0.0))
               + F.coalesce(F.sum(F.col("edge") * F.col("edge")), F.lit(0.0))).alias("s2")))
    m = F.col("connections") - 1
    mean = F.col("s1") / m
    var = F.greatest(F.col("s2") / m - mean * mean, F.lit(0.0))
    out = (g.filter(F.col("connections") >= F.greatest(F.lit(min_conns), F.lit(2)))
           .withColumn("mean_gap_s", mean)
           .withColumn("cv", F.when(F.col("mean_gap_s") > 0, F.sqrt(var) / F.col("mean_gap_s"))))
    return (out.filter((F.col("mean_gap_s") >= min_gap_s) & (F.col("cv") <= max_cv))
            .select(*key, "connections", "mean_gap_s", "cv"))


def host_activity_sessions(conn: DataFrame, gap_s: float = 1800.0) -> DataFrame:
    """Split each originator's connections into sessions separated by idle gaps.

    Two connections in one slot of ``gap_s`` seconds are never further apart than
    that, so a slot belongs to one session. Connections are summed per
    host, slot and destination first; only a host's slots, whose number time
    bounds, are then put in order.
    """
    gap_us = int(gap_s * 1_000_000)
    slot = F.floor(F.unix_micros("ts") / F.lit(max(gap_us, 1)))
    c = one_per_uid(conn.select("uid", "ts", "id_orig_h", "id_resp_h", "orig_bytes", "resp_bytes"))
    per_peer = (c.groupBy("id_orig_h", slot.alias("slot"), "id_resp_h")
                .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
                     F.sum(total_bytes()).alias("b")))
    in_order = Window.partitionBy("id_orig_h").orderBy("slot")
    idle = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(in_order)
    slots = (per_peer.groupBy("id_orig_h", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("opens", F.when(F.coalesce(idle > gap_us, F.lit(True)), F.col("first")))
             .select("id_orig_h", "slot", F.max("opens").over(in_order).alias("session_start")))
    return (per_peer.join(slots, ["id_orig_h", "slot"]).groupBy("id_orig_h", "session_start", "id_resp_h")
            .agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("b").alias("b"))
            .groupBy("id_orig_h", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("connections"), F.sum("b").alias("bytes"),
                 F.count("id_resp_h").alias("destinations")))


def approx_distinct_peers(conn: DataFrame) -> DataFrame:
    """Distinct destinations and ports per originator, counted in one scan.

    Equal pairs are merged before they are shuffled and lie apart by both their
    values, so an originator with most of the rows loads no single task.
    """
    return conn.groupBy("id_orig_h").agg(F.countDistinct("id_resp_h").cast("double").alias("est_peers"),
                                         F.countDistinct("id_resp_p").cast("double").alias("est_ports"))


def approx_duration_quantiles(conn: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile duration per service (null is a group).

    ``percentile_approx`` keeps a bounded quantile summary per group and
    returns values present in the data; rank error is at most n/accuracy.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    g = (conn.filter(F.col("duration").isNotNull()).groupBy("service")
         .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("service", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def conn_sample_by_service(conn: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of connections.

    Each uid is kept when a seeded hash of it falls below ``fraction``, so the
    draw is independent per connection, equal for every service, and does not
    depend on partitioning or on which copy of a uid is read. Copies share
    their uid, so the draw runs before they are removed and only the sample
    is shuffled.
    """
    h = F.xxhash64(F.col("uid"), F.lit(int(seed)))
    u = (F.col("_h").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2 ** 63))
    kept = (conn.select("uid", "ts", "id_orig_h", "id_resp_h", "id_resp_p", "service",
                        "orig_bytes", "resp_bytes")
            .withColumn("_h", h).filter(u < F.lit(float(fraction))).drop("_h"))
    return one_per_uid(kept)


# Connection states of attempts that got no normal answer: no reply, rejected,
# reset before or right after the handshake, or half-open.
FAILED_STATES = ("S0", "REJ", "RSTOS0", "RSTRH", "SH", "SHR")


def port_scan_suspects(conn: DataFrame, window_s: int = 3600, min_targets: int = 20,
                       min_failed_share: float = 0.5) -> DataFrame:
    """Sources probing many (host, port) targets with mostly failed attempts per window.

    Per tumbling window and originator: connection attempts (one per uid),
    failed attempts, and distinct targets, hosts and ports among the failed
    ones. Reported when failed targets reach ``min_targets`` and at least
    ``min_failed_share`` of the attempts failed.
    """
    from sensorlake.functions.timefn import tumbling_start

    c = one_per_uid(conn.select("uid", "ts", "id_orig_h", "id_resp_h", "id_resp_p", "conn_state"))
    failed = F.col("conn_state").isin(*FAILED_STATES)
    g = (c.groupBy(tumbling_start(window_s).alias("window_start"), "id_orig_h")
         .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failed"),
              F.countDistinct(F.when(failed, F.struct("id_resp_h", "id_resp_p"))).alias("targets"),
              F.countDistinct(F.when(failed, F.col("id_resp_h"))).alias("hosts"),
              F.countDistinct(F.when(failed, F.col("id_resp_p"))).alias("ports")))
    return g.filter((F.col("targets") >= min_targets)
                    & (F.col("failed") >= F.lit(min_failed_share) * F.col("attempts")))


# Reference SQL (DuckDB dialect) over the tables registered as views, with the
# jobs' default parameters. ``_DAY`` is the UTC date of ts.
_DAY = "(DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER))"
_LOCAL_CONN = (LOCAL_NETS_SQL + "," + local_addresses_sql(
    "loc", "SELECT id_orig_h AS addr FROM conn_log UNION ALL SELECT id_resp_h FROM conn_log"))

DAILY_HOST_TRAFFIC_SQL = f"""
WITH {_LOCAL_CONN},
c AS (SELECT DISTINCT ON (uid) uid, ts, id_orig_h, id_resp_h,
             coalesce(orig_bytes, 0) AS ob, coalesce(resp_bytes, 0) AS rb FROM conn_log),
e AS (
  SELECT {_DAY} AS day, id_orig_h AS host,
         CASE WHEN id_orig_h = id_resp_h THEN ob + rb ELSE ob END AS bo,
         CASE WHEN id_orig_h = id_resp_h THEN ob + rb ELSE rb END AS bi
  FROM c WHERE id_orig_h IN (SELECT addr FROM loc)
  UNION ALL
  SELECT {_DAY}, id_resp_h, rb, ob FROM c
  WHERE id_resp_h IN (SELECT addr FROM loc) AND id_resp_h <> id_orig_h)
SELECT day, host, CAST(sum(bo) AS BIGINT) AS bytes_out, CAST(sum(bi) AS BIGINT) AS bytes_in,
       count(*) AS connections
FROM e GROUP BY day, host
"""

TOP_TALKERS_PER_DAY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (uid) * FROM conn_log),
g AS (SELECT {_DAY} AS day, id_orig_h,
             CAST(sum(coalesce(orig_bytes, 0) + coalesce(resp_bytes, 0)) AS BIGINT) AS total_bytes
      FROM c GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, id_orig_h, total_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, id_orig_h) AS rank FROM g)
WHERE rank <= 10
"""

FAILED_CONNECTION_RATE_SQL = """
WITH c AS (SELECT DISTINCT ON (uid) * FROM conn_log)
SELECT id_orig_h, count(*) AS attempts, count(*) FILTER (WHERE conn_state IN ('S0', 'REJ')) AS failed,
       count(*) FILTER (WHERE conn_state IN ('S0', 'REJ')) / count(*) AS failed_ratio
FROM c GROUP BY id_orig_h HAVING count(*) >= 20
"""

LONG_CONNECTIONS_SQL = """
SELECT DISTINCT ON (uid) uid, ts, id_orig_h, id_resp_h, id_resp_p, proto, duration,
       CAST(coalesce(orig_bytes, 0) + coalesce(resp_bytes, 0) AS BIGINT) AS total_bytes
FROM conn_log WHERE duration >= 3600
"""

SERVICE_PORT_ROLLUP_SQL = """
SELECT CASE grouping(proto, id_resp_p) WHEN 0 THEN 'port' WHEN 1 THEN 'proto' ELSE 'all' END AS level,
       proto, id_resp_p, count(*) AS connections,
       CAST(coalesce(sum(coalesce(orig_bytes, 0) + coalesce(resp_bytes, 0)), 0) AS BIGINT) AS bytes,
       count(DISTINCT id_orig_h) AS hosts
FROM conn_log GROUP BY ROLLUP (proto, id_resp_p)
"""

CAPTURE_LOSS_SQL = """
SELECT (epoch_us(ts) + 450000000) // 900000000 * 900 AS time,
       CAST(sum(missed_bytes) AS BIGINT) AS missed_bytes,
       CAST(coalesce(sum(orig_bytes), 0) + coalesce(sum(resp_bytes), 0) AS BIGINT) AS total_bytes,
       CASE WHEN coalesce(sum(orig_bytes), 0) + coalesce(sum(resp_bytes), 0) <> 0
            THEN sum(missed_bytes) / (coalesce(sum(orig_bytes), 0) + coalesce(sum(resp_bytes), 0)) END
         AS loss_ratio
FROM conn_log GROUP BY 1
"""

IMPORT_LAG_HISTOGRAM_SQL = f"""
SELECT log_date, CAST(log_date - {_DAY} AS INTEGER) AS lag_days, count(*) AS rows,
       CAST(coalesce(sum(coalesce(orig_bytes, 0) + coalesce(resp_bytes, 0)), 0) AS BIGINT) AS late_bytes
FROM conn_log GROUP BY 1, 2
"""

DEDUP_CONNECTIONS_SQL = "SELECT DISTINCT ON (uid) * FROM conn_log"

BEACONING_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT ON (uid) uid, ts, id_orig_h, id_resp_h, id_resp_p FROM conn_log),
g AS (SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (
                  PARTITION BY id_orig_h, id_resp_h, id_resp_p ORDER BY ts)) / 1e6 AS gap FROM c),
s AS (SELECT id_orig_h, id_resp_h, id_resp_p, count(*) AS connections, avg(gap) AS mean_gap_s,
             stddev_pop(gap) AS sd FROM g GROUP BY 1, 2, 3)
SELECT id_orig_h, id_resp_h, id_resp_p, connections, mean_gap_s, sd / mean_gap_s AS cv
FROM s WHERE connections >= 20 AND mean_gap_s >= 10 AND sd / mean_gap_s <= 0.1
"""

HOST_ACTIVITY_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (uid) * FROM conn_log),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM c WINDOW w AS (PARTITION BY id_orig_h ORDER BY ts)),
s AS (SELECT *, sum(st) OVER (PARTITION BY id_orig_h ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT id_orig_h, min(ts) AS session_start, max(ts) AS session_end, count(*) AS connections,
       CAST(sum(coalesce(orig_bytes, 0) + coalesce(resp_bytes, 0)) AS BIGINT) AS bytes,
       count(DISTINCT id_resp_h) AS destinations
FROM s GROUP BY id_orig_h, sid
"""

PORT_SCAN_SUSPECTS_SQL = """
WITH c AS (SELECT DISTINCT ON (uid) uid, ts, id_orig_h, id_resp_h, id_resp_p,
                  conn_state IN ('S0', 'REJ', 'RSTOS0', 'RSTRH', 'SH', 'SHR') AS failed FROM conn_log)
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start, id_orig_h,
       count(*) AS attempts, count(*) FILTER (WHERE failed) AS failed,
       count(DISTINCT CASE WHEN failed THEN {'h': id_resp_h, 'p': id_resp_p} END) AS targets,
       count(DISTINCT CASE WHEN failed THEN id_resp_h END) AS hosts,
       count(DISTINCT CASE WHEN failed THEN id_resp_p END) AS ports
FROM c GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN failed THEN {'h': id_resp_h, 'p': id_resp_p} END) >= 20
   AND count(*) FILTER (WHERE failed) >= 0.5 * count(*)
"""
