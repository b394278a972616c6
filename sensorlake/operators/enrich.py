"""Enrichment joins: DNS names as of a time, and HTTP requests with their connection.

Spark has no as-of join. ``with_latest_name`` builds one from windows and an
equi-join: rows and DNS answers for one address are interleaved by time
inside (address, time chunk) partitions, and an answer from an earlier chunk
is carried forward through a per-chunk summary. A very busy address (a
resolver or a proxy) is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.names import normalize_name
from sensorlake.operators import detections
from sensorlake.operators.detections import NOTICE_COLUMNS
from sensorlake.operators.traffic import one_per_uid


def dns_answers(dns: DataFrame) -> DataFrame:
    """(addr, ts, name) for every answer address; the smallest name per (addr, ts)."""
    e = (dns.filter(F.col("query").isNotNull())
         .select("ts", normalize_name("query", ascii_only=False).alias("name"),
                 F.explode(F.array_distinct("answers")).alias("addr")))
    return e.filter(F.col("addr").isNotNull()).groupBy("addr", "ts").agg(F.min("name").alias("name"))


def with_latest_name(rows: DataFrame, addr: str, answers: DataFrame, out: str, chunk_s: int = 60) -> DataFrame:
    """``rows`` plus ``out``: the name in the latest answer for their address ``addr`` at or before ``ts``.

    ``answers`` is ``(addr, ts, name)`` with one row per (addr, ts). ``out`` is null when no answer precedes the row.
    """
    chunk = F.floor(F.unix_micros("_ts") / F.lit(int(chunk_s) * 1_000_000)).alias("_chunk")
    asked = rows.select(F.col(addr).alias("_addr"), F.col("ts").alias("_ts"), F.lit(None).cast("string").alias("_name"),
                        F.struct(*rows.columns).alias("_row")).select("*", chunk)
    told = (answers.select(F.col("addr").alias("_addr"), F.col("ts").alias("_ts"), F.col("name").alias("_name"))
            .select("*", chunk))
    # Within a chunk, answers and rows are read in one order; an answer comes before the rows of its own time.
    so_far = (Window.partitionBy("_addr", "_chunk").orderBy("_ts", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (told.unionByName(asked, allowMissingColumns=True)
              .withColumn("_name", F.last("_name", ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull()))
    # Before a chunk's first answer, the last one of an earlier chunk holds.
    ends = told.groupBy("_addr", "_chunk").agg(F.max(F.struct("_ts", "_name"))["_name"].alias("_end"))
    earlier = Window.partitionBy("_addr").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (asked.select("_addr", "_chunk").distinct().withColumn("_asked", F.lit(True))
               .join(ends, ["_addr", "_chunk"], "full")
               .withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier))
               .filter(F.col("_asked") & F.col("_carried").isNotNull()).select("_addr", "_chunk", "_carried"))
    return (inside.join(carried, ["_addr", "_chunk"], "left")
            .select("_row.*", F.coalesce("_name", "_carried").alias(out)))


def notice_hostnames(notices: DataFrame, dns: DataFrame) -> DataFrame:
    """Every notice with the latest resolved name of each endpoint at its time."""
    answers = dns_answers(dns)
    named = with_latest_name(notices.select(*NOTICE_COLUMNS), "id_orig_h", answers, "orig_name")
    return with_latest_name(named, "id_resp_h", answers, "resp_name")


def conn_destination_names(conn: DataFrame, dns: DataFrame) -> DataFrame:
    """Each connection's destination named by the latest DNS answer before it."""
    c = one_per_uid(conn.select("uid", "ts", "id_resp_h", "id_resp_p"))
    return with_latest_name(c, "id_resp_h", dns_answers(dns), "resp_name")


def http_with_conn(http: DataFrame, conn: DataFrame) -> DataFrame:
    """Each request (one per uid and depth) with its connection's bytes and state."""
    h = http.select("uid", "trans_depth", "ts", "method", "host", "uri", "status_code").distinct()
    c = one_per_uid(conn.select("uid", "duration", "orig_bytes", "resp_bytes", "conn_state"))
    return h.join(c, "uid", "left").select(
        "uid", "trans_depth", "ts", "method", "host", "uri", "status_code",
        "duration", "orig_bytes", "resp_bytes", "conn_state")


# Reference SQL (DuckDB dialect): DuckDB's ASOF join over answers reduced to
# the smallest name per (address, time).
_ANSWERS_SQL = """
ans AS (SELECT addr, ts, min(name) AS name FROM (
          SELECT ts, CASE WHEN lower(query) LIKE '%.' THEN left(lower(query), length(query) - 1)
                          ELSE lower(query) END AS name,
                 unnest(list_distinct(answers)) AS addr
          FROM dns_log WHERE query IS NOT NULL) GROUP BY addr, ts)"""

NOTICE_HOSTNAMES_SQL = f"""
WITH {_ANSWERS_SQL},
n AS ({detections.NOTICE_FEED_SQL}),
o AS (SELECT n.*, a.name AS orig_name FROM n ASOF LEFT JOIN ans a ON n.id_orig_h = a.addr AND n.ts >= a.ts)
SELECT o.ts, uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p, note, msg, orig_name, b.name AS resp_name
FROM o ASOF LEFT JOIN ans b ON o.id_resp_h = b.addr AND o.ts >= b.ts
"""

CONN_DESTINATION_NAMES_SQL = f"""
WITH {_ANSWERS_SQL},
c AS (SELECT DISTINCT ON (uid) uid, ts, id_resp_h, id_resp_p FROM conn_log)
SELECT uid, c.ts, id_resp_h, id_resp_p, a.name AS resp_name
FROM c ASOF LEFT JOIN ans a ON c.id_resp_h = a.addr AND c.ts >= a.ts
"""

HTTP_WITH_CONN_SQL = """
WITH h AS (SELECT DISTINCT ON (uid, trans_depth) * FROM http_log),
c AS (SELECT DISTINCT ON (uid) uid, duration, orig_bytes, resp_bytes, conn_state FROM conn_log)
SELECT h.uid, trans_depth, ts, method, host, uri, status_code, duration, orig_bytes, resp_bytes, conn_state
FROM h LEFT JOIN c ON h.uid = c.uid
"""
