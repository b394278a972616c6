"""What hosts did around the time they received a known-bad file, from all logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.detections import malware_hash_match

# The column of each log that says what an event was about.
DETAILS = {"conn": "service", "dns": "query", "http": "uri", "ssh": "client", "ssl": "server_name",
           "ftp": "command", "files": "filename"}
BIN_S = 60


def receivers(files: DataFrame, site_lists: DataFrame) -> DataFrame:
    """``host, fuid, us``: who received each known-bad file, and when in epoch microseconds."""
    bad = malware_hash_match(files, site_lists).select("fuid").distinct()
    host = F.when(~F.col("is_orig"), F.col("id_orig_h")).otherwise(F.col("id_resp_h"))
    return (files.select(host.alias("host"), "fuid", F.unix_micros("ts").alias("us"))
            .filter(F.col("host").isNotNull()).join(bad, "fuid", "left_semi").distinct())


def alert_spans(alerts: DataFrame, window_s: int, bin_s: int = BIN_S) -> DataFrame:
    """``host, bin, begin, end, alerts``: spans of time in which the number of alerts near by is the same.

    An alert counts from ``window_s`` before to ``window_s`` after it, both ends
    included. Its time is cut at the borders of bins, and within each host's bin
    a running sum over where alerts begin and end to count gives the spans. So a
    moment lies in one span at most, however many alerts a host has, and no task
    orders more than one bin of one host.
    """
    reach, width = int(window_s) * 1_000_000, int(bin_s) * 1_000_000
    bin_of = lambda us: F.floor(us / F.lit(width)).cast("bigint")
    near = alerts.withColumn("bin", F.explode(F.sequence(bin_of(F.col("us") - reach), bin_of(F.col("us") + reach))))
    last = (F.col("bin") + 1) * width  # the first moment after the bin
    begin = F.greatest(F.col("us") - reach, F.col("bin") * width)
    changes = near.select("host", "bin", F.explode(F.array(
        F.struct(begin.alias("begin"), F.lit(1).alias("n")),
        F.struct(F.least(F.col("us") + reach + 1, last).alias("begin"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.groupBy("host", "bin", "c.begin").agg(F.sum("c.n").alias("n"))
    w = Window.partitionBy("host", "bin").orderBy("begin")
    return (changes.withColumn("end", F.lead("begin").over(w) - 1)
            .withColumn("alerts", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter(F.col("alerts") > 0).select("host", "bin", "begin", "end", "alerts"))


def _events(log: DataFrame, kind: str, spans: DataFrame, bin_s: int) -> DataFrame:
    """The log's rows within the spans of one of their hosts, copies once."""
    if kind == "files":
        log = log.withColumn("content", F.sha2("content", 256))  # tells rows apart as well as the bytes do
    columns = log.columns
    us: Column = F.unix_micros("ts")
    rows = log.select("*", F.explode(F.array_distinct(F.array("id_orig_h", "id_resp_h"))).alias("_host"), us.alias("_us"))
    rows = rows.withColumn("_bin", F.floor(F.col("_us") / F.lit(bin_s * 1_000_000)).cast("bigint"))
    s = spans.select(*[F.col(c).alias(f"_span_{c}") for c in spans.columns])
    hits = rows.join(s, (F.col("_host") == F.col("_span_host")) & (F.col("_bin") == F.col("_span_bin"))
                     & F.col("_us").between(F.col("_span_begin"), F.col("_span_end")))
    hits = hits.select(*columns, "_host", "_span_alerts").distinct()
    peer = F.when(F.col("_host") == F.col("id_orig_h"), F.col("id_resp_h")).otherwise(F.col("id_orig_h"))
    return hits.select(F.col("_host").alias("host"), "ts", F.lit(kind).alias("log"), "uid", peer.alias("peer"),
                       F.col(DETAILS[kind]).alias("detail"), F.col("_span_alerts").alias("alerts"))


def incident_timeline(logs: dict[str, DataFrame], site_lists: DataFrame, window_s: int = 1800,
                      bin_s: int = BIN_S) -> DataFrame:
    """Every event within ``window_s`` seconds of a known-bad file that one of its hosts received.

    ``logs`` has a table for each key of ``DETAILS``. An event is listed for each
    of its hosts with alerts near by, with their number.
    """
    spans = alert_spans(receivers(logs["files"], site_lists), window_s, bin_s).checkpoint()
    found = None
    for kind in DETAILS:
        rows = _events(logs[kind], kind, spans, bin_s)
        found = rows if found is None else found.unionByName(rows)
    return found


# Reference SQL (DuckDB dialect) with the default window.
def _log_sql(kind: str, detail: str) -> str:
    return f"""
  SELECT h.host, e.ts, '{kind}' AS log, e.uid,
         CASE WHEN h.host = e.id_orig_h THEN e.id_resp_h ELSE e.id_orig_h END AS peer, e.{detail} AS detail,
         (SELECT count(DISTINCT fuid) FROM alerts a WHERE a.host = h.host
            AND abs(epoch_us(a.ts) - epoch_us(e.ts)) <= 1800000000) AS alerts
  FROM (SELECT DISTINCT * FROM {kind}_log) e JOIN (SELECT DISTINCT host FROM alerts) h
    ON h.host = e.id_orig_h OR h.host = e.id_resp_h"""


INCIDENT_TIMELINE_SQL = f"""
WITH alerts AS (
  SELECT DISTINCT fuid, ts, CASE WHEN NOT is_orig THEN id_orig_h ELSE id_resp_h END AS host FROM files_log
  WHERE content IS NOT NULL
    AND sha1(content) IN (SELECT lower(trim(item)) FROM site_lists WHERE list_name = 'bad_sha1'))
SELECT * FROM ({" UNION ALL ".join(_log_sql(k, d) for k, d in DETAILS.items())}) WHERE alerts > 0
"""
