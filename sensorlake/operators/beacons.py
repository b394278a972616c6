"""Exact distribution of the gaps between connections, for every pair of hosts and port."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["id_orig_h", "id_resp_h", "id_resp_p"]
SHARES = {"p10_gap_s": 10, "p25_gap_s": 25, "median_gap_s": 50, "p75_gap_s": 75, "p90_gap_s": 90}


def pair_gaps(conn: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """``gap, n``: how often each gap in microseconds occurs between a pair's neighbouring connections.

    Connections of a pair at the same moment are counted first; only different
    moments are ordered, within chunks of time. The gap before a chunk comes
    from the chunks' first and last moments.
    """
    moments = (conn.select("uid", "ts", *PAIR).distinct()
               .groupBy(*PAIR, F.unix_micros("ts").alias("us")).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("chunk", F.floor(F.col("us") / F.lit(int(chunk_s) * 1_000_000)).cast("bigint"))).checkpoint()
    within = Window.partitionBy(*PAIR, "chunk").orderBy("us")
    inner = moments.select(*PAIR, (F.col("us") - F.lag("us").over(within)).alias("gap"), F.lit(1).cast("bigint").alias("n"))
    chunks = moments.groupBy(*PAIR, "chunk").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    earlier = Window.partitionBy(*PAIR).orderBy("chunk")
    between = chunks.select(*PAIR, (F.col("first") - F.lag("last").over(earlier)).alias("gap"), F.lit(1).cast("bigint").alias("n"))
    same = moments.filter("n > 1").select(*PAIR, F.lit(0).cast("bigint").alias("gap"), (F.col("n") - 1).alias("n"))
    gaps = inner.unionByName(between).unionByName(same).filter("gap is not null")
    return gaps.groupBy(*PAIR, "gap").agg(F.sum("n").alias("n"))


def _reached(counts: DataFrame, value: str) -> DataFrame:
    """``counts`` with ``upto``, the number of a pair's gaps up to this value, and ``total``.

    A pair has few different gaps, however many connections: those within four
    weeks add up to four weeks, so there can be at most about two million.
    """
    w = Window.partitionBy(*[F.col(c) for c in PAIR]).orderBy(value)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (counts.withColumn("upto", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("total", F.sum("n").over(everything)))


def _at_share(value: str, percent: int):
    """The least value up to which ``percent`` per cent of the gaps lie."""
    return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col(value)))


def beacon_jitter_profiles(conn: DataFrame) -> DataFrame:
    """Least, greatest and typical gaps per pair, and how far gaps stray from the median.

    Equal gaps are counted and the percentiles read off running sums over the
    different gaps, so they are exact and no group is collected. ``jitter`` is
    the median distance from the median gap as a share of it: near 0 for
    scheduled check-ins, null when the median gap is 0.
    """
    gaps = pair_gaps(conn).checkpoint()
    profile = _reached(gaps, "gap").groupBy(*PAIR).agg(
        F.max("total").alias("gaps"), F.min("gap").alias("min_gap_s"), F.max("gap").alias("max_gap_s"),
        *[_at_share("gap", percent).alias(name) for name, percent in SHARES.items()]).checkpoint()
    p = profile.select(*[F.col(c).alias(f"_{c}") for c in PAIR], "median_gap_s")
    same = F.lit(True)
    for c in PAIR:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    strays = gaps.join(p, same).withColumn("stray", F.abs(F.col("gap") - F.col("median_gap_s")))
    strays = strays.groupBy(*PAIR, "stray").agg(F.sum("n").alias("n"), F.first("median_gap_s").alias("median"))
    jitter = _reached(strays, "stray").groupBy(*[F.col(c).alias(f"_{c}") for c in PAIR]).agg(
        (_at_share("stray", 50) / F.nullif(F.first("median"), F.lit(0))).alias("jitter"))
    seconds = [(F.col(c) / F.lit(1e6)).alias(c) for c in ("min_gap_s", *SHARES, "max_gap_s")]
    return profile.join(jitter, same).select(*PAIR, "gaps", *seconds, "jitter")


# Reference SQL (DuckDB dialect): quantile_disc over the gaps is the same rule.
BEACON_JITTER_PROFILES_SQL = """
WITH c AS (SELECT DISTINCT uid, epoch_us(ts) AS us, id_orig_h, id_resp_h, id_resp_p FROM conn_log),
g AS (SELECT id_orig_h, id_resp_h, id_resp_p,
             us - lag(us) OVER (PARTITION BY id_orig_h, id_resp_h, id_resp_p ORDER BY us) AS gap FROM c),
p AS (SELECT id_orig_h, id_resp_h, id_resp_p, count(*) AS gaps, min(gap) AS lo, max(gap) AS hi,
             quantile_disc(gap, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q
      FROM g WHERE gap IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.id_orig_h, p.id_resp_h, p.id_resp_p, any_value(gaps) AS gaps, any_value(lo) / 1e6, any_value(q)[1] / 1e6,
       any_value(q)[2] / 1e6, any_value(q)[3] / 1e6, any_value(q)[4] / 1e6, any_value(q)[5] / 1e6, any_value(hi) / 1e6,
       quantile_disc(abs(gap - q[3]), 0.5) / nullif(any_value(q)[3], 0) AS jitter
FROM p JOIN g ON p.id_orig_h = g.id_orig_h AND p.id_resp_h = g.id_resp_h AND p.id_resp_p = g.id_resp_p
WHERE gap IS NOT NULL GROUP BY 1, 2, 3
"""
