"""Host graphs: connected clusters, PageRank centrality and lateral reach.

Each algorithm is an iteration of joins and aggregations over DataFrames.
Edges are reduced to distinct pairs first (much smaller than the connection
log). Every round's result is checkpointed to the session's shared folder,
which cuts the lineage so a lost executor costs one round, not the whole job,
and the loop stops when a round changes nothing (or, for PageRank, when the
largest relative change falls under the tolerance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.addresses import Network, is_local
from sensorlake.operators.traffic import ESTABLISHED


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def local_edges(conn: DataFrame, nets: list[Network]) -> DataFrame:
    """Distinct undirected edges between different local hosts, both directions."""
    e = (conn.select("id_orig_h", "id_resp_h").distinct()
         .filter((F.col("id_orig_h") != F.col("id_resp_h"))
                 & is_local("id_orig_h", nets) & is_local("id_resp_h", nets)))
    a = e.select(F.col("id_orig_h").alias("src"), F.col("id_resp_h").alias("dst"))
    return a.unionByName(a.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``host, component``: the smallest address text reachable from each host.

    Minimum-label propagation with pointer jumping: each round every vertex
    takes the smallest label among itself and its neighbours, then the label
    of that label, so a chain of length d settles in about log2(d) rounds.
    """
    edges = _cut(edges)
    labels = _cut(edges.select(F.col("src").alias("host")).distinct()
                  .withColumn("component", F.col("host")))
    while True:
        offered = (edges.join(labels.withColumnRenamed("host", "src"), "src")
                   .groupBy(F.col("dst").alias("host")).agg(F.min("component").alias("offer")))
        step = (labels.join(offered, "host", "left")
                .select("host", F.col("component").alias("_old"),
                        F.least("component", F.coalesce("offer", "component")).alias("component")))
        parent = step.select(F.col("host").alias("component"), F.col("component").alias("_jump"))
        nxt = _cut(step.join(parent, "component", "left")
                   .select("host", F.least("component", F.coalesce("_jump", "component")).alias("component"),
                           "_old"))
        if nxt.filter(F.col("component") < F.col("_old")).limit(1).count() == 0:
            return nxt.drop("_old")
        labels = nxt.drop("_old")


def internal_host_components(conn: DataFrame, nets: list[Network]) -> DataFrame:
    """Local hosts grouped into clusters that talk directly or through other local hosts."""
    comp = connected_components(local_edges(conn, nets))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("host", "component", "size")


def host_pagerank(conn: DataFrame, d: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank of every address in the directed who-connects-to-whom graph.

    Edges are distinct directed pairs with different ends, each of weight 1;
    rank held by vertices without out-edges is spread evenly over all vertices.
    Iterates until the largest relative change of a rank is below ``tol``.
    """
    pairs = conn.select(F.col("id_orig_h").alias("src"), F.col("id_resp_h").alias("dst")).distinct()
    vertices = _cut(pairs.select(F.col("src").alias("host"))
                    .unionByName(pairs.select(F.col("dst").alias("host"))).distinct())
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(0.0))
    edges = pairs.filter(F.col("src") != F.col("dst"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = _cut(edges.join(outdeg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w")))
    ranks = _cut(vertices.join(outdeg.withColumnRenamed("src", "host"), "host", "left")
                 .select("host", (F.col("outdeg").isNull()).alias("dangling"),
                         F.lit(1.0 / n).alias("rank")))
    dangling = ranks.filter("dangling").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        inflow = (weighted.join(ranks.select(F.col("host").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("host")).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow")))
        base = (1.0 - d) / n + d * dangling / n
        nxt = _cut(ranks.join(inflow, "host", "left")
                   .select("host", "dangling",
                           (F.lit(base) + F.lit(d) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                           F.col("rank").alias("_old")))
        stats = nxt.agg(F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling"),
                        F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change")).first()
        ranks = nxt.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is None or stats["change"] < tol:
            return ranks.select("host", "rank")


def lateral_reach(ssh: DataFrame, conn: DataFrame, nets: list[Network]) -> DataFrame:
    """Local hosts reachable from successful outside SSH logins, with earliest arrival.

    Entries reach a local server at the login time. A local-to-local
    established connection reaches its responder at its start time when its
    originator was reached at or before then. Each round follows the steps of
    the hosts whose arrival the last one improved, until none is left.
    """
    entries = (ssh.filter(F.col("auth_success") == F.lit(True))
               .filter(is_local("id_resp_h", nets) & ~is_local("id_orig_h", nets))
               .groupBy(F.col("id_resp_h").alias("host")).agg(F.min("ts").alias("entry_at")))
    entries = _cut(entries)
    steps = _cut(conn.filter(F.col("conn_state").isin(*ESTABLISHED)
                             & (F.col("id_orig_h") != F.col("id_resp_h"))
                             & is_local("id_orig_h", nets) & is_local("id_resp_h", nets))
                 .select(F.col("id_orig_h").alias("src"), F.col("id_resp_h").alias("dst"), "ts")
                 .distinct())
    reached = entries.select("host", F.col("entry_at").alias("reached_at"), F.lit(True).alias("_changed"))
    while True:
        hop = (steps.join(reached.filter("_changed").select(F.col("host").alias("src"), F.col("reached_at").alias("src_at")), "src")
               .filter(F.col("ts") >= F.col("src_at"))
               .groupBy(F.col("dst").alias("host")).agg(F.min("ts").alias("hop_at")))
        nxt = _cut(reached.drop("_changed").join(hop, "host", "full")
                   .select("host", F.least("reached_at", "hop_at").alias("reached_at"),
                           F.coalesce(F.col("reached_at").isNull() | (F.col("hop_at") < F.col("reached_at")), F.lit(False))
                           .alias("_changed")))
        if nxt.filter(F.col("_changed")).limit(1).count() == 0:
            out = nxt.drop("_changed")
            return (out.join(entries, "host", "left")
                    .select("host", "reached_at",
                            F.coalesce(F.col("entry_at") == F.col("reached_at"), F.lit(False)).alias("entry")))
        reached = nxt
