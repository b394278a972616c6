"""Behavioural scoring: host roles, unusual connections, generated domains, forecasts.

These jobs have no single right answer; each documents its features and
rule. Everything is computed with Spark aggregates, windows and MLlib, and
the only broadcast tables have a fixed bound (character bigrams).
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.addresses import Network, is_local
from sensorlake.functions.names import normalize_name
from sensorlake.functions.timefn import utc_day
from sensorlake.operators.traffic import one_per_uid, total_bytes

# Service ports that mark a host's role: printing and proxy services.
PRINTER_PORTS = (515, 631, 9100)
PROXY_PORTS = (3128, 8080, 8000)

ROLE_FEATURES = ["conns_out", "peers_out", "ports_out", "conns_in", "clients_in", "ports_in",
                 "bytes_out", "bytes_in", "dns_requests", "http_requests", "printer_in", "proxy_in"]


def host_profiles(conn: DataFrame, dns: DataFrame, http: DataFrame) -> DataFrame:
    """Per address: connection fan-out and fan-in, bytes, DNS and HTTP activity."""
    c = one_per_uid(conn.select("uid", "id_orig_h", "id_resp_h", "id_resp_p", "orig_bytes", "resp_bytes"))
    ob = F.coalesce("orig_bytes", F.lit(0))
    rb = F.coalesce("resp_bytes", F.lit(0))
    out = c.groupBy(F.col("id_orig_h").alias("host")).agg(
        F.count(F.lit(1)).alias("conns_out"), F.approx_count_distinct("id_resp_h").alias("peers_out"),
        F.approx_count_distinct("id_resp_p").alias("ports_out"),
        F.sum(ob).alias("b_sent"), F.sum(rb).alias("b_recv"))
    inc = c.groupBy(F.col("id_resp_h").alias("host")).agg(
        F.count(F.lit(1)).alias("conns_in"), F.approx_count_distinct("id_orig_h").alias("clients_in"),
        F.approx_count_distinct("id_resp_p").alias("ports_in"),
        F.sum(rb).alias("b_served"), F.sum(ob).alias("b_taken"),
        F.count_if(F.col("id_resp_p").isin(*PRINTER_PORTS)).alias("printer_in"),
        F.count_if(F.col("id_resp_p").isin(*PROXY_PORTS)).alias("proxy_in"))
    d = dns.groupBy(F.col("id_orig_h").alias("host")).agg(F.count(F.lit(1)).alias("dns_requests"))
    h = http.groupBy(F.col("id_orig_h").alias("host")).agg(F.count(F.lit(1)).alias("http_requests"))
    p = out.join(inc, "host", "full").join(d, "host", "full").join(h, "host", "full")
    p = p.select("host", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                           ["conns_out", "peers_out", "ports_out", "conns_in", "clients_in", "ports_in",
                            "dns_requests", "http_requests", "printer_in", "proxy_in"]],
                 (F.coalesce("b_sent", F.lit(0)) + F.coalesce("b_served", F.lit(0))).alias("bytes_out"),
                 (F.coalesce("b_recv", F.lit(0)) + F.coalesce("b_taken", F.lit(0))).alias("bytes_in"))
    return p


def host_role_clusters(conn: DataFrame, dns: DataFrame, http: DataFrame, k: int = 6,
                       seed: int = 7, proxy_share: float = 0.05) -> DataFrame:
    """Group hosts by log-scaled traffic profile (MLlib k-means) and give each a role.

    ``cluster`` is the k-means group of similar profiles. ``role`` follows
    from the host's own profile: ``printer`` when most inbound connections hit
    printing ports, ``proxy`` when most hit proxy ports from at least ten
    clients or when the host originates at least ``proxy_share`` of all
    connections (a forwarding gateway), ``server`` when inbound connections dominate,
    ``client`` when outbound ones do, otherwise ``mixed``. The feature table
    (one row per address) is checkpointed once, so the k-means rounds do not
    recompute the profile joins.
    """
    prof = host_profiles(conn, dns, http)
    logged = prof.select("host", *ROLE_FEATURES,
                         *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in ROLE_FEATURES])
    vec = VectorAssembler(inputCols=[f"l_{c}" for c in ROLE_FEATURES], outputCol="raw").transform(logged)
    vec = vec.checkpoint(eager=True)
    scaled = (StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
              .fit(vec).transform(vec).checkpoint(eager=True))
    stats = scaled.agg(F.count(F.lit(1)).alias("n"), F.sum("conns_out").alias("total")).first()
    model = KMeans(k=max(1, min(k, stats["n"])), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("host", F.col("cluster").cast("int"), *ROLE_FEATURES)
    total = float(stats["total"] or 0)
    role = (F.when(F.col("printer_in") > 0.5 * F.col("conns_in"), "printer")
            .when(((F.col("proxy_in") > 0.5 * F.col("conns_in")) & (F.col("clients_in") >= 10))
                  | (F.col("conns_out") >= F.lit(proxy_share * total)) & (F.lit(total) > 0), "proxy")
            .when(F.col("conns_in") > 3 * F.col("conns_out"), "server")
            .when(F.col("conns_out") > 3 * F.col("conns_in"), "client")
            .otherwise("mixed"))
    return assigned.select("host", "cluster", role.alias("role"), "conns_out", "conns_in",
                           "peers_out", "clients_in", "bytes_out", "bytes_in")


def conn_anomaly_scores(conn: DataFrame) -> DataFrame:
    """Score each connection by how far it departs from its originator's habits.

    Per originator: robust z-scores (distance from the median in units of the
    median absolute deviation, from bounded quantile summaries) of log total
    bytes and log duration, plus the surprise ``-log2 p`` of the responder port
    among the originator's connections. ``score`` is their sum.
    """
    c = one_per_uid(conn.select("uid", "ts", "id_orig_h", "id_resp_h", "id_resp_p", "duration",
                                "orig_bytes", "resp_bytes"))
    c = (c.withColumn("lb", F.log1p(total_bytes().cast("double")))
         .withColumn("ld", F.log1p(F.coalesce(F.col("duration"), F.lit(0.0)))))
    med = c.groupBy("id_orig_h").agg(
        F.percentile_approx("lb", 0.5, 1000).alias("mb"), F.percentile_approx("ld", 0.5, 1000).alias("md"),
        F.count(F.lit(1)).alias("n"))
    dev = (c.join(med, "id_orig_h")
           .withColumn("ab", F.abs(F.col("lb") - F.col("mb")))
           .withColumn("ad", F.abs(F.col("ld") - F.col("md"))))
    mad = dev.groupBy("id_orig_h").agg(F.percentile_approx("ab", 0.5, 1000).alias("madb"),
                                       F.percentile_approx("ad", 0.5, 1000).alias("madd"))
    ports = c.groupBy("id_orig_h", "id_resp_p").agg(F.count(F.lit(1)).alias("np"))
    floor = F.lit(0.1)
    scored = (dev.join(mad, "id_orig_h").join(ports, ["id_orig_h", "id_resp_p"])
              .withColumn("z_bytes", F.col("ab") / F.greatest(1.4826 * F.col("madb"), floor))
              .withColumn("z_duration", F.col("ad") / F.greatest(1.4826 * F.col("madd"), floor))
              .withColumn("port_surprise", -F.log2(F.col("np") / F.col("n"))))
    return scored.select("uid", "ts", "id_orig_h", "id_resp_h", "id_resp_p", "z_bytes", "z_duration",
                         "port_surprise",
                         (F.col("z_bytes") + F.col("z_duration") + F.col("port_surprise")).alias("score"))


# Labels under which countries register names, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def registrable_label(name):
    """The label that its owner chose: before ``com`` or ``co.uk``, or the name itself."""
    labels = F.split(name, r"\.", -1)
    shared = (F.size(labels) >= 3) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*REGISTRY_LABELS)
    return F.when(F.size(labels) >= 2, F.get(labels, F.size(labels) - F.when(shared, 3).otherwise(2))).otherwise(name)


def dga_domain_scores(dns: DataFrame) -> DataFrame:
    """Score DNS names by how machine-generated their registrable label looks.

    Features of the label: length, Shannon entropy of its characters, digit
    share, and the mean log-probability of its character bigrams under a
    bigram model trained on all labels seen (characters outside ``[a-z0-9-]``
    folded into one symbol, so at most 38 x 38 bigrams and the model is
    broadcast). ``score`` grows with entropy, digits and length and
    falls with bigram likelihood; NXDOMAIN answers add to it.
    """
    d = dns.filter(F.col("query").isNotNull()).select(
        normalize_name("query").alias("name"), "id_orig_h",
        (F.col("rcode_name") == "NXDOMAIN").alias("nx"))
    names = (d.groupBy("name").agg(F.count(F.lit(1)).alias("requests"),
                                   F.approx_count_distinct("id_orig_h").alias("clients"),
                                   F.count_if(F.coalesce("nx", F.lit(False))).alias("nx_requests"))
             .withColumn("label", registrable_label(F.col("name"))))
    chars = F.split(F.col("label"), "")
    n = F.length("label")
    entropy = F.aggregate(
        F.array_distinct(chars), F.lit(0.0),
        lambda acc, ch: acc - (F.size(F.filter(chars, lambda x: x == ch)) / n)
        * F.log2(F.size(F.filter(chars, lambda x: x == ch)) / n))
    feats = (names.withColumn("length", n)
             .withColumn("entropy", F.when(n > 0, entropy).otherwise(0.0))
             .withColumn("digit_share", F.when(n > 0, F.length(F.regexp_replace("label", "[^0-9]", "")) / n)
                         .otherwise(0.0)))
    # Characters outside [a-z0-9-] share one symbol, so there are at most
    # 38 x 38 distinct bigrams whatever the names contain.
    folded = F.regexp_replace(F.lower(F.col("label")), "[^a-z0-9-]", "?")
    grams = feats.select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.substring(folded, i, 2))).alias("bg")).filter(F.length("bg") == 2)
    counts = grams.groupBy("bg").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).first()[0] or 1
    model = counts.select("bg", F.log2(F.col("c") / F.lit(float(total))).alias("lp"))
    if model.count() > 38 * 38:
        raise AssertionError("bigram model larger than its alphabet allows")
    floor = math.log2(1.0 / (total + 1))
    lik = (grams.join(F.broadcast(model), "bg", "left")
           .groupBy("label").agg(F.avg(F.coalesce("lp", F.lit(floor))).alias("bigram_logp")))
    out = feats.join(lik, "label", "left").withColumn("bigram_logp", F.coalesce("bigram_logp", F.lit(floor)))
    score = (F.col("entropy") + 2.0 * F.col("digit_share") + F.log2(F.col("length") + 1) / 2
             - F.col("bigram_logp") / 4 + F.when(F.col("nx_requests") > 0, 1.0).otherwise(0.0))
    return out.select("name", "label", "length", "entropy", "digit_share", "bigram_logp",
                      "requests", "clients", "nx_requests", score.alias("score"))


def traffic_volume_forecast(conn: DataFrame, nets: list[Network], history_days: int = 7,
                            z_limit: float = 3.0) -> DataFrame:
    """Daily bytes per local host against a forecast from its previous days.

    Each host's days are filled with zeros between its first and last active
    day. The forecast for a day is the mean of the previous ``history_days``
    days and its spread their standard deviation; ``flagged`` marks days
    more than ``z_limit`` spreads away. One extra row per host carries the
    forecast for the day after its last day (``bytes`` null).
    """
    c = one_per_uid(conn.select("uid", "ts", "id_orig_h", "id_resp_h", "orig_bytes", "resp_bytes"))
    e = c.select(utc_day().alias("day"), F.explode(F.array(
        F.when(is_local("id_orig_h", nets), F.col("id_orig_h")),
        F.when(is_local("id_resp_h", nets) & (F.col("id_resp_h") != F.col("id_orig_h")),
               F.col("id_resp_h")))).alias("host"), total_bytes().alias("b")) \
        .filter(F.col("host").isNotNull())
    daily = e.groupBy("host", "day").agg(F.sum("b").alias("bytes"))
    span = daily.groupBy("host").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    grid = span.select("host", F.explode(F.sequence("d0", F.date_add("d1", 1))).alias("day"), "d1")
    full = (grid.join(daily, ["host", "day"], "left")
            .withColumn("bytes", F.when(F.col("day") <= F.col("d1"), F.coalesce("bytes", F.lit(0)))))
    w = Window.partitionBy("host").orderBy("day").rowsBetween(-history_days, -1)
    out = (full.withColumn("forecast_bytes", F.avg("bytes").over(w))
           .withColumn("spread", F.stddev_pop("bytes").over(w))
           .withColumn("history", F.count("bytes").over(w)))
    z = (F.col("bytes") - F.col("forecast_bytes")) / F.greatest(F.col("spread"), F.lit(1.0))
    return (out.withColumn("z", F.when(F.col("history") >= 2, z))
            .withColumn("flagged", F.coalesce(F.abs(F.col("z")) > z_limit, F.lit(False)))
            .select("host", "day", "bytes", "forecast_bytes", "z", "flagged"))
