"""DNS-log analytics: failures, first sightings, tunnelling, heavy names.

Name comparisons use ``normalize_name`` (ASCII lower case, one trailing dot
removed) except where a job keeps the name exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.addresses import LOCAL_NETS_SQL, Network, is_local, local_addresses_sql
from sensorlake.functions.names import normalize_name, parent_domain, query_key
from sensorlake.functions.timefn import utc_day


def dns_nxdomain_by_host(dns: DataFrame) -> DataFrame:
    """Per client and UTC day: requests, NXDOMAIN answers, distinct failing names."""
    nx = F.col("rcode_name") == "NXDOMAIN"
    return (dns.groupBy(utc_day().alias("day"), "id_orig_h")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.coalesce(nx, F.lit(False))).alias("nxdomain"),
                 F.countDistinct(F.when(nx, normalize_name("query", ascii_only=False))).alias("nx_names")))


def newly_seen_domains(dns: DataFrame) -> DataFrame:
    """Each name's first query time and day, clients that day and total requests.

    Aggregating per (name, day) first and then taking the earliest day per
    name avoids joining back to the raw rows.
    """
    d = dns.select("ts", "id_orig_h", normalize_name("query").alias("name")) \
           .filter(F.col("name").isNotNull())
    per_day = (d.groupBy("name", utc_day().alias("day"))
               .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"),
                    F.countDistinct("id_orig_h").alias("clients")))
    return (per_day.groupBy("name")
            .agg(F.min(F.struct("day", "first_ts", "clients")).alias("f"),
                 F.sum("n").alias("total_requests"))
            .select("name", F.col("f.first_ts").alias("first_seen"),
                    F.col("f.day").alias("first_day"),
                    F.col("f.clients").alias("clients_first_day"), "total_requests"))


def dns_tunneling_suspects(dns: DataFrame, min_length: int = 52,
                           min_queries: int = 10) -> DataFrame:
    """Clients sending many long names under one parent domain."""
    d = (dns.select("id_orig_h", normalize_name("query").alias("name"))
         .filter(F.length("name") >= min_length)
         .withColumn("parent", parent_domain(F.col("name"))))
    return (d.groupBy("id_orig_h", "parent")
            .agg(F.count(F.lit(1)).alias("long_queries"),
                 F.countDistinct("name").alias("distinct_long"),
                 F.max(F.length("name")).cast("int").alias("max_length"))
            .filter(F.col("long_queries") >= min_queries))


def local_zones(site_lists: DataFrame) -> list[str]:
    """The site's DNS zones: trimmed, lower case, without a trailing dot."""
    rows = (site_lists.filter(F.col("list_name") == "local_zone")
            .select(normalize_name(F.trim("item")).alias("z")).distinct().collect())
    return sorted({r["z"] for r in rows if r["z"]})


def in_zones(name, zones: list[str]):
    """True when the name equals a zone or ends with '.' + zone."""
    cond = F.lit(False)
    for z in zones:
        cond = cond | (name == F.lit(z)) | name.endswith("." + z)
    return cond


def external_dns_names(dns: DataFrame, nets: list[Network], zones: list[str]) -> DataFrame:
    """Names outside the local zones that resolve to local addresses."""
    d = (dns.select("ts", normalize_name("query").alias("query"), "answers")
         .filter(F.col("query").isNotNull())
         .filter(~in_zones(F.col("query"), zones)))
    a = d.select("ts", "query", F.explode(F.array_distinct("answers")).alias("answer")) \
         .filter(is_local("answer", nets))
    return (a.groupBy("query", "answer")
            .agg(F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("requests")))


def approx_distinct_domains_per_day(dns: DataFrame) -> DataFrame:
    """Per UTC day: requests, distinct names and distinct clients, counted in one scan."""
    d = dns.select(utc_day().alias("day"), normalize_name("query").alias("name"), "id_orig_h")
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                F.countDistinct("name").cast("double").alias("est_names"),
                                F.countDistinct("id_orig_h").cast("double").alias("est_clients"))


def approx_top_dns_queries(dns: DataFrame, share: float = 0.01, tracked: int = 20_000, groups: int = 64) -> DataFrame:
    """Names that hold about ``share`` of all rows or more, with estimated counts, in one pass.

    Each task keeps a sketch of ``tracked`` names, whatever the number of different
    ones. Sketches are merged in ``groups`` tasks and then in one. All names from
    ``share`` on are returned, and none below half of it.
    """
    sketches = (dns.select(query_key().alias("query")).groupBy(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("g"))
                .agg(F.expr(f"approx_top_k_accumulate(query, {int(tracked)})").alias("sketch"), F.count(F.lit(1)).alias("n")))
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"), F.sum("n").alias("n"))
    top = F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")
    return (merged.filter(F.col("n") > 0).select("n", F.explode(top).alias("top"))
            .filter(F.col("top.count") >= 0.75 * share * F.col("n"))
            .select(F.col("top.item").alias("query"), F.col("top.count").cast("double").alias("est_count")))


def dns_fast_flux(dns: DataFrame, min_addresses: int = 5, min_networks: int = 3) -> DataFrame:
    """Names answered with many IPv4 addresses across many /24 networks in one UTC day.

    Per (day, name): distinct IPv4 answer addresses, distinct /24 networks
    among them, and the smallest TTL given with them; names with at least
    ``min_addresses`` addresses in ``min_networks`` networks are reported.
    Non-address answers (CNAME-like names) are ignored.
    """
    from sensorlake.functions.addresses import ipv4_to_long

    d = dns.filter(F.col("query").isNotNull()).select(
        utc_day().alias("day"), normalize_name("query").alias("name"),
        F.posexplode("answers").alias("i", "answer"), "ttls")
    d = (d.withColumn("ip", ipv4_to_long("answer")).filter(F.col("ip").isNotNull())
         .withColumn("ttl", F.get(F.col("ttls"), F.col("i"))))
    g = (d.groupBy("day", "name")
         .agg(F.countDistinct("ip").alias("addresses"),
              F.countDistinct(F.shiftright("ip", 8)).alias("networks"),
              F.min("ttl").alias("min_ttl")))
    return g.filter((F.col("addresses") >= min_addresses) & (F.col("networks") >= min_networks))


# Reference SQL (DuckDB dialect) with the jobs' default parameters. ``_NAME``
# lower-cases ASCII letters of query and drops one trailing dot.
_DAY = "(DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER))"
_LOW = ("translate(query, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")
_NAME = f"(CASE WHEN {_LOW} LIKE '%.' THEN left({_LOW}, length({_LOW}) - 1) ELSE {_LOW} END)"
_LNAME = "(CASE WHEN lower(query) LIKE '%.' THEN left(lower(query), length(query) - 1) ELSE lower(query) END)"

DNS_NXDOMAIN_BY_HOST_SQL = f"""
SELECT {_DAY} AS day, id_orig_h, count(*) AS requests,
       count(*) FILTER (WHERE rcode_name = 'NXDOMAIN') AS nxdomain,
       count(DISTINCT CASE WHEN rcode_name = 'NXDOMAIN' THEN {_LNAME} END) AS nx_names
FROM dns_log GROUP BY 1, 2
"""

NEWLY_SEEN_DOMAINS_SQL = f"""
WITH d AS (SELECT ts, id_orig_h, {_NAME} AS name FROM dns_log WHERE query IS NOT NULL),
f AS (SELECT name, min(ts) AS first_seen, count(*) AS total_requests FROM d GROUP BY name)
SELECT f.name, f.first_seen,
       (DATE '1970-01-01' + CAST(epoch_us(f.first_seen) // 86400000000 AS INTEGER)) AS first_day,
       (SELECT count(DISTINCT d.id_orig_h) FROM d WHERE d.name = f.name
          AND epoch_us(d.ts) // 86400000000 = epoch_us(f.first_seen) // 86400000000) AS clients_first_day,
       f.total_requests
FROM f
"""

DNS_TUNNELING_SUSPECTS_SQL = f"""
WITH d AS (SELECT id_orig_h, {_NAME} AS name FROM dns_log WHERE query IS NOT NULL),
l AS (SELECT id_orig_h, name,
             CASE WHEN len(string_split(name, '.')) <= 2 THEN name
                  ELSE array_to_string(string_split(name, '.')[-2:], '.') END AS parent
      FROM d WHERE length(name) >= 52)
SELECT id_orig_h, parent, count(*) AS long_queries, count(DISTINCT name) AS distinct_long,
       CAST(max(length(name)) AS INTEGER) AS max_length
FROM l GROUP BY 1, 2 HAVING count(*) >= 10
"""

EXTERNAL_DNS_NAMES_SQL = f"""
WITH {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT unnest(answers) AS addr FROM dns_log")},
zones AS (SELECT DISTINCT CASE WHEN z LIKE '%.' THEN left(z, length(z) - 1) ELSE z END AS zone
          FROM (SELECT translate(trim(item), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS z
                FROM site_lists WHERE list_name = 'local_zone')),
d AS (SELECT ts, {_NAME} AS query, list_distinct(answers) AS answers FROM dns_log
      WHERE query IS NOT NULL),
e AS (SELECT ts, query, unnest(answers) AS answer FROM d
      WHERE NOT EXISTS (SELECT 1 FROM zones WHERE d.query = zone OR d.query LIKE '%.' || zone))
SELECT query, answer, min(ts) AS first_seen, count(*) AS requests
FROM e WHERE answer IN (SELECT addr FROM loc) GROUP BY 1, 2
"""

DNS_FAST_FLUX_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, {_NAME} AS name, answers[i + 1] AS answer, ttls[i + 1] AS ttl
           FROM (SELECT *, unnest(range(len(answers))) AS i FROM dns_log
                 WHERE query IS NOT NULL AND answers IS NOT NULL)),
v AS (SELECT day, name, ttl,
             list_reduce(list_transform(string_split(answer, '.'), lambda o: o::BIGINT),
                         lambda x, y: x * 256 + y) AS ip
      FROM d WHERE regexp_full_match(answer, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
        AND list_bool_and(list_transform(string_split(answer, '.'), lambda o: o::INT <= 255)))
SELECT day, name, count(DISTINCT ip) AS addresses, count(DISTINCT ip // 256) AS networks,
       min(ttl) AS min_ttl
FROM v GROUP BY 1, 2 HAVING count(DISTINCT ip) >= 5 AND count(DISTINCT ip // 256) >= 3
"""
