"""Asset tracking: local hosts, services, certificates and software per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.addresses import LOCAL_NETS_SQL, Network, is_local, local_addresses_sql
from sensorlake.functions.timefn import utc_day
from sensorlake.operators.traffic import ESTABLISHED
from sensorlake.session import bounded_broadcast

# Software banners: an HTTP user agent ``Name/1.2`` and an SSH banner
# ``SSH-2.0-Name_1.2``; group 1 is the product, group 2 its version.
HTTP_SOFTWARE = r"^([A-Za-z][A-Za-z0-9 ._-]*?)/([0-9][0-9A-Za-z.]*)"
SSH_SOFTWARE = r"^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)"


def known_hosts(conn: DataFrame, nets: list[Network]) -> DataFrame:
    """Local hosts seen in established connections, per UTC day, first time seen."""
    est = conn.filter(F.col("conn_state").isin(*ESTABLISHED))
    h = est.select("ts", F.explode(F.array("id_orig_h", "id_resp_h")).alias("host"))
    return (h.filter(is_local("host", nets))
            .groupBy(utc_day().alias("day"), "host").agg(F.min("ts").alias("first_seen")))


def known_services(conn: DataFrame, nets: list[Network]) -> DataFrame:
    """Services local hosts answered on, per day, with the protocols detected."""
    ok = (((F.col("proto") == "tcp") & F.col("conn_state").isin(*ESTABLISHED))
          | ((F.col("proto") == "udp") & (F.col("resp_pkts") > 0)))
    c = conn.filter(ok).filter(is_local("id_resp_h", nets))
    parts = F.filter(F.transform(F.split(F.col("service"), ","), lambda x: F.trim(x)),
                     lambda x: x != "")
    e = c.select("ts", "id_resp_h", "id_resp_p", "proto",
                 F.explode_outer(parts).alias("svc"))
    return (e.groupBy(utc_day().alias("day"), "id_resp_h", "id_resp_p", "proto")
            .agg(F.min("ts").alias("first_seen"),
                 F.array_sort(F.collect_set("svc")).alias("services")))


def certificates(x509: DataFrame) -> DataFrame:
    """One row per certificate fingerprint with its subject and issuer."""
    return (x509.groupBy("fingerprint")
            .agg(F.first("certificate_subject").alias("subject"),
                 F.first("certificate_issuer").alias("issuer")))


def known_certs(ssl: DataFrame, x509: DataFrame, nets: list[Network]) -> DataFrame:
    """Certificates presented by local servers, per day, with subject and issuer."""
    s = (ssl.filter(F.size("cert_chain_fps") > 0)
         .filter(is_local("id_resp_h", nets))
         .select("ts", "id_resp_h", "id_resp_p", F.col("cert_chain_fps")[0].alias("fingerprint")))
    per = (s.groupBy(utc_day().alias("day"), "id_resp_h", "id_resp_p", "fingerprint")
           .agg(F.min("ts").alias("first_seen")))
    return per.join(certificates(x509), "fingerprint").select(
        "day", "id_resp_h", "id_resp_p", "fingerprint", "first_seen", "subject", "issuer")


def software_sightings(http: DataFrame, ssh: DataFrame) -> DataFrame:
    """(ts, host, software_type, name, version) for every parsable banner."""
    def parse(df: DataFrame, text: str, host: str, kind: str, pattern: str) -> DataFrame:
        t = F.col(text)
        return (df.filter(t.rlike(pattern))
                .select("ts", F.col(host).alias("host"), F.lit(kind).alias("software_type"),
                        F.regexp_extract(t, pattern, 1).alias("name"),
                        F.regexp_extract(t, pattern, 2).alias("version")))
    return (parse(http, "user_agent", "id_orig_h", "http_client", HTTP_SOFTWARE)
            .unionByName(parse(ssh, "client", "id_orig_h", "ssh_client", SSH_SOFTWARE))
            .unionByName(parse(ssh, "server", "id_resp_h", "ssh_server", SSH_SOFTWARE)))


def software_inventory(http: DataFrame, ssh: DataFrame) -> DataFrame:
    """Product and version per host and banner type with first and last sighting."""
    return inventory_of(software_sightings(http, ssh))


def inventory_of(sightings: DataFrame) -> DataFrame:
    """``software_inventory`` from the result of ``software_sightings``."""
    return (sightings
            .groupBy("host", "software_type", "name", "version")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("sightings")))


def version_key(v: Column, width: Column) -> Column:
    """Integer sequence of a version's leading digits and dots, zero-padded to ``width``.

    An integer is its length and its digits without leading zeros, which
    orders numbers of any size as their values do.
    """
    lead = F.regexp_extract(v, r"^[0-9.]*", 0)
    parts = F.transform(F.filter(F.split(lead, r"\."), lambda x: x != ""), lambda x: F.regexp_replace(x, "^0+", ""))
    digits = lambda i: F.coalesce(F.get(parts, i), F.lit(""))
    return F.transform(F.sequence(F.lit(0), width - 1),
                       lambda i: F.struct(F.length(digits(i)).alias("length"), digits(i).alias("digits")))


def _n_parts(v: Column) -> Column:
    lead = F.regexp_extract(v, r"^[0-9.]*", 0)
    return F.size(F.filter(F.split(lead, r"\."), lambda x: x != ""))


def vulnerable_software(http: DataFrame, ssh: DataFrame, site_lists: DataFrame,
                        nets: list[Network]) -> DataFrame:
    """Local hosts whose inventoried version lies in a listed vulnerable range."""
    return vulnerable_of(software_sightings(http, ssh), site_lists, nets)


def vulnerable_of(sightings: DataFrame, site_lists: DataFrame, nets: list[Network]) -> DataFrame:
    """``vulnerable_software`` from the result of ``software_sightings``."""
    inv = (inventory_of(sightings).filter(is_local("host", nets))
           .groupBy("host", "name", "version").agg(F.min("first_seen").alias("first_seen")))
    rules = (site_lists.filter(F.col("list_name") == "vulnerable_software")
             .select(F.lower(F.trim("item")).alias("rule_name"), "lo", "hi").distinct())
    j = inv.join(bounded_broadcast(rules), F.lower(inv["name"]) == rules["rule_name"])
    width = F.greatest(_n_parts(F.col("version")), _n_parts(F.col("lo")), _n_parts(F.col("hi")),
                       F.lit(1))
    vk, lk, hk = (version_key(F.col(c), width) for c in ("version", "lo", "hi"))
    return (j.filter((vk >= lk) & (vk < hk))
            .select("host", "name", "version", "lo", "hi", "first_seen").distinct())


def chunked_previous(df: DataFrame, key: list[str], order: list[str], value: str,
                     chunk_s: int = 300) -> DataFrame:
    """Add ``prev_<value>``: ``value`` of the previous row per key in ``order``.

    The first order column must be the timestamp ``ts``. Rows are ordered
    inside (key, time chunk) partitions, and the first row of a chunk takes the
    last value of the key's nearest earlier chunk from a small per-chunk
    summary, so no single task has to sort all rows of a busy key.
    """
    chunk = F.floor(F.unix_micros("ts") / F.lit(int(chunk_s) * 1_000_000)).cast("bigint")
    d = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*key, "_chunk").orderBy(*order)
    d = d.withColumn("_prev", F.lag(value).over(w_in)) \
         .withColumn("_first", F.row_number().over(w_in) == 1)
    last = (d.groupBy(*key, "_chunk")
            .agg(F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                                F.col(value).alias("_v"))).alias("_l"))
            .select(*key, "_chunk", F.col("_l._v").alias("_last")))
    w_ch = Window.partitionBy(*key).orderBy("_chunk")
    carry = last.withColumn("_carry", F.lag("_last").over(w_ch)).drop("_last")
    d = d.join(carry, key + ["_chunk"], "left")
    return (d.withColumn(f"prev_{value}", F.when(F.col("_first"), F.col("_carry"))
                         .otherwise(F.col("_prev")))
            .drop("_chunk", "_prev", "_first", "_carry"))


def software_version_changes(http: DataFrame, ssh: DataFrame) -> DataFrame:
    """Sightings whose version differs from the previous sighting of that product."""
    return version_changes_of(software_sightings(http, ssh))


def version_changes_of(sightings: DataFrame) -> DataFrame:
    """``software_version_changes`` from the result of ``software_sightings``."""
    s = sightings.distinct()
    key = ["host", "software_type", "name"]
    p = chunked_previous(s, key, ["ts", "version"], "version")
    return (p.filter(F.col("prev_version").isNotNull() & (F.col("prev_version") != F.col("version")))
            .select("ts", "host", "software_type", "name",
                    F.col("prev_version").alias("old_version"),
                    F.col("version").alias("new_version")))


# Reference SQL (DuckDB dialect) over the tables registered as views.
_DAY = "(DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER))"
_EST = "('SF', 'S1', 'S2', 'S3', 'RSTO', 'RSTR')"

KNOWN_HOSTS_SQL = f"""
WITH {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT id_orig_h AS addr FROM conn_log UNION ALL SELECT id_resp_h FROM conn_log")},
h AS (SELECT ts, id_orig_h AS host FROM conn_log WHERE conn_state IN {_EST}
      UNION ALL SELECT ts, id_resp_h FROM conn_log WHERE conn_state IN {_EST})
SELECT {_DAY} AS day, host, min(ts) AS first_seen FROM h
WHERE host IN (SELECT addr FROM loc) GROUP BY 1, 2
"""

KNOWN_SERVICES_SQL = f"""
WITH {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT id_resp_h AS addr FROM conn_log")},
c AS (SELECT * FROM conn_log WHERE id_resp_h IN (SELECT addr FROM loc)
        AND ((proto = 'tcp' AND conn_state IN {_EST}) OR (proto = 'udp' AND resp_pkts > 0)))
SELECT {_DAY} AS day, id_resp_h, id_resp_p, proto, min(ts) AS first_seen,
       coalesce(list_sort(list_distinct(flatten(list(list_filter(
         list_transform(coalesce(string_split(service, ','), []), lambda x: trim(x)),
         lambda x: x <> ''))))), []) AS services
FROM c GROUP BY 1, 2, 3, 4
"""

KNOWN_CERTS_SQL = f"""
WITH {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT id_resp_h AS addr FROM ssl_log")},
s AS (SELECT ts, id_resp_h, id_resp_p, cert_chain_fps[1] AS fingerprint FROM ssl_log
      WHERE len(cert_chain_fps) > 0 AND id_resp_h IN (SELECT addr FROM loc)),
x AS (SELECT fingerprint, any_value(certificate_subject) AS subject,
             any_value(certificate_issuer) AS issuer FROM x509_log GROUP BY 1)
SELECT {_DAY} AS day, id_resp_h, id_resp_p, s.fingerprint, min(ts) AS first_seen,
       any_value(subject) AS subject, any_value(issuer) AS issuer
FROM s JOIN x ON s.fingerprint = x.fingerprint GROUP BY 1, 2, 3, 4
"""

_SIGHTINGS_SQL = r"""
sightings AS (
  SELECT ts, id_orig_h AS host, 'http_client' AS software_type,
         regexp_extract(user_agent, '^([A-Za-z][A-Za-z0-9 ._-]*?)/([0-9][0-9A-Za-z.]*)', 1) AS name,
         regexp_extract(user_agent, '^([A-Za-z][A-Za-z0-9 ._-]*?)/([0-9][0-9A-Za-z.]*)', 2) AS version
  FROM http_log WHERE regexp_matches(user_agent, '^([A-Za-z][A-Za-z0-9 ._-]*?)/([0-9][0-9A-Za-z.]*)')
  UNION ALL
  SELECT ts, id_orig_h, 'ssh_client',
         regexp_extract(client, '^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)', 1),
         regexp_extract(client, '^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)', 2)
  FROM ssh_log WHERE regexp_matches(client, '^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)')
  UNION ALL
  SELECT ts, id_resp_h, 'ssh_server',
         regexp_extract(server, '^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)', 1),
         regexp_extract(server, '^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)', 2)
  FROM ssh_log WHERE regexp_matches(server, '^SSH-[0-9.]+-([A-Za-z][A-Za-z0-9.]*?)[_-]([0-9][0-9A-Za-z.]*)'))"""

SOFTWARE_INVENTORY_SQL = f"""
WITH {_SIGHTINGS_SQL}
SELECT host, software_type, name, version, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) AS sightings
FROM sightings GROUP BY 1, 2, 3, 4
"""

_VKEY = ("list_transform(list_filter(string_split(regexp_extract({v}, '^[0-9.]*', 0), '.'), "
         "lambda x: x <> ''), lambda x: x::BIGINT)")


def _padded(v: str) -> str:
    key = _VKEY.format(v=v)
    return f"list_transform(range(8), lambda i: coalesce({key}[i + 1], 0))"


VULNERABLE_SOFTWARE_SQL = f"""
WITH {_SIGHTINGS_SQL}, {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT host AS addr FROM sightings")},
inv AS (SELECT host, name, version, min(ts) AS first_seen FROM sightings
        WHERE host IN (SELECT addr FROM loc) GROUP BY 1, 2, 3),
rules AS (SELECT DISTINCT lower(trim(item)) AS rule_name, lo, hi FROM site_lists
          WHERE list_name = 'vulnerable_software')
SELECT DISTINCT host, name, version, lo, hi, first_seen
FROM inv JOIN rules ON lower(inv.name) = rules.rule_name
WHERE {_padded('version')} >= {_padded('lo')} AND {_padded('version')} < {_padded('hi')}
"""

SOFTWARE_VERSION_CHANGES_SQL = f"""
WITH {_SIGHTINGS_SQL},
s AS (SELECT DISTINCT * FROM sightings),
p AS (SELECT *, lag(version) OVER (PARTITION BY host, software_type, name ORDER BY ts, version) AS old_version
      FROM s)
SELECT ts, host, software_type, name, old_version, version AS new_version
FROM p WHERE old_version IS NOT NULL AND old_version <> version
"""
