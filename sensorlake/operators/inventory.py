"""One profile per device on the local network, from six logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.addresses import Network, is_local
from sensorlake.operators.assets import (KNOWN_CERTS_SQL, KNOWN_HOSTS_SQL, KNOWN_SERVICES_SQL, SOFTWARE_INVENTORY_SQL,
                                         known_certs, known_services, software_sightings)
from sensorlake.operators.detections import address_names
from sensorlake.operators.traffic import ESTABLISHED

LISTS = ("names", "services", "software", "certificates")


def device_facts(conn: DataFrame, dns: DataFrame, http: DataFrame, ssh: DataFrame, ssl: DataFrame,
                 x509: DataFrame, nets: list[Network]) -> DataFrame:
    """``host, kind, value, ts``: everything known of local hosts; sightings have the kind ``seen`` and a time."""
    def facts(df: DataFrame, kind: str, host: str, value: Column, ts: Column) -> DataFrame:
        return df.select(F.col(host).alias("host"), F.lit(kind).alias("kind"), value.alias("value"), ts.alias("ts"))

    never, nothing = F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    seen = (conn.filter(F.col("conn_state").isin(*ESTABLISHED))
            .select("ts", F.explode(F.array("id_orig_h", "id_resp_h")).alias("host")))
    port = F.concat(F.col("id_resp_p").cast("string"), F.lit("/"), F.col("proto"))
    product = F.concat("name", F.lit(" "), "version")
    return (facts(seen.filter(is_local("host", nets)), "seen", "host", nothing, F.col("ts"))
            .unionByName(facts(address_names(dns).filter(is_local("addr", nets)), "names", "addr", F.col("name"), never))
            .unionByName(facts(known_services(conn, nets), "services", "id_resp_h", port, never))
            .unionByName(facts(software_sightings(http, ssh).filter(is_local("host", nets)), "software", "host", product, never))
            .unionByName(facts(known_certs(ssl, x509, nets), "certificates", "id_resp_h", F.col("fingerprint"), never)))


def device_inventory(conn: DataFrame, dns: DataFrame, http: DataFrame, ssh: DataFrame, ssl: DataFrame,
                     x509: DataFrame, nets: list[Network]) -> DataFrame:
    """Each local host seen in established connections: when, and its names, services, software and certificates.

    All logs' facts go through one pair of aggregates instead of a join for each
    log. The first counts equal facts once, before and after the shuffle, so the
    second gathers only what the profile lists.
    """
    facts = device_facts(conn, dns, http, ssh, ssl, x509, nets)
    once = facts.groupBy("host", "kind", "value").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    lists = [F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value")))).alias(kind) for kind in LISTS]
    return (once.groupBy("host").agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), *lists)
            .filter(F.col("first_seen").isNotNull()))


# Reference SQL (DuckDB dialect), built from that of the lists it gathers.
_EST = "('" + "', '".join(ESTABLISHED) + "')"
_LIST = "coalesce((SELECT list_sort(list(DISTINCT {value})) FROM ({sql}) l WHERE l.{host} = h.host), [])"

DEVICE_INVENTORY_SQL = f"""
WITH h AS (SELECT DISTINCT host FROM ({KNOWN_HOSTS_SQL})),
seen AS (SELECT ts, id_orig_h AS host FROM conn_log WHERE conn_state IN {_EST}
         UNION ALL SELECT ts, id_resp_h FROM conn_log WHERE conn_state IN {_EST}),
n AS (SELECT DISTINCT regexp_replace(lower(query), '\\.$', '') AS name, unnest(answers) AS addr FROM dns_log
      WHERE query IS NOT NULL),
s AS ({KNOWN_SERVICES_SQL}), w AS ({SOFTWARE_INVENTORY_SQL}), c AS ({KNOWN_CERTS_SQL})
SELECT host, (SELECT min(ts) FROM seen WHERE seen.host = h.host) AS first_seen,
       (SELECT max(ts) FROM seen WHERE seen.host = h.host) AS last_seen,
       {_LIST.format(value="name", sql="FROM n", host="addr")} AS names,
       {_LIST.format(value="id_resp_p || '/' || proto", sql="FROM s", host="id_resp_h")} AS services,
       {_LIST.format(value="name || ' ' || version", sql="FROM w", host="host")} AS software,
       {_LIST.format(value="fingerprint", sql="FROM c", host="id_resp_h")} AS certificates
FROM h
"""
