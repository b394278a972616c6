"""TLS and certificate checks from session and certificate metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.addresses import LOCAL_NETS_SQL, local_addresses_sql
from sensorlake.operators.traffic import one_per_uid


def certificate_meta(x509: DataFrame) -> DataFrame:
    """One row per fingerprint with subject, issuer and validity."""
    return (x509.groupBy("fingerprint")
            .agg(F.first("certificate_subject").alias("subject"),
                 F.first("certificate_issuer").alias("issuer"),
                 F.first("certificate_not_valid_before").alias("not_valid_before"),
                 F.first("certificate_not_valid_after").alias("not_valid_after")))


def leaf(chain: str = "cert_chain_fps"):
    """First fingerprint of a chain, null for a null or empty chain."""
    return F.when(F.size(chain) > 0, F.col(chain)[0])


def certificate_checks(ssl: DataFrame, x509: DataFrame) -> DataFrame:
    """Full handshakes whose server certificate is missing, expired, early or self-signed."""
    s = one_per_uid(ssl.filter(F.col("resumed") == F.lit(False))
                    .select("uid", "ts", "id_resp_h", "server_name", "cert_chain_fps"))
    s = s.withColumn("fingerprint", leaf())
    j = s.join(certificate_meta(x509), "fingerprint", "left")
    status = (F.when(F.col("subject").isNull(), "missing")
              .when(F.col("ts") > F.col("not_valid_after"), "expired")
              .when(F.col("ts") < F.col("not_valid_before"), "not_yet_valid")
              .when(F.col("subject") == F.col("issuer"), "self_signed"))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("ts", "uid", "id_resp_h", "server_name", "fingerprint", "status"))


def host_certs_only(x509: DataFrame) -> DataFrame:
    """Certificate rows of servers only; CA rows are dropped."""
    return x509.filter(F.col("host_cert") == F.lit(True)).select(
        "ts", "fingerprint", "certificate_subject", "certificate_issuer",
        "certificate_not_valid_before", "certificate_not_valid_after", "san_dns")


def certificate_expiry_soon(x509: DataFrame, days: int = 30) -> DataFrame:
    """Server certificates whose end of validity lies within ``days`` of the newest sighting."""
    ref_us = x509.agg(F.max(F.unix_micros("ts"))).first()[0]
    if ref_us is None:
        return x509.sparkSession.createDataFrame(
            [], "fingerprint string, subject string, not_valid_after timestamp, "
                "last_seen timestamp, days_left int")
    r = F.timestamp_micros(F.lit(int(ref_us)))
    hi = F.timestamp_micros(F.lit(int(ref_us) + int(days) * 86_400_000_000))
    c = (x509.filter(F.col("host_cert") == F.lit(True))
         .groupBy("fingerprint")
         .agg(F.first("certificate_subject").alias("subject"),
              F.first("certificate_not_valid_after").alias("not_valid_after"),
              F.max("ts").alias("last_seen")))
    left = F.floor((F.unix_micros("not_valid_after") - F.lit(int(ref_us))) / F.lit(86_400_000_000))
    return (c.filter((F.col("not_valid_after") >= r) & (F.col("not_valid_after") <= hi))
            .withColumn("days_left", left.cast("int")))


def tls_sessions_by_certificate(ssl: DataFrame, x509: DataFrame) -> DataFrame:
    """Per leaf certificate: sessions, server names, first and last time, subject."""
    s = one_per_uid(ssl.filter(F.size("cert_chain_fps") > 0)
                    .select("uid", "ts", "server_name", "cert_chain_fps"))
    g = (s.groupBy(leaf().alias("fingerprint"))
         .agg(F.count(F.lit(1)).alias("sessions"),
              F.array_sort(F.collect_set(F.lower("server_name"))).alias("server_names"),
              F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    subj = x509.groupBy("fingerprint").agg(F.first("certificate_subject").alias("subject"))
    return g.join(subj, "fingerprint", "left").select(
        "fingerprint", "sessions", "server_names", "first_seen", "last_seen", "subject")


def cert_reuse_across_hosts(ssl: DataFrame, x509: DataFrame, nets, min_servers: int = 3) -> DataFrame:
    """Server certificates presented by at least ``min_servers`` distinct local addresses.

    A leaf certificate normally belongs to one server (or a known cluster);
    the same leaf on many local addresses points at a copied key or an
    intercepting device. Per leaf: distinct local servers, sessions (distinct
    uids), first and last time, and the subject when the certificate is known.
    """
    from sensorlake.functions.addresses import is_local

    s = one_per_uid(ssl.filter((F.size("cert_chain_fps") > 0) & is_local("id_resp_h", nets))
                    .select("uid", "ts", "id_resp_h", "cert_chain_fps"))
    g = (s.groupBy(leaf().alias("fingerprint"))
         .agg(F.countDistinct("id_resp_h").alias("servers"), F.count(F.lit(1)).alias("sessions"),
              F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
         .filter(F.col("servers") >= min_servers))
    subj = x509.groupBy("fingerprint").agg(F.first("certificate_subject").alias("subject"))
    return g.join(subj, "fingerprint", "left").select(
        "fingerprint", "servers", "sessions", "first_seen", "last_seen", "subject")


# Reference SQL (DuckDB dialect) over the tables registered as views.
_CERTS = """
certs AS (SELECT fingerprint, any_value(certificate_subject) AS subject,
                 any_value(certificate_issuer) AS issuer,
                 any_value(certificate_not_valid_before) AS nvb,
                 any_value(certificate_not_valid_after) AS nva
          FROM x509_log GROUP BY 1)"""

CERTIFICATE_CHECKS_SQL = f"""
WITH {_CERTS},
s AS (SELECT DISTINCT ON (uid) uid, ts, id_resp_h, server_name,
             CASE WHEN len(cert_chain_fps) > 0 THEN cert_chain_fps[1] END AS fingerprint
      FROM ssl_log WHERE resumed = false),
j AS (SELECT s.*, certs.subject, certs.issuer, certs.nvb, certs.nva,
             CASE WHEN certs.subject IS NULL THEN 'missing'
                  WHEN s.ts > certs.nva THEN 'expired'
                  WHEN s.ts < certs.nvb THEN 'not_yet_valid'
                  WHEN certs.subject = certs.issuer THEN 'self_signed' END AS status
      FROM s LEFT JOIN certs ON s.fingerprint = certs.fingerprint)
SELECT ts, uid, id_resp_h, server_name, fingerprint, status FROM j WHERE status IS NOT NULL
"""

HOST_CERTS_ONLY_SQL = """
SELECT ts, fingerprint, certificate_subject, certificate_issuer, certificate_not_valid_before,
       certificate_not_valid_after, san_dns
FROM x509_log WHERE host_cert
"""

CERTIFICATE_EXPIRY_SOON_SQL = """
WITH r AS (SELECT max(ts) AS r FROM x509_log),
c AS (SELECT fingerprint, any_value(certificate_subject) AS subject,
             any_value(certificate_not_valid_after) AS not_valid_after, max(ts) AS last_seen
      FROM x509_log WHERE host_cert GROUP BY 1)
SELECT fingerprint, subject, not_valid_after, last_seen,
       CAST(floor((epoch_us(not_valid_after) - epoch_us(r)) / 86400000000) AS INTEGER) AS days_left
FROM c, r
WHERE not_valid_after >= r AND epoch_us(not_valid_after) <= epoch_us(r) + 30 * 86400000000
"""

TLS_SESSIONS_BY_CERTIFICATE_SQL = """
WITH s AS (SELECT DISTINCT ON (uid) uid, ts, server_name, cert_chain_fps[1] AS fingerprint
           FROM ssl_log WHERE len(cert_chain_fps) > 0),
g AS (SELECT fingerprint, count(*) AS sessions,
             list_sort(list_distinct(list(lower(server_name)) FILTER (WHERE server_name IS NOT NULL)))
               AS server_names,
             min(ts) AS first_seen, max(ts) AS last_seen FROM s GROUP BY 1),
x AS (SELECT fingerprint, any_value(certificate_subject) AS subject FROM x509_log GROUP BY 1)
SELECT g.fingerprint, sessions, coalesce(server_names, []) AS server_names, first_seen, last_seen,
       x.subject
FROM g LEFT JOIN x ON g.fingerprint = x.fingerprint
"""

CERT_REUSE_ACROSS_HOSTS_SQL = f"""
WITH {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT id_resp_h AS addr FROM ssl_log")},
s AS (SELECT DISTINCT ON (uid) uid, ts, id_resp_h, cert_chain_fps[1] AS fingerprint
      FROM ssl_log WHERE len(cert_chain_fps) > 0),
g AS (SELECT fingerprint, count(DISTINCT id_resp_h) AS servers, count(*) AS sessions,
             min(ts) AS first_seen, max(ts) AS last_seen
      FROM s WHERE id_resp_h IN (SELECT addr FROM loc) GROUP BY 1 HAVING count(DISTINCT id_resp_h) >= 3),
x AS (SELECT fingerprint, any_value(certificate_subject) AS subject FROM x509_log GROUP BY 1)
SELECT g.*, x.subject FROM g LEFT JOIN x ON g.fingerprint = x.fingerprint
"""
