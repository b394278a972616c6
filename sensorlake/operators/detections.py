"""Notice rules and threat detections over the protocol logs.

Rules work on batch DataFrames; the streaming jobs reuse the same row-level
expressions. Lookup lists come from the ``site_lists`` configuration table,
which is small and fixed, so they are broadcast or inlined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.addresses import (LOCAL_NETS_SQL, Network, ipv4_to_long, is_local,
                                          local_addresses_sql)
from sensorlake.functions.names import normalize_name
from sensorlake.functions.timefn import tumbling_start
from sensorlake.operators.traffic import one_per_uid
from sensorlake.session import bounded_broadcast

NOTICE_COLUMNS = ["ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "note", "msg"]

# Injection-like text in a decoded URI, matched ignoring case.
SQL_INJECTION = (r"('\s*(or|and)\b|union(\s|/\*\*/)+(all(\s|/\*\*/)+)?select"
                 r"|;\s*drop\s|\bsleep\s*\(|convert\s*\()")


def new_device_message() -> Column:
    return F.concat(F.lit("New device seen: "), F.col("id_orig_h"), F.lit("-"),
                    F.col("id_orig_p").cast("string"), F.lit("/"), F.col("proto"))


DEVICE_KEY = ("id_orig_h", "id_orig_p", "proto")


def new_devices(conn: DataFrame, key_cols: tuple[str, ...] = DEVICE_KEY) -> DataFrame:
    """One notice per device key: its earliest row by (ts, uid).

    The default key is address, source port and protocol; ``key_cols=("id_orig_h",)``
    raises one notice per address instead (the message then names the address).
    ``min(struct(ts, uid, ...))`` is an ordinary aggregate, so it combines
    map-side and a busy key never gathers its rows in one task.
    """
    others = [c for c in ("id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto")
              if c not in key_cols]
    first = F.min(F.struct("ts", "uid", *others)).alias("f")
    g = conn.groupBy(*key_cols).agg(first).select(*key_cols, "f.*")
    msg = (new_device_message() if tuple(key_cols) == DEVICE_KEY
           else F.concat(F.lit("New device seen: "), F.concat_ws("-", *[F.col(c).cast("string")
                                                                      for c in key_cols])))
    return g.select("ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto",
                    msg.alias("msg"))


def plaintext_http_message() -> Column:
    return F.concat(F.lit("Plaintext HTTP request: "), F.coalesce(F.col("method"), F.lit("-")),
                    F.lit(" "), F.coalesce(F.col("uri"), F.lit("-")))


def plaintext_http(http: DataFrame) -> DataFrame:
    """A notice for every request sent to port 80."""
    return http.filter(F.col("id_resp_p") == 80).select(
        "ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p",
        plaintext_http_message().alias("msg"))


def notice_feed(conn: DataFrame, http: DataFrame) -> DataFrame:
    """All rule output in one notice shape (a bag union)."""
    nd = new_devices(conn).withColumn("note", F.lit("NewDevice")).select(*NOTICE_COLUMNS)
    ph = plaintext_http(http).withColumn("note", F.lit("PlaintextHTTP")).select(*NOTICE_COLUMNS)
    return nd.unionByName(ph)


def ssh_failures(ssh: DataFrame) -> DataFrame:
    """Failed SSH logins, one row per uid."""
    return one_per_uid(ssh.filter(F.col("auth_success") == F.lit(False))
                       .select("uid", "ts", "id_orig_h", "id_resp_h"))


def ssh_bruteforce(ssh: DataFrame, window_s: int = 3600, threshold: int = 5) -> DataFrame:
    """Sources with at least ``threshold`` failed logins in a tumbling window."""
    return bruteforce_of(ssh_failures(ssh).groupBy(tumbling_start(window_s).alias("window_start"), "id_orig_h", "id_resp_h")
                         .agg(F.count(F.lit(1)).alias("n")), window_s, threshold)


def bruteforce_of(per_target: DataFrame, window_s: int, threshold: int) -> DataFrame:
    """``ssh_bruteforce`` from ``n`` failed logins per window, source and target."""
    g = (per_target.groupBy("window_start", "id_orig_h")
         .agg(F.sum("n").alias("failures"), F.count(F.lit(1)).alias("targets")))
    return (g.filter(F.col("failures") >= threshold)
            .select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {int(window_s)} SECONDS")).alias("window_end"),
                    "id_orig_h", "failures", "targets"))


def decode_uri(c: Column) -> Column:
    """Percent-decode a URI: %XX becomes a byte, bytes read as UTF-8.

    '+' is kept as '+', and a '%' not followed by two hex digits stays
    literal; invalid UTF-8 becomes U+FFFD. Runs in the JVM (``url_decode``).
    """
    s = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    s = F.regexp_replace(s, r"\+", "%2B")
    return F.try_url_decode(s)


def sql_injection_requests(http: DataFrame) -> DataFrame:
    """Requests whose decoded URI looks like SQL injection."""
    d = http.filter(F.col("uri").isNotNull()).withColumn("decoded_uri", decode_uri(F.col("uri")))
    return (d.filter(F.col("decoded_uri").rlike("(?i)" + SQL_INJECTION))
            .select("ts", "uid", "id_orig_h", "id_resp_h", "uri", "decoded_uri"))


def injection_roles(flagged: DataFrame, window_s: int) -> DataFrame:
    """Each flagged request twice: once for its attacker, once for its victim."""
    return (flagged.withColumn("window_start", tumbling_start(window_s))
            .select("window_start", F.explode(F.array(
                F.struct(F.lit("attacker").alias("role"), F.col("id_orig_h").alias("host")),
                F.struct(F.lit("victim").alias("role"), F.col("id_resp_h").alias("host")))).alias("r"))
            .select("window_start", "r.role", "r.host"))


def sql_injection(http: DataFrame, window_s: int = 3600, threshold: int = 5) -> DataFrame:
    """Attackers and victims with at least ``threshold`` flagged requests per window."""
    flagged = sql_injection_requests(
        http.select("ts", "uid", "trans_depth", "id_orig_h", "id_resp_h", "uri").distinct())
    return (injection_roles(flagged, window_s)
            .groupBy("window_start", "role", "host").agg(F.count(F.lit(1)).alias("requests"))
            .filter(F.col("requests") >= threshold))


def ftp_activity(ftp: DataFrame, site_lists: DataFrame) -> DataFrame:
    """Successful FTP commands on the site's watch list."""
    watch = (site_lists.filter(F.col("list_name") == "ftp_watch")
             .select(F.upper(F.trim("item")).alias("cmd")).distinct())
    f = ftp.filter(F.col("reply_code").between(200, 299)) \
           .withColumn("cmd", F.upper(F.trim("command")))
    return (f.join(bounded_broadcast(watch), "cmd", "left_semi")
            .select("ts", "uid", "id_orig_h", "id_resp_h", "command", "arg", "reply_code"))


def geo_ranges(site_lists: DataFrame, bin_bits: int = 16) -> DataFrame:
    """Country IPv4 ranges, one row per /``32-bin_bits`` bin each range touches."""
    g = (site_lists.filter(F.col("list_name") == "geo_range")
         .select(F.upper(F.trim("item")).alias("country"),
                 ipv4_to_long("lo").alias("lo"), ipv4_to_long("hi").alias("hi"))
         .filter(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))
         .distinct())
    return g.withColumn("bin", F.explode(F.sequence(F.shiftright("lo", bin_bits),
                                                     F.shiftright("hi", bin_bits))))


def ssh_geo(ssh: DataFrame, site_lists: DataFrame, nets: list[Network]) -> DataFrame:
    """SSH sessions between a local and a remote address, with the remote country.

    The range lookup is an equi-join on the address's /16 bin followed by a
    range test, so each address meets only the ranges that can contain it.
    """
    s = one_per_uid(ssh.select("uid", "ts", "id_orig_h", "id_resp_h", "auth_success"))
    ol, rl = is_local("id_orig_h", nets), is_local("id_resp_h", nets)
    s = (s.filter(ol != rl)
         .withColumn("remote_h", F.when(ol, F.col("id_resp_h")).otherwise(F.col("id_orig_h")))
         .withColumn("ip", ipv4_to_long("remote_h"))
         .withColumn("bin", F.shiftright("ip", 16)))
    ranges = geo_ranges(site_lists)
    hits = (s.join(bounded_broadcast(ranges), "bin")
            .filter(F.col("ip").between(F.col("lo"), F.col("hi")))
            .groupBy("uid").agg(F.min(F.struct((F.col("hi") - F.col("lo")).alias("size"),
                                               "country")).alias("m"))
            .select("uid", F.col("m.country").alias("country")))
    watched = (site_lists.filter(F.col("list_name") == "watched_country")
               .select(F.upper(F.trim("item")).alias("country")).distinct()
               .withColumn("watched", F.lit(True)))
    out = s.join(hits, "uid", "left").join(bounded_broadcast(watched), "country", "left")
    return out.select("ts", "uid", "remote_h", "country",
                      F.coalesce("watched", F.lit(False)).alias("watched"), "auth_success")


def address_names(dns: DataFrame) -> DataFrame:
    """Distinct (address, name) pairs: every answer address with the name resolved to it."""
    return (dns.filter(F.col("query").isNotNull())
            .select(normalize_name("query", ascii_only=False).alias("name"),
                    F.explode(F.array_distinct("answers")).alias("addr"))
            .distinct())


def ssh_interesting_hosts(ssh: DataFrame, dns: DataFrame, site_lists: DataFrame) -> DataFrame:
    """Successful SSH logins to or from hosts with infrastructure-like names."""
    pats = (site_lists.filter(F.col("list_name") == "interesting_hostname")
            .select(F.trim("item").alias("pattern")).distinct())
    names = address_names(dns)
    hits = (names.join(bounded_broadcast(pats), F.expr("name rlike concat('(?i)', pattern)"))
            .select("addr", "name").distinct())
    s = (ssh.filter(F.col("auth_success") == F.lit(True))
         .select("uid", "ts", F.explode(F.array_distinct(F.array("id_orig_h", "id_resp_h"))).alias("host")))
    return (s.join(hits, s["host"] == hits["addr"])
            .groupBy("uid", "host", "name").agg(F.min("ts").alias("ts"))
            .select("uid", "ts", "host", "name"))


def file_hashes(files: DataFrame) -> DataFrame:
    """MD5, SHA-1 and size of every extracted file, one row per fuid."""
    return files.filter(F.col("content").isNotNull()).select(
        "fuid", "uid", "mime_type", F.length("content").cast("bigint").alias("size"),
        F.md5("content").alias("md5"), F.sha1("content").alias("sha1")).distinct()


def malware_hash_match(files: DataFrame, site_lists: DataFrame) -> DataFrame:
    """Extracted files whose SHA-1 is on the known-bad list, per malware family."""
    bad = (site_lists.filter(F.col("list_name") == "bad_sha1")
           .select(F.lower(F.trim("item")).alias("sha1"), F.col("tag").alias("family")).distinct())
    f = (files.filter(F.col("content").isNotNull())
         .select("fuid", "ts", "uid", "id_orig_h", "id_resp_h", F.sha1("content").alias("sha1")).distinct())
    return f.join(bounded_broadcast(bad), "sha1").select(
        "fuid", "family", "ts", "uid", "id_orig_h", "id_resp_h", "sha1")


def shell_signatures(payloads: DataFrame, conn: DataFrame, site_lists: DataFrame) -> DataFrame:
    """Cleartext Windows shell banners in payload text, in either direction, with the connection's hosts.

    ``payloads`` has ``ts, uid, is_orig, payload``. Each signature in
    site_lists ``shell_signature`` is a regular expression in ``lo``. The hosts
    come from the connection log and are null when it lacks the connection.
    """
    sigs = (site_lists.filter(F.col("list_name") == "shell_signature")
            .select(F.trim("item").alias("signature"), F.col("lo").alias("pattern"))
            .filter(F.col("pattern").isNotNull()).distinct())
    found = (payloads.join(bounded_broadcast(sigs), F.expr("payload rlike pattern"))
             .select("ts", "uid", F.when(F.col("is_orig"), "orig_to_resp").otherwise("resp_to_orig").alias("direction"),
                     "signature", F.expr("regexp_extract(payload, pattern, 0)").alias("matched")).distinct())
    hosts = one_per_uid(conn.select("uid", "id_orig_h", "id_resp_h").join(found.select("uid").distinct(), "uid", "left_semi"))
    return found.join(hosts, "uid", "left").select(
        "ts", "uid", "id_orig_h", "id_resp_h", "direction", "signature", "matched")


# Reference SQL (DuckDB dialect) with the jobs' default parameters.
NEW_DEVICES_SQL = """
SELECT f.ts, f.uid, id_orig_h, id_orig_p, f.id_resp_h, f.id_resp_p, proto,
       'New device seen: ' || id_orig_h || '-' || CAST(id_orig_p AS VARCHAR) || '/' || proto AS msg
FROM (SELECT id_orig_h, id_orig_p, proto,
             min({'ts': ts, 'uid': uid, 'id_resp_h': id_resp_h, 'id_resp_p': id_resp_p}) AS f
      FROM conn_log GROUP BY 1, 2, 3)
"""

PLAINTEXT_HTTP_SQL = """
SELECT ts, uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p,
       'Plaintext HTTP request: ' || coalesce(method, '-') || ' ' || coalesce(uri, '-') AS msg
FROM http_log WHERE id_resp_p = 80
"""

NOTICE_FEED_SQL = f"""
SELECT ts, uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p, 'NewDevice' AS note, msg
FROM ({NEW_DEVICES_SQL})
UNION ALL
SELECT ts, uid, id_orig_h, id_orig_p, id_resp_h, id_resp_p, 'PlaintextHTTP', msg
FROM ({PLAINTEXT_HTTP_SQL})
"""

SSH_BRUTEFORCE_SQL = """
WITH f AS (SELECT DISTINCT ON (uid) uid, ts, id_orig_h, id_resp_h FROM ssh_log
           WHERE auth_success = false)
SELECT to_timestamp(epoch_us(ts) // 3600000000 * 3600) AS window_start,
       to_timestamp(epoch_us(ts) // 3600000000 * 3600 + 3600) AS window_end,
       id_orig_h, count(*) AS failures, count(DISTINCT id_resp_h) AS targets
FROM f GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

FTP_ACTIVITY_SQL = """
SELECT ts, uid, id_orig_h, id_resp_h, command, arg, reply_code FROM ftp_log
WHERE reply_code BETWEEN 200 AND 299
  AND upper(trim(command)) IN (SELECT upper(trim(item)) FROM site_lists WHERE list_name = 'ftp_watch')
"""

_V4_SQL = ("CASE WHEN regexp_full_match({a}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
           "AND list_bool_and(list_transform(string_split({a}, '.'), lambda o: o::INT <= 255)) THEN "
           "list_reduce(list_transform(string_split({a}, '.'), lambda o: o::BIGINT), "
           "lambda x, y: x * 256 + y) END")

SSH_GEO_SQL = f"""
WITH {LOCAL_NETS_SQL},
{local_addresses_sql("loc", "SELECT id_orig_h AS addr FROM ssh_log UNION ALL SELECT id_resp_h FROM ssh_log")},
s AS (SELECT DISTINCT ON (uid) uid, ts, id_orig_h, id_resp_h, auth_success,
             id_orig_h IN (SELECT addr FROM loc) AS ol, id_resp_h IN (SELECT addr FROM loc) AS rl
      FROM ssh_log),
r AS (SELECT uid, ts, auth_success, CASE WHEN ol THEN id_resp_h ELSE id_orig_h END AS remote_h
      FROM s WHERE ol <> rl),
g AS (SELECT DISTINCT upper(trim(item)) AS country, {_V4_SQL.format(a="trim(lo)")} AS lo,
             {_V4_SQL.format(a="trim(hi)")} AS hi
      FROM site_lists WHERE list_name = 'geo_range'),
hit AS (SELECT uid, min({{'size': hi - lo, 'country': country}}).country AS country
        FROM r JOIN g ON {_V4_SQL.format(a="trim(remote_h)")} BETWEEN g.lo AND g.hi GROUP BY uid),
w AS (SELECT DISTINCT upper(trim(item)) AS country FROM site_lists WHERE list_name = 'watched_country')
SELECT r.ts, r.uid, r.remote_h, hit.country,
       coalesce(hit.country IN (SELECT country FROM w), false) AS watched, r.auth_success
FROM r LEFT JOIN hit ON r.uid = hit.uid
"""

_LNAME = "(CASE WHEN lower(query) LIKE '%.' THEN left(lower(query), length(query) - 1) ELSE lower(query) END)"

SSH_INTERESTING_HOSTS_SQL = f"""
WITH names AS (SELECT DISTINCT {_LNAME} AS name, unnest(answers) AS addr FROM dns_log
               WHERE query IS NOT NULL),
pats AS (SELECT DISTINCT trim(item) AS pattern FROM site_lists WHERE list_name = 'interesting_hostname'),
hits AS (SELECT DISTINCT addr, name FROM names, pats WHERE regexp_matches(name, '(?i)' || pattern)),
s AS (SELECT uid, ts, id_orig_h AS host FROM ssh_log WHERE auth_success
      UNION ALL SELECT uid, ts, id_resp_h FROM ssh_log WHERE auth_success)
SELECT uid, min(ts) AS ts, host, name FROM s JOIN hits ON s.host = hits.addr GROUP BY uid, host, name
"""

FILE_HASHES_SQL = """
SELECT DISTINCT ON (fuid) fuid, uid, mime_type, CAST(octet_length(content) AS BIGINT) AS size,
       md5(content) AS md5, sha1(content) AS sha1
FROM files_log WHERE content IS NOT NULL
"""

MALWARE_HASH_MATCH_SQL = """
WITH f AS (SELECT DISTINCT ON (fuid) fuid, ts, uid, id_orig_h, id_resp_h, sha1(content) AS sha1
           FROM files_log WHERE content IS NOT NULL),
bad AS (SELECT DISTINCT lower(trim(item)) AS sha1, tag AS family FROM site_lists WHERE list_name = 'bad_sha1')
SELECT fuid, family, ts, uid, id_orig_h, id_resp_h, f.sha1 FROM f JOIN bad ON f.sha1 = bad.sha1
"""

SHELL_SIGNATURES_SQL = """
WITH s AS (SELECT DISTINCT trim(item) AS signature, lo AS pattern FROM site_lists
           WHERE list_name = 'shell_signature' AND lo IS NOT NULL),
p AS (SELECT DISTINCT ts, uid, is_orig, payload FROM payloads),
c AS (SELECT DISTINCT uid, id_orig_h, id_resp_h FROM conn_log)
SELECT ts, p.uid, id_orig_h, id_resp_h, CASE WHEN is_orig THEN 'orig_to_resp' ELSE 'resp_to_orig' END AS direction,
       signature, regexp_extract(payload, pattern) AS matched
FROM p JOIN s ON regexp_matches(payload, pattern) LEFT JOIN c ON p.uid = c.uid
"""
