"""Hand-worked logs, parsed from raw bytes, through the dashboard and notice jobs.

The logs are made up for the test. Times are seconds after 1704067200; the
range truncates to [0, 120) and buckets round to the nearest multiple.
"""

import datetime as dt
import gzip

import pytest

from sensorlake.operators import dashboards as D
from sensorlake.operators import detections
from sensorlake.plans import ingest

T0 = 1704067200
FROM_MS, TO_MS = 1704067200999, 1704067320999

CONN = """#fields\tts\tuid\tid.orig_h\tid.orig_p\tid.resp_h\tid.resp_p\tproto\torig_bytes\tresp_bytes
#types\ttime\tstring\taddr\tport\taddr\tport\tenum\tcount\tcount
1704067200.000000\tC1\t10.0.0.1\t50000\t203.0.113.1\t80\ttcp\t100\t1000
1704067229.999999\tC2\t10.0.0.1\t50000\t203.0.113.1\t443\ttcp\t50\t500
1704067230.000000\tC3\t10.0.0.1\t50001\t203.0.113.2\t443\ttcp\t7\t70
1704067262.500000\tC4\t10.0.0.2\t50000\t203.0.113.1\t53\tudp\t-\t-
1704067320.000000\tC5\t10.0.0.2\t50000\t203.0.113.1\t80\ttcp\t9\t90
#close\t2024-01-01-01-00-00
"""
DNS = """#fields\tts\tquery
#types\ttime\tstring
1704067201.000000\ta.example
1704067231.000000\ta.example
1704067232.000000\tb.example
1704067233.000000\t-
"""
HTTP = """#fields\tts\tuid\tid.resp_p\tmethod\turi
#types\ttime\tstring\tport\tstring\tstring
1704067200.100000\tC1\t80\tGET\t/a%20b
1704067200.200000\tC1\t80\tGET\t/a%20b
1704067210.000000\tC9\t8080\tPOST\t/login
"""


@pytest.fixture(scope="module")
def logs(spark):
    files = [("/nsm/s/logs/2024-01-01/conn.00:00:00-01:00:00.log.gz", gzip.compress(CONN.encode())),
             ("/nsm/s/logs/2024-01-01/dns.log", DNS.encode()),
             ("/nsm/s/logs/2024-01-01/http.log", HTTP.encode())]
    archive = spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1, 1), len(c), c) for p, c in files],
        "path string, modification_time timestamp, length long, content binary")
    return {t: ingest.parse_log_files(archive, t).cache() for t in ("conn", "dns", "http")}


def rel(rows, *cols):
    return sorted(tuple(r[c] - T0 if c in ("time",) else r[c] for c in cols) for r in rows)


def test_parsed_unset_values(logs):
    c4 = logs["conn"].filter("uid = 'C4'").first()
    assert c4["orig_bytes"] is None and c4["resp_bytes"] is None and c4["id_resp_p"] == 53
    assert logs["dns"].filter("query IS NULL").count() == 1


def test_q1_outgoing_bytes(logs):
    got = rel(D.outgoing_bytes_per_host(logs["conn"], FROM_MS, TO_MS).collect(), "time", "metric", "value")
    assert got == [(0, "10.0.0.1", 150), (60, "10.0.0.1", 7), (60, "10.0.0.2", 0)]


def test_q2_connections(logs):
    got = rel(D.connections_per_interval(logs["conn"], FROM_MS, TO_MS).collect(), "time", "value")
    assert got == [(0, 1), (30, 2), (65, 1)]


def test_q3_to_q6_dns(logs):
    dns = logs["dns"]
    assert [(r["query"], r["count"]) for r in D.top_dns_queries(dns, FROM_MS, TO_MS).collect()] == \
        [("a.example", 2), ("-", 1), ("b.example", 1)]
    got = rel(D.top_dns_over_time(dns, FROM_MS, TO_MS, limit=2).collect(), "time", "metric", "value")
    assert got == [(0, "a.example", 1), (60, "-", 1), (60, "a.example", 1)]
    u = {r["query"]: (r["total_count"], r["first_seen"].timestamp() - T0, r["last_seen"].timestamp() - T0)
         for r in D.unique_dns_queries(dns, FROM_MS, TO_MS).collect()}
    assert u == {"a.example": (2, 1, 31), "-": (1, 33, 33), "b.example": (1, 32, 32)}
    assert rel(D.dns_volume(dns, FROM_MS, TO_MS).collect(), "time", "value") == [(0, 1), (60, 3)]


def test_q7_to_q9_pairs(logs):
    conn = logs["conn"]
    pairs = [(r["id_orig_h"], r["id_resp_h"], r["total_orig"], r["total_resp"])
             for r in D.bytes_between_hosts(conn, FROM_MS, TO_MS).collect()]
    assert pairs == [("10.0.0.1", "203.0.113.1", 150, 1500), ("10.0.0.1", "203.0.113.2", 7, 70),
                     ("10.0.0.2", "203.0.113.1", 0, 0)]
    assert [(r["id_orig_h"], r["total_orig_bytes"]) for r in D.top_originators(conn, FROM_MS, TO_MS).collect()] == \
        [("10.0.0.1", 157), ("10.0.0.2", 0)]
    raw = [(r["ts"].timestamp() - T0, r["id_resp_p"], r["id_orig_h"], r["id_resp_h"])
           for r in D.raw_connections(conn, FROM_MS, TO_MS).collect()]
    assert raw == [(0, 80, "10.0.0.1", "203.0.113.1"), (30, 443, "10.0.0.1", "203.0.113.2"),
                   (62.5, 53, "10.0.0.2", "203.0.113.1")]


def test_notices(logs):
    nd = {r["uid"]: r["msg"] for r in detections.new_devices(logs["conn"]).collect()}
    assert set(nd) == {"C1", "C3", "C4", "C5"}
    assert nd["C4"] == "New device seen: 10.0.0.2-50000/udp"
    ph = [r["msg"] for r in detections.plaintext_http(logs["http"]).collect()]
    assert ph == ["Plaintext HTTP request: GET /a%20b"] * 2


def test_new_devices_host_key(logs):
    got = {r["uid"]: r["msg"] for r in detections.new_devices(logs["conn"], key_cols=("id_orig_h",)).collect()}
    assert got == {"C1": "New device seen: 10.0.0.1", "C4": "New device seen: 10.0.0.2"}


def test_fields_are_matched_by_header_name(spark):
    from sensorlake.sources import archive as A
    # Made-up lines under two headers with reordered, missing and extra columns.
    h1, h2 = "#fields\tts\tuid\tid.orig_h", "#fields\tuid\tts\textra"
    decoded = spark.createDataFrame([("a", "conn", None, h1, 0, "1\tC1\t10.0.0.1\n2\tC2\n\n#end\n"), ("b", "conn", None, h2, 0, "C3\t3\tx\ty"),
                                     ("c", "conn", "bad_gzip", None, 0, None), ("d", "dns", None, h2, 0, "")],
                                    "path string, log_type string, reason string, header string, block int, text string")
    assert A.columns_by_type(decoded) == {"conn": ["ts", "uid", "extra", "id_orig_h"], "dns": ["uid", "ts", "extra"]}
    got = A.file_rows(decoded, ["ts", "uid", "id_orig_h", "extra"], ["path"]).collect()
    assert sorted(map(tuple, got)) == [("a", "1", "C1", "10.0.0.1", None), ("a", "2", "C2", "", None), ("b", "3", "C3", None, "x")]
