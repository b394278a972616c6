"""Jobs without reference SQL, checked against brute force or their stated tolerances."""

import math
import os
import re
import urllib.parse
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import detections, scoring
from sensorlake.plans import analytics

SQLI = re.compile(detections.SQL_INJECTION, re.IGNORECASE)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _flagged(http):
    out = []
    for r in http:
        if r["uri"] is None:
            continue
        dec = urllib.parse.unquote(r["uri"], errors="replace")
        if SQLI.search(dec):
            out.append((r["uid"], r["trans_depth"], r["ts"], r["id_orig_h"], r["id_resp_h"], r["uri"], dec))
    return out


def test_sql_injection_requests(spark, folder):
    want = Counter((u, t.timestamp(), o, r, uri, d) for u, _, t, o, r, uri, d in _flagged(_rows(folder, "http_log")))
    got = Counter((r["uid"], r["ts"].timestamp(), r["id_orig_h"], r["id_resp_h"], r["uri"], r["decoded_uri"])
                  for r in analytics.sql_injection_requests(spark, folder).collect())
    assert got == want


def test_sql_injection_windows(spark, folder):
    seen = {}
    for u, d, t, o, r, *_ in _flagged(_rows(folder, "http_log")):
        seen[(u, d)] = (t, o, r)
    counts = Counter()
    for t, o, r in seen.values():
        w = int(t.timestamp()) // 3600 * 3600
        counts[(w, "attacker", o)] += 1
        counts[(w, "victim", r)] += 1
    want = {k: v for k, v in counts.items() if v >= 5}
    got = {(int(r["window_start"].timestamp()), r["role"], r["host"]): r["requests"]
           for r in analytics.sql_injection(spark, folder).collect()}
    assert got == want


def test_decode_uri_rules(spark):
    df = spark.createDataFrame([("a%20b+c",), ("%zz%4",), ("%C3%A9",), ("%e9x",), ("%27%20OR%201",)], "uri string")
    got = [r[0] for r in df.select(detections.decode_uri(F.col("uri"))).collect()]
    assert got == ["a b+c", "%zz%4", "é", "�x", "' OR 1"]


def test_approx_distinct_peers(spark, folder):
    peers, ports = defaultdict(set), defaultdict(set)
    for r in _rows(folder, "conn_log"):
        peers[r["id_orig_h"]].add(r["id_resp_h"])
        ports[r["id_orig_h"]].add(r["id_resp_p"])
    got = {r["id_orig_h"]: (r["est_peers"], r["est_ports"])
           for r in analytics.approx_distinct_peers(spark, folder).collect()}
    assert set(got) == set(peers)
    for h, (ep, eo) in got.items():
        for est, exact in ((ep, len(peers[h])), (eo, len(ports[h]))):
            if exact <= 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.1 * exact


def _name(q):
    low = q.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return low[:-1] if low.endswith(".") else low


def test_approx_distinct_domains_per_day(spark, folder):
    names, clients, req = defaultdict(set), defaultdict(set), Counter()
    for r in _rows(folder, "dns_log"):
        day = r["ts"].date()
        req[day] += 1
        clients[day].add(r["id_orig_h"])
        if r["query"] is not None:
            names[day].add(_name(r["query"]))
    got = {r["day"]: r for r in analytics.approx_distinct_domains_per_day(spark, folder).collect()}
    assert set(got) == set(req)
    for day, r in got.items():
        assert r["requests"] == req[day]
        for est, exact in ((r["est_names"], len(names[day])), (r["est_clients"], len(clients[day]))):
            assert est == exact if exact <= 100 else abs(est - exact) <= 0.1 * exact


def test_approx_top_dns_queries(spark, folder):
    dns = _rows(folder, "dns_log")
    c = Counter("-" if r["query"] is None else r["query"] for r in dns)
    n = len(dns)
    got = {r["query"]: r["est_count"] for r in analytics.approx_top_dns_queries(spark, folder).collect()}
    assert {q for q, k in c.items() if k >= 0.01 * n} <= set(got)
    assert all(c[q] >= 0.005 * n for q in got)
    assert all(abs(v - c[q]) <= 0.05 * c[q] for q, v in got.items())


def test_approx_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in _rows(folder, "conn_log"):
        if r["duration"] is not None:
            groups[r["service"]].append(r["duration"])
    got = {r["service"]: r for r in analytics.approx_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for s, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[s]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[s][col]
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_sample_is_reproducible_and_stratified(spark, folder):
    a = analytics.conn_sample_by_service(spark, folder)
    b = analytics.conn_sample_by_service(spark, folder)
    ka = sorted(r["uid"] for r in a.collect())
    assert ka == sorted(r["uid"] for r in b.collect())
    assert len(ka) == len(set(ka))
    conn = {r["uid"]: r for r in _rows(folder, "conn_log")}
    assert set(ka) <= set(conn)
    per = Counter(r["service"] for r in conn.values())
    kept = Counter(conn[u]["service"] for u in ka)
    for s, n in per.items():
        assert abs(kept[s] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_shell_signatures_on_made_up_payloads(spark, sf001):
    # Made-up payload text for the test: one banner each way and one clean line.
    payloads = spark.createDataFrame([
        (1, "C1", True, "dir\r\nMicrosoft Windows [Version 10.0.19045.3803]\r\n"),
        (2, "C2", False, "(C) Copyright 1985-2001 Microsoft Corp.\r\nC:\\>"),
        (3, "C3", True, "GET / HTTP/1.1"),
    ], "t long, uid string, is_orig boolean, payload string").withColumn(
        "ts", F.timestamp_seconds("t")).drop("t")
    sl = spark.read.parquet(os.path.join(sf001, "site_lists.parquet"))
    conn = spark.createDataFrame([("C1", "10.0.0.1", "10.0.0.2")] * 2, "uid string, id_orig_h string, id_resp_h string")
    got = sorted(tuple(r)[1:6] for r in detections.shell_signatures(payloads.union(payloads), conn, sl).collect())
    assert got == [("C1", "10.0.0.1", "10.0.0.2", "orig_to_resp", "windows_shell_banner"),
                   ("C2", None, None, "resp_to_orig", "copyright_banner")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_alert_digest(spark, data_root, folder):
    """The digest counts what the detections return, host by host."""
    data_dir = os.path.join(data_root, folder)
    both = ("id_orig_h", "id_resp_h")
    rules = {"sql_injection_requests": (both, "ts"), "ftp_activity": (both, "ts"), "malware_hash_match": (both, "ts"),
             "shell_signatures": (both, "ts"), "certificate_checks": (("id_resp_h",), "ts"),
             "ssh_interesting_hosts": (("host",), "ts"), "software_version_changes": (("host",), "ts"),
             "vulnerable_software": (("host",), "first_seen"), "external_dns_names": (("answer",), "first_seen"),
             "ssh_bruteforce": (("id_orig_h",), "window_start"), "ssh_geo": (("remote_h",), "ts")}
    want = {}
    for name, (hosts, time) in rules.items():
        for r in set(getattr(analytics, name)(spark, data_dir).collect()):
            if name == "ssh_geo" and not r["watched"]:
                continue
            for host in {r[h] for h in hosts} - {None}:
                want.setdefault((r[time].date(), host, name), []).append(r[time])
    got = {(r["day"], r["host"], r["rule"]): (r["alerts"], r["first_alert"])
           for r in analytics.daily_alert_digest(spark, data_dir).collect()}
    assert got == {key: (len(times), min(times)) for key, times in want.items()}
    assert len({rule for _, _, rule in got}) >= 9


def test_scoring_jobs_shape(spark, sf001):
    conn = _rows(sf001, "conn_log")
    a = analytics.conn_anomaly_scores(spark, sf001)
    assert a.count() == len({r["uid"] for r in conn})
    assert a.filter(F.col("score") < 0).count() == 0
    roles = analytics.host_role_clusters(spark, sf001)
    hosts = {r["id_orig_h"] for r in conn} | {r["id_resp_h"] for r in conn}
    assert roles.count() == roles.select("host").distinct().count()
    assert hosts <= {r["host"] for r in roles.select("host").collect()}
    f = analytics.traffic_volume_forecast(spark, sf001)
    assert f.filter(F.col("bytes").isNull()).count() == f.select("host").distinct().count()


def test_dga_scores_rank_random_label_higher(spark):
    # Made-up DNS rows: many ordinary names and one random-looking label.
    names = [f"www.shop{i % 7}.example" for i in range(60)] + ["x7qz9vkw3jt2.example"]
    dns = spark.createDataFrame([(n, "10.0.0.1", "NOERROR") for n in names],
                                "query string, id_orig_h string, rcode_name string")
    s = {r["name"]: r["score"] for r in scoring.dga_domain_scores(dns).collect()}
    assert s["x7qz9vkw3jt2.example"] > max(v for k, v in s.items() if k != "x7qz9vkw3jt2.example")
