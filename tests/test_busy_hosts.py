"""Alerts, sessions and estimates on logs with a hit beside a near miss. All log rows are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import dashboards, detections, dns, enrich, traffic
from sensorlake.operators.scoring import registrable_label
from sensorlake.session import new_run_dir
from sensorlake.streaming import streams as S

T0 = datetime(2026, 3, 2, 10)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def logins(spark):
    """Five failures of one source, four of another; one row is repeated, one login works, one comes an hour later."""
    rows = [(at(60 * i), f"A{i}", "198.51.100.7", f"10.0.0.{i % 2}", False) for i in range(5)]
    rows += [(at(60 * i), f"B{i}", "198.51.100.8", "10.0.0.1", False) for i in range(4)]
    rows += [rows[-1], (at(300), "B8", "198.51.100.8", "10.0.0.1", True), (at(3600), "B9", "198.51.100.8", "10.0.0.1", False)]
    return spark.createDataFrame(rows, "ts timestamp, uid string, id_orig_h string, id_resp_h string, auth_success boolean")


def test_failed_logins_reach_the_threshold_once_each(logins):
    want = [(at(0), at(3600), "198.51.100.7", 5, 2)]
    assert [tuple(r) for r in detections.ssh_bruteforce(logins).collect()] == want
    assert detections.ssh_bruteforce(logins, threshold=4).count() == 2


def test_stream_adds_up_batches_and_keeps_no_sets(spark, logins, tmp_path):
    """Files that arrive in different runs count together; a row repeated in a later file doesn't count again."""
    src, run = str(tmp_path / "ssh"), new_run_dir(spark, "logins")
    sink = S.TotalsSink(run + "/out")

    def alerts(threshold):
        stream = S.failed_logins_once(S.read_table_stream(spark, src))
        S.run_available(stream.writeStream.foreachBatch(sink.write_batch).option("checkpointLocation", run + "/ck"))
        return sorted(tuple(r)[2:] for r in detections.bruteforce_of(sink.read(spark, stream.schema), 3600, threshold).collect())

    logins.where("uid <= 'A2'").write.parquet(src + "/part=a")
    assert alerts(3) == [("198.51.100.7", 3, 2)] and alerts(4) == []
    logins.where("uid >= 'A2'").write.parquet(src + "/part=b")
    assert alerts(4) == [("198.51.100.7", 5, 2), ("198.51.100.8", 4, 1)]


def test_beacons_are_regular(spark):
    """One pair connects every minute across many chunks, one with gaps of 20 and 100 seconds."""
    rows = [(f"A{i}", at(60 * i), "10.0.0.1", "203.0.113.1", 443) for i in range(30)]
    rows += [(f"B{i}", at(60 * i - 40 * (i % 2)), "10.0.0.2", "203.0.113.1", 443) for i in range(30)]
    conn = spark.createDataFrame(rows, "uid string, ts timestamp, id_orig_h string, id_resp_h string, id_resp_p int")
    found = traffic.beaconing_candidates(conn).collect()
    assert [(r.id_orig_h, r.connections, r.mean_gap_s, round(r.cv, 6)) for r in found] == [("10.0.0.1", 30, 60.0, 0.0)]


def test_many_long_names_under_one_parent(spark):
    name = lambda i, n: f"{i:02d}".ljust(n - len(".example.com"), "x") + ".example.com"
    rows = [("10.0.0.1", name(i, 52)) for i in range(10)] + [("10.0.0.2", name(i, 52)) for i in range(9)]
    rows += [("10.0.0.3", name(i, 51)) for i in range(20)]
    found = dns.dns_tunneling_suspects(spark.createDataFrame(rows, "id_orig_h string, query string")).collect()
    assert [(r.id_orig_h, r.parent, r.long_queries, r.distinct_long) for r in found] == [("10.0.0.1", "example.com", 10, 10)]


@pytest.mark.parametrize("gap_s", [0, 0.5, 30, 1800])
def test_sessions_end_after_more_than_the_gap(spark, gap_s):
    times = [0, 0, 0.5, 1, 29, 59, 89.000001, 120, 1900, 3700, 3700.5, 5501]
    rows = [(f"C{i}", at(t), "10.0.0.1", f"10.0.1.{i % 3}", i, None) for i, t in enumerate(times)]
    conn = spark.createDataFrame(rows + rows[:2], "uid string, ts timestamp, id_orig_h string, id_resp_h string, orig_bytes long, resp_bytes long")
    want = []
    for r in rows:
        if not want or (r[1] - want[-1][-1][1]).total_seconds() > gap_s:
            want.append([])
        want[-1].append(r)
    want = [(s[0][1], s[-1][1], len(s), sum(r[4] for r in s), len({r[3] for r in s})) for s in want]
    got = traffic.host_activity_sessions(conn, gap_s).orderBy("session_start").collect()
    assert [tuple(r)[1:] for r in got] == want


def test_names_as_of_a_time(spark):
    """An answer counts from its own time on, over any distance, and only for its address."""
    answers = spark.createDataFrame([("a", at(10), "x"), ("a", at(50), "y"), ("b", at(0), "z")], "addr string, ts timestamp, name string")
    rows = spark.createDataFrame([(at(t), a) for a in ("a", "b", "c", None) for t in (9, 10, 49, 50, 90_000)], "ts timestamp, host string")
    got = {(r.host, (r.ts - T0).total_seconds()): r["name"] for r in enrich.with_latest_name(rows, "host", answers, "name").collect()}
    want = {("a", 9): None, ("a", 10): "x", ("a", 49): "x", ("a", 50): "y", ("a", 90_000): "y"}
    assert got == want | {(h, t): "z" if h == "b" else None for h in ("b", "c", None) for t in (9, 10, 49, 50, 90_000)}


def test_first_connection_without_a_sort_before_the_aggregate(spark, sf001):
    conn = spark.read.parquet(f"{sf001}/conn_log.parquet")
    pairs = dashboards.raw_connections(conn, dashboards.DEFAULT_FROM_MS, dashboards.DEFAULT_TO_MS)
    assert "SortAggregate" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_label_that_the_owner_chose(spark):
    names = {"x7qz9.co.uk": "x7qz9", "www.example.com": "example", "co.uk": "co", "host": "host", "a.b.com.au": "b", "com.example.io": "example"}
    df = spark.createDataFrame([(n,) for n in names], "name string").select("name", registrable_label(F.col("name")).alias("label"))
    assert {r["name"]: r.label for r in df.collect()} == names
