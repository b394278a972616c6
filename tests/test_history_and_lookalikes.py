"""Lookalike names against a comparison of all pairs, and the laws of the rolled-up history."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duck_rows, spark_rows
from sensorlake.operators.beacons import beacon_jitter_profiles
from sensorlake.operators.lookalikes import lookalike_domains
from sensorlake.plans import analytics, history
from sensorlake.session import new_run_dir


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    swapped = a[:i] + a[i + 1:i + 2] + a[i:i + 1] + a[i + 2:]
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:] or swapped == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookalike_domains(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ascii_lower = lambda s: "".join(c.lower() if c.isascii() else c for c in s)
    zones = {ascii_lower(z.strip(" ")).removesuffix(".")
             for (z,) in duck_rows(data_dir, "SELECT item FROM site_lists WHERE list_name = 'local_zone'")}
    clients, first = defaultdict(set), {}
    for host, query, ts in duck_rows(data_dir, "SELECT id_orig_h, query, ts FROM dns_log WHERE query IS NOT NULL"):
        name = ascii_lower(query).removesuffix(".")
        if not name.endswith(".arpa") and not any(name == z or name.endswith("." + z) for z in zones):
            clients[name].add(host)
            first[name] = min(first.get(name, ts), ts)
    want = [(a, b, len(clients[a]), len(clients[b]), first[a]) for a in clients for b in clients
            if len(clients[b]) >= 2 * len(clients[a]) and one_edit(a, b)]
    assert sorted(spark_rows(analytics.lookalike_domains(spark, data_dir))) == sorted(want)


def test_each_kind_of_slip(spark):
    # Made-up names: one popular name, its slips, and near misses two edits away.
    slips = ["exmaple.com", "exampl.com", "examplee.com", "examp1e.com", "éxample.com", "example.co", "xample.com"]
    misses = ["exmapl.com", "example.c0n", "elpmaxe.com", "example.com.au", "x", "exaple.cmo"]
    rows = [("EXAMPLE.com.", f"10.0.0.{i}") for i in range(4)] + [(n, "10.0.0.9") for n in slips + misses]
    dns = spark.createDataFrame(rows * 2, "query string, id_orig_h string").withColumn("ts", F.timestamp_seconds(F.lit(5)))
    got = lookalike_domains(dns, []).collect()
    assert sorted(r["name"] for r in got if r["imitated"] == "example.com") == sorted(slips)
    assert lookalike_domains(dns, [], ratio=5).count() == 0
    assert lookalike_domains(dns.filter("false"), []).count() == 0


def _sums(detail, totals):
    a = detail.agg(F.count(F.lit(1)), F.sum("orig_bytes"), F.sum("resp_bytes")).first()
    b = totals.agg(*[F.sum(c) for c in history.SUMS]).first()
    return [(x or 0) + (y or 0) for x, y in zip(a, b)]


def test_history_keeps_all_connections(spark, odd_dir, monkeypatch):
    conn = spark.read.parquet(f"{odd_dir}/conn_log.parquet")
    want = _sums(conn.distinct(), spark.createDataFrame([], "connections long, orig_bytes long, resp_bytes long"))
    folder = new_run_dir(spark, "history-test")
    split = conn.agg(F.min("log_date")).first()[0]
    early = F.datediff("log_date", F.lit(split)) < 14
    history.roll_up_history(spark, folder, conn.filter(early))
    history.roll_up_history(spark, folder, conn.filter(~early))
    detail, totals, version = history.read_history(spark, folder)
    assert version == 2 and _sums(detail, totals) == want
    assert sorted(detail.columns) == sorted(conn.columns)
    newest = conn.agg(F.max("log_date")).first()[0]
    assert detail.filter(F.datediff(F.lit(newest), "log_date") >= 7).count() == 0
    # the same totals as in one run, and no change when repeated
    at_once = spark_rows(analytics.conn_history_rollup(spark, odd_dir))
    assert sorted(spark_rows(totals), key=repr) == sorted(at_once, key=repr)
    history.roll_up_history(spark, folder)
    again = history.read_history(spark, folder)
    assert sorted(spark_rows(again[1]), key=repr) == sorted(at_once, key=repr) and again[0].count() == detail.count()


def test_run_broken_off_between_its_tables_changes_nothing(spark, sf001):
    conn = spark.read.parquet(f"{sf001}/conn_log.parquet")
    folder = new_run_dir(spark, "history-broken")
    history.roll_up_history(spark, folder, conn, keep_days=20)
    detail, totals, _ = history.read_history(spark, folder)
    before = _sums(detail, totals)
    fails = conn.limit(5).withColumn("uid", F.raise_error(F.lit("the run is broken off here")))
    with pytest.raises(Exception, match="broken off"):
        history.roll_up_history(spark, folder, fails, keep_days=2)
    detail, totals, version = history.read_history(spark, folder)
    assert version == 1 and _sums(detail, totals) == before
    history.roll_up_history(spark, folder, keep_days=2)
    detail, totals, version = history.read_history(spark, folder)
    assert version == 2 and _sums(detail, totals) == before


def test_jitter_laws(spark):
    # Made-up times: check-ins every minute, two at one moment, and a single connection.
    rows = [(f"a{i}", 60.0 * i, "h1") for i in range(200)] + [("b1", 5.0, "h2"), ("b2", 5.0, "h2"), ("c", 1.0, "h3")]
    conn = spark.createDataFrame(rows * 2, "uid string, s double, id_orig_h string").select(
        "uid", F.timestamp_micros((F.col("s") * 1e6).cast("long")).alias("ts"), "id_orig_h", F.lit("d").alias("id_resp_h"),
        F.lit(443).alias("id_resp_p"))
    got = {r["id_orig_h"]: r for r in beacon_jitter_profiles(conn).collect()}
    assert set(got) == {"h1", "h2"}
    assert tuple(got["h1"])[3:] == (199, 60, 60, 60, 60, 60, 60, 60, 0)
    assert tuple(got["h2"])[3:] == (1, 0, 0, 0, 0, 0, 0, 0, None)
    moved = conn.withColumn("ts", F.expr("ts + interval 1234567 seconds"))
    assert sorted(beacon_jitter_profiles(moved).collect()) == sorted(got.values())
