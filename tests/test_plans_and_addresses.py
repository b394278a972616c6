"""Plan shape of the dashboard jobs, and the address helpers on edge cases."""

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.addresses import address_bits, ipv4_to_long, is_local, parse_cidr_text
from sensorlake.plans import dashboards

DASHBOARDS = ["outgoing_bytes_per_host", "connections_per_interval", "top_dns_queries",
              "top_dns_over_time", "unique_dns_queries", "dns_volume", "bytes_between_hosts",
              "top_originators", "raw_connections", "adaptive_traffic_series"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DASHBOARDS)
def test_range_reaches_scan_and_no_python(spark, sf001, name):
    df = getattr(dashboards, name)(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "LessThan(ts," in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_only_needed_columns_read(spark, sf001):
    plan = _plan(dashboards.top_originators(spark, sf001))
    assert "ReadSchema: struct<ts:timestamp,id_orig_h:string,orig_bytes:bigint>" in plan


def test_address_edge_cases(spark):
    # Made-up addresses covering both families and malformed text.
    nets = [n for n in map(parse_cidr_text, [" 10.0.0.0/8", "192.168.0.0/16", "fd00::/8", "bad"]) if n]
    rows = [("10.1.2.3", True), ("11.0.0.1", False), ("192.168.255.255", True), ("fd00:0:0::3", True),
            ("FD12::1", True), ("2001:db8::1", False), ("::ffff:a01:203", True), ("::1", False),
            ("1::2::3", False), ("10.0.0.256", False), ("10.0.0", False), ("", False), (None, False),
            ("fe80::1%eth0", False), ("1:2:3:4:5:6:7:8", False), ("::ffff:10.1.2.3", True), ("::FFFF:11.1.2.3", False),
            ("fd00::10.1.2.3", True), ("::ffff:10.1.2.300", False), ("0:0:0:0:0:ffff:192.168.1.1", True)]
    df = spark.createDataFrame(rows, "a string, want boolean")
    got = df.select("a", "want", is_local("a", nets).alias("got")).collect()
    assert [(r["a"], r["got"]) for r in got] == [(r["a"], r["want"]) for r in got]
    v4 = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("1.2.3",)], "a string") \
        .select(ipv4_to_long("a").alias("v")).collect()
    assert [r["v"] for r in v4] == [16909060, 4294967295, None]
    bits = spark.createDataFrame([("::1",)], "a string").select(address_bits("a").alias("b")).first()["b"]
    assert bits == "0" * 127 + "1"


def test_many_networks(spark):
    # Made-up site with more networks than anyone would list by hand, one of them wide.
    nets = [parse_cidr_text(t) for t in [*(f"10.{i // 256}.{i % 256}.0/24" for i in range(0, 2000, 2)), "2001:db8::/32"]]
    rows = [("10.0.2.7", True), ("10.0.3.7", False), ("10.7.206.1", True), ("10.7.208.1", False), ("2001:db8::5", True),
            ("2001:db9::5", False), ("::ffff:10.0.2.7", True)]
    got = spark.createDataFrame(rows, "a string, want boolean").select("a", "want", is_local("a", nets).alias("got")).collect()
    assert [(r["a"], r["got"]) for r in got] == rows
    everything = spark.createDataFrame(rows, "a string, want boolean").filter(is_local("a", [parse_cidr_text("0.0.0.0/0")]))
    assert everything.count() == 5


def test_name_normalisation(spark):
    from sensorlake.functions.names import normalize_name, parent_domain
    df = spark.createDataFrame([("WWW.X.EXAMPLE.",), ("ÉCOLE.Example",), ("a..",), ("com",), (None,)], "q string")
    got = df.select(normalize_name("q").alias("a"), normalize_name("q", ascii_only=False).alias("u"),
                    parent_domain(normalize_name("q")).alias("p")).collect()
    assert [tuple(r) for r in got] == [("www.x.example", "www.x.example", "x.example"),
                                       ("École.example", "école.example", "École.example"),
                                       ("a.", "a.", "a."), ("com", "com", "com"), (None, None, None)]
