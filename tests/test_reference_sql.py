"""Every job that has reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from compare import assert_same_bag, duck_rows, spark_rows
from sensorlake.operators import assets, beacons, dashboards, detections, dns, enrich, inventory, timeline, tls, traffic
from sensorlake.plans import analytics, history
from sensorlake.plans import dashboards as dashboard_jobs

_MODULES = [(dashboards, dashboard_jobs), (traffic, analytics), (dns, analytics),
            (assets, analytics), (tls, analytics), (detections, analytics), (enrich, analytics),
            (beacons, analytics), (timeline, analytics), (inventory, analytics), (history, analytics)]
_SKIP = {"LOCAL_NETS_SQL", "ADDRESS_BITS_SQL"}

CASES = [(name[:-4].lower(), getattr(mod, name), getattr(jobs, name[:-4].lower()))
         for mod, jobs in _MODULES for name in sorted(dir(mod))
         if name.endswith("_SQL") and not name.startswith("_") and name not in _SKIP]
CASES = list({case[0]: case for case in CASES}.values())  # some modules build on others' SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, job):
    data_dir = os.path.join(data_root, folder)
    assert_same_bag(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def test_detections_with_lower_thresholds(spark, sf001):
    """The scan and fast-flux rules find rows on the sample data at lower thresholds."""
    conn = spark.read.parquet(os.path.join(sf001, "conn_log.parquet"))
    dnsl = spark.read.parquet(os.path.join(sf001, "dns_log.parquet"))
    got = spark_rows(traffic.port_scan_suspects(conn, min_targets=3, min_failed_share=0.1))
    sql = traffic.PORT_SCAN_SUSPECTS_SQL.replace(">= 20", ">= 3").replace("0.5 * count(*)", "0.1 * count(*)")
    want = duck_rows(sf001, sql)
    assert want and sorted(got) == sorted(want)
    got = spark_rows(dns.dns_fast_flux(dnsl, min_addresses=2, min_networks=2))
    sql = dns.DNS_FAST_FLUX_SQL.replace(">= 5", ">= 2").replace(">= 3", ">= 2")
    want = duck_rows(sf001, sql)
    assert want and sorted(got, key=repr) == sorted(want, key=repr)
