"""From the raw log archive to every dashboard panel, through the imported tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import dashboards as D
from sensorlake.plans import ingest

# From 1600 to the end of 9999: every time a log can hold, but no unset one.
ALL_TIMES = (-11_676_096_000_000, 253_402_300_799_000)


def imported_rows(spark: SparkSession, warehouse: str, log_type: str) -> DataFrame:
    """All imported rows of a log type, typed; none before its first import."""
    if ingest.table_exists(spark, warehouse, log_type):
        return ingest.typed(ingest.read_log_table(spark, warehouse, log_type), log_type, [])
    return ingest.typed(spark.createDataFrame([], "ts string"), log_type, [])


def series_panels(conn: DataFrame, dns: DataFrame, top: int = 20) -> DataFrame:
    """``panel, time, metric, value`` of the panels that show values over time; unset hosts and names are '-'."""
    conn = conn.withColumn("id_orig_h", F.coalesce("id_orig_h", F.lit("-")))
    panels = {
        "outgoing_bytes": D.outgoing_bytes_per_host(conn, *ALL_TIMES),
        "connections": D.connections_per_interval(conn, *ALL_TIMES).withColumn("metric", F.lit("")),
        "top_dns": D.top_dns_over_time(dns, *ALL_TIMES, limit=top),
        "dns_volume": D.dns_volume(dns, *ALL_TIMES).withColumn("metric", F.lit("")),
    }
    found = None
    for name, rows in panels.items():
        rows = rows.select(F.lit(name).alias("panel"), "time", "metric", "value")
        found = rows if found is None else found.unionByName(rows)
    return found


def table_panels(conn: DataFrame, dns: DataFrame) -> dict[str, DataFrame]:
    """The panels that show a table."""
    return {
        "top_dns_queries": D.top_dns_queries(dns, *ALL_TIMES),
        "unique_dns_queries": D.unique_dns_queries(dns, *ALL_TIMES),
        "bytes_between_hosts": D.bytes_between_hosts(conn, *ALL_TIMES),
        "top_originators": D.top_originators(conn, *ALL_TIMES),
        "raw_connections": D.raw_connections(conn, *ALL_TIMES),
    }


def refresh_dashboards(spark: SparkSession, archive: DataFrame, warehouse: str) -> tuple[DataFrame, str]:
    """Import what is new in ``archive`` and compute all panels from the warehouse's tables.

    Returns the panels over time and the folder in which they and the table
    panels are written, one dataset each. The typed rows are written there
    first, so that all nine panels read two narrow tables.
    """
    ingest.import_archive(spark, archive, ingest.stored_ledger(spark, warehouse), warehouse)
    folder = f"{warehouse}/_panels/{uuid.uuid4().hex[:12]}"
    rows = {}
    for log_type in ("conn", "dns"):
        typed = imported_rows(spark, warehouse, log_type)
        typed.write.parquet(f"{folder}/rows/{log_type}")
        rows[log_type] = spark.read.schema(typed.schema).parquet(f"{folder}/rows/{log_type}")
    for name, panel in {"series": series_panels(**rows), **table_panels(**rows)}.items():
        panel.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/series"), folder
