"""All panels from the raw archive, against a plain-Python import and count; and the folder stream."""

import datetime as dt
import gzip
import os
from collections import Counter
from decimal import Decimal, InvalidOperation

import pytest

import ingest_reference as R
from sensorlake.plans import ingest
from sensorlake.plans.archive_dashboards import refresh_dashboards
from sensorlake.session import new_run_dir
from sensorlake.streaming import streams


def imported(folder, kind):
    """(microseconds, record) of every row of one log type with a time."""
    for f in R.load(folder, "log_archive"):
        if R.qualifies(f["path"]) and R.log_type(f["path"]) == kind:
            reason, lines = R.decode(f["path"], f["content"])
            if reason:
                continue
            columns, rows = R.header_and_rows(lines)
            for row in rows:
                record = dict(zip(columns, row))
                try:
                    yield int(Decimal(record.get("ts") or "-") * 1_000_000), record
                except InvalidOperation:
                    pass


def nearest(us, width):
    return (us + width * 500_000) // (width * 1_000_000) * width


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_dashboards(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = Counter()
    for us, r in imported(data_dir, "conn"):
        size = r.get("orig_bytes") or "-"
        want["outgoing_bytes", nearest(us, 60), r.get("id_orig_h") or "-"] += int(size) if size.lstrip("-").isdigit() else 0
        want["connections", nearest(us, 5), ""] += 1
    names = [(us, r.get("query") or "-") for us, r in imported(data_dir, "dns")]
    top = {n for n, _ in sorted(Counter(n for _, n in names).items(), key=lambda x: (-x[1], x[0].encode()))[:20]}
    for us, name in names:
        want["dns_volume", nearest(us, 60), ""] += 1
        if name in top:
            want["top_dns", nearest(us, 60), name] += 1
    archive = spark.read.parquet(f"{data_dir}/log_archive.parquet")
    warehouse = new_run_dir(spark, "dashboards-test")
    series, panels = refresh_dashboards(spark, archive, warehouse)
    assert {tuple(r)[:3]: r["value"] for r in series.collect()} == dict(want)
    assert spark.read.parquet(f"{panels}/unique_dns_queries").count() == len({n for _, n in names})
    assert spark.read.parquet(f"{panels}/raw_connections").agg({"total_orig": "sum"}).first()[0] == sum(
        n for (panel, *_), n in want.items() if panel == "outgoing_bytes")
    ledger = ingest.stored_ledger(spark, warehouse).count()
    again, _ = refresh_dashboards(spark, archive, warehouse)
    assert ingest.stored_ledger(spark, warehouse).count() == ledger
    assert {tuple(r)[:3]: r["value"] for r in again.collect()} == dict(want)


def test_empty_archive_gives_empty_panels(spark):
    archive = spark.createDataFrame([], "path string, content binary")
    assert refresh_dashboards(spark, archive, new_run_dir(spark, "dashboards-empty"))[0].count() == 0


def test_stream_import_from_a_folder(spark, tmp_path):
    # Made-up archive folder to which a second file comes after the first run.
    day = tmp_path / "logs" / "2024-01-01"
    day.mkdir(parents=True)
    data = b"#fields\tts\tuid\n1.5\tC1\n"
    warehouse, checkpoint = new_run_dir(spark, "stream-wh"), new_run_dir(spark, "stream-cp")
    none = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    for name in ("conn.00:00:00-01:00:00.log.gz", "conn.01:00:00-02:00:00.log.gz"):
        (day / name).write_bytes(gzip.compress(data))
        streams.stream_import(spark, f"file:{tmp_path}/logs", none, warehouse, checkpoint, strip_prefix=f"file:{tmp_path}")
    report = streams.stream_import_report(spark, warehouse).collect()
    assert {(r["log_date"], r["status"], r["rows_imported"]) for r in report} == {(dt.date(2024, 1, 1), "imported", 1)}
    assert len(report) == 2 and ingest.read_log_table(spark, warehouse, "conn").count() == 2
