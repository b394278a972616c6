"""Inputs at which size limits used to lose rows or stop a job. The logs and versions are made up."""

import gzip

from pyspark.sql import functions as F

from sensorlake.operators.assets import version_key
from sensorlake.operators.detections import file_hashes
from sensorlake.plans.ingest import import_archive, parse_log_files, stored_ledger

HEADER = "#fields\tts\tuid\tid.orig_h\n"
ROW = "1772323200.5\tC1\t10.0.0.1\n"


def archive(spark, files):
    rows = [(path, bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def test_headers_late_in_a_file_and_in_a_later_gzip_member(spark):
    folder = "/nsm/sensor-01/logs/2026-03-01/"
    late = gzip.compress(("# note\n" * 200_000 + HEADER + ROW).encode())
    second = gzip.compress(b"# note\n") + gzip.compress((HEADER + ROW).encode())
    rows = parse_log_files(archive(spark, {folder + "conn.00:00:00-01:00:00.log.gz": late,
                                           folder + "conn.01:00:00-02:00:00.log.gz": second}), "conn").collect()
    assert [(r.uid, r.id_orig_h) for r in rows] == [("C1", "10.0.0.1")] * 2


def test_folder_without_log_files_imports_nothing(spark, tmp_path):
    day = "/nsm/sensor-01/logs/2026-03-01"
    report = import_archive(spark, archive(spark, {f"{day}/notes.txt": b"x"}), stored_ledger(spark, str(tmp_path)), str(tmp_path), folder=day)
    assert report.count() == 0


def test_versions_of_any_length_compare_as_integers(spark):
    pairs = [("1.99999999999999999999", "1.100000000000000000000"), ("1.9", "1.10"), ("0.9", "1")]
    df = spark.createDataFrame([*pairs, ("1.02", "1.2")], "a string, b string")
    a, b = (version_key(F.col(c), F.lit(3)) for c in "ab")
    assert [(r.less, r.same) for r in df.select((a < b).alias("less"), (a == b).alias("same")).collect()] == [(True, False)] * 3 + [(False, True)]


def test_file_contents_are_not_shuffled(spark):
    files = spark.createDataFrame([("f", "u", "m", bytearray(b"x"))] * 2, "fuid string, uid string, mime_type string, content binary")
    plan = file_hashes(files)._jdf.queryExecution().executedPlan().toString()
    assert file_hashes(files).count() == 1
    assert "content" not in plan[: plan.index("Exchange") + 200].split("Exchange")[0]
