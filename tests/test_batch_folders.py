"""Sinks of streaming jobs hold the right rows whatever has been merged, replayed or broken off."""

from collections import Counter

import pytest

from sensorlake.session import new_run_dir
from sensorlake.streaming import streams as S


@pytest.fixture(autouse=True)
def merge_three(monkeypatch):
    monkeypatch.setattr(S, "MERGED_BATCHES", 3)


def batch(spark, number):
    """Made-up counts: each batch changes some keys, one of them null; some batches are empty."""
    rows = [(k, number * 10 + i) for i, k in enumerate(["a", None, f"k{number % 4}"])] if number % 5 else []
    return spark.createDataFrame(rows, "key string, value long").coalesce(1)


def test_newest_row_of_each_key(spark):
    sink, want = S.UpsertSink(new_run_dir(spark, "upsert"), ["key"]), {}
    assert sink.read(spark, "key string, value long").count() == 0
    for number in range(11):
        sink.write_batch(batch(spark, number), number)
        want |= {r["key"]: r["value"] for r in batch(spark, number).collect()}
        if number in (0, 2, 7, 8, 10):
            got = sink.read(spark, "key string, value long").collect()
            assert Counter(map(tuple, got)) == Counter(want.items())
    assert [f.rsplit("/", 1)[1] for f in sink.folders(spark)] == ["2-0", "0-9", "0-10"]


def test_totals_of_replayed_and_unfinished_batches(spark):
    sink, want = S.TotalsSink(new_run_dir(spark, "totals")), Counter()
    for number in range(7):
        for _ in range(2 if number in (2, 6) else 1):  # written, then again after a failure
            sink.write_batch(batch(spark, number).select("key"), number)
        want.update(r["key"] for r in batch(spark, number).collect())
    unfinished = batch(spark, 1).selectExpr("key", "1L as n").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{sink.path}/0-7")
    schema = batch(spark, 0).select("key").schema
    assert {r["key"]: r["n"] for r in sink.read(spark, schema).collect()} == want
    assert [f.rsplit("/", 1)[1] for f in sink.folders(spark)] == ["1-0", "1-1", "0-6"]
