"""Streaming jobs end with the same rows as the batch jobs over the whole table."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, spark_rows
from sensorlake.functions.timefn import nearest_bucket
from sensorlake.operators import detections
from sensorlake.plans import stream_jobs
from sensorlake.session import new_run_dir
from sensorlake.streaming import streams as S
from sensorlake.tables import load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {n: load(spark, folder, n) for n in ("conn_log", "dns_log", "http_log", "ssh_log")}


def test_live_copy_keeps_every_row(spark, folder, tables):
    assert_same_bag(spark_rows(stream_jobs.live_conn_copy(spark, folder)), spark_rows(tables["conn_log"]))


def test_plaintext_notices(spark, folder, tables):
    assert_same_bag(spark_rows(stream_jobs.stream_plaintext_http(spark, folder)),
                    spark_rows(detections.plaintext_http(tables["http_log"])))


def test_new_devices_one_per_key(spark, folder, tables):
    got = stream_jobs.stream_new_devices(spark, folder).collect()
    want = detections.new_devices(tables["conn_log"]).collect()
    key = lambda r: (r["id_orig_h"], r["id_orig_p"], r["proto"], r["msg"])
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_window_counts(spark, folder, tables):
    conn, dns = tables["conn_log"], tables["dns_log"]
    want = conn.groupBy(nearest_bucket(5).alias("time")).agg(F.count(F.lit(1)).alias("value"))
    assert_same_bag(spark_rows(stream_jobs.stream_connections_per_interval(spark, folder)), spark_rows(want))
    want = dns.groupBy(nearest_bucket(60).alias("time")).agg(F.count(F.lit(1)).alias("value"))
    assert_same_bag(spark_rows(stream_jobs.stream_dns_volume(spark, folder)), spark_rows(want))


def test_query_counts(spark, folder, tables):
    dns = tables["dns_log"]
    want = dns.groupBy(F.coalesce("query", F.lit("-")).alias("query")).agg(
        F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen"))
    assert_same_bag(spark_rows(stream_jobs.stream_dns_query_counts(spark, folder)), spark_rows(want))


def test_windowed_alerts_match_batch(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    ssh, http = load(spark, big, "ssh_log"), load(spark, big, "http_log")
    assert_same_bag(spark_rows(stream_jobs.stream_ssh_bruteforce(spark, big)),
                    spark_rows(detections.ssh_bruteforce(ssh)))
    assert_same_bag(spark_rows(stream_jobs.stream_sql_injection(spark, big)),
                    spark_rows(detections.sql_injection(http)))


def test_restart_adds_nothing_and_new_files_are_read(spark, sf001, tmp_path):
    conn = load(spark, sf001, "conn_log")
    src = str(tmp_path / "src")
    conn.filter(F.col("id_orig_p") % 2 == 0).write.parquet(src + "/part=a")
    stream = S.read_table_stream(spark, src)
    run = new_run_dir(spark, "restart")
    w = lambda: (S.stream_new_devices(stream).writeStream.format("parquet")
                 .option("checkpointLocation", run + "/ck").option("path", run + "/out"))
    S.run_available(w())
    n1 = spark.read.parquet(run + "/out").count()
    S.run_available(w())
    assert spark.read.parquet(run + "/out").count() == n1
    conn.write.parquet(src + "/part=b")
    S.run_available(w())
    out = spark.read.parquet(run + "/out")
    assert out.count() == out.select("id_orig_h", "id_orig_p", "proto").distinct().count()
    assert out.count() == conn.select("id_orig_h", "id_orig_p", "proto").distinct().count()
