"""Archive import jobs against a plain-Python statement of the same rules."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

import ingest_reference as R
from sensorlake.plans import ingest, ingest_jobs
from sensorlake.session import new_run_dir

FOLDERS = ["sf0.01", "sf0.1", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _report(df):
    return {r["path"]: (r["log_type"], r["log_date"], r["status"], r["rows_imported"])
            for r in df.collect()}


def test_manifest(spark, folder):
    want = {f["path"]: (folder_date, R.log_type(f["path"]), f["path"].endswith(".gz"), f["length"])
            for f in R.load(folder, "log_archive") if R.qualifies(f["path"])
            for folder_date in [R.folder_date(f["path"])]}
    got = {r["path"]: (r["log_date"], r["log_type"], r["compressed"], r["size"])
           for r in ingest_jobs.log_file_manifest(spark, folder).collect()}
    assert got == want


def test_fingerprints(spark, folder):
    want = {f["path"]: hashlib.md5(f["content"]).hexdigest() for f in R.load(folder, "log_archive")}
    got = {r["path"]: r["file_hash"] for r in ingest_jobs.file_fingerprints(spark, folder).collect()}
    assert got == want


def test_current_ledger(spark, folder):
    want = {k: (v["file_hash"], v["run_id"]) for k, v in R.current_ledger(R.load(folder, "import_ledger")).items()}
    got = {r["filepath"]: (r["file_hash"], r["run_id"]) for r in ingest_jobs.current_ledger(spark, folder).collect()}
    assert got == want


def test_pending(spark, folder):
    ledger = {(r["filepath"], r["file_hash"].lower()) for r in R.load(folder, "import_ledger")}
    want = {}
    for f in R.load(folder, "log_archive"):
        h = hashlib.md5(f["content"]).hexdigest()
        if R.qualifies(f["path"]) and (f["path"], h) not in ledger:
            want[f["path"]] = h
    got = {r["path"]: r["file_hash"] for r in ingest_jobs.pending_log_files(spark, folder).collect()}
    assert got == want


def test_quarantine(spark, folder):
    want = {}
    for f in R.load(folder, "log_archive"):
        if R.qualifies(f["path"]):
            reason, _ = R.decode(f["path"], f["content"])
            if reason:
                want[f["path"]] = reason
    got = {r["path"]: r["reason"] for r in ingest_jobs.quarantine_bad_files(spark, folder).collect()}
    assert got == want


def test_header_schemas_and_drift(spark, folder):
    want = {}
    for f in R.load(folder, "log_archive"):
        if R.qualifies(f["path"]):
            reason, lines = R.decode(f["path"], f["content"])
            if not reason:
                want[f["path"]] = R.header_and_rows(lines)[0]
    got = {r["path"]: list(r["columns"]) for r in ingest_jobs.log_header_schemas(spark, folder).collect()}
    assert got == want
    drift = {}
    for p, cols in want.items():
        for i, c in enumerate(cols):
            e = drift.setdefault((R.log_type(p), c), [set(), set(), p])
            e[0].add(p)
            e[1].add(i)
            e[2] = min(e[2], p)
    want_d = {k: (len(v[0]), sorted(v[1]), v[2]) for k, v in drift.items()}
    got_d = {(r["log_type"], r["column"]): (r["files"], list(r["positions"]), r["first_path"])
             for r in ingest_jobs.log_schema_drift(spark, folder).collect()}
    assert got_d == want_d


@pytest.mark.parametrize("kind", ["conn", "dns", "http"])
def test_parse_files(spark, folder, kind):
    fields = {"conn": ["ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto",
                       "service", "duration", "orig_bytes", "resp_bytes", "conn_state"],
              "dns": ["ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto",
                      "query", "rcode_name", "answers"],
              "http": ["ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "method",
                       "host", "uri", "user_agent"]}[kind]

    def typed(c, v):
        if v is None or v in ("-", ""):
            return None
        if c == "answers":
            return [] if v == "(empty)" else v.split(",")
        if c == "ts":
            try:
                from decimal import Decimal
                d = Decimal(v)
                return int(d * 1_000_000)
            except Exception:
                return None
        if c in ("id_orig_p", "id_resp_p", "orig_bytes", "resp_bytes"):
            try:
                return int(v.strip())
            except ValueError:
                return None
        if c == "duration":
            try:
                return float(v)
            except ValueError:
                return None
        return v

    want = []
    for f in R.load(folder, "log_archive"):
        if R.qualifies(f["path"]) and R.log_type(f["path"]) == kind:
            reason, lines = R.decode(f["path"], f["content"])
            if reason:
                continue
            cols, rows = R.header_and_rows(lines)
            for row in rows:
                rec = dict(zip(cols, row))
                want.append((f["path"],) + tuple(
                    (lambda t: tuple(t) if isinstance(t, list) else t)(typed(c, rec.get(c))) for c in fields))
    df = ingest_jobs.__dict__[f"parse_{kind}_files"](spark, folder)
    df = df.withColumn("ts", F.unix_micros("ts"))
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_incremental_import(spark, folder):
    archive = R.load(folder, "log_archive")
    ledger = R.load(folder, "import_ledger")
    want = R.import_report(archive, ledger)
    assert _report(ingest_jobs.incremental_log_import(spark, folder)) == want


def test_recent_days_and_single_day(spark, folder):
    archive = R.load(folder, "log_archive")
    ledger = R.load(folder, "import_ledger")
    assert _report(ingest_jobs.import_recent_days(spark, folder)) == R.import_report(archive, ledger, days=2)
    newest = max((f["path"].rsplit("/", 1)[0] for f in archive if R.folder_date(f["path"])),
                 key=lambda p: R.folder_date(p + "/x"))
    got = _report(ingest_jobs.single_day_import(spark, folder, folder=newest + "/"))
    assert got == R.import_report(archive, ledger, folder=newest)


def test_single_day_missing_folder_fails(spark, folder):
    with pytest.raises(FileNotFoundError, match="2001-01-01"):
        ingest_jobs.single_day_import(spark, folder, folder="/nowhere/logs/2001-01-01")


def test_negative_days_rejected(spark, folder):
    with pytest.raises(ValueError):
        ingest.select_recent_days(spark.createDataFrame([], "path string, log_date date"), -1)


def test_summary_and_counts(spark, folder):
    rep = R.import_report(R.load(folder, "log_archive"), R.load(folder, "import_ledger"))
    want = {}
    for p, (lt, d, st, n) in rep.items():
        for key in (d, None):
            e = want.setdefault(key, [0, 0, 0])
            ok = st == "imported" and n > 0
            e[0] += ok
            e[1] += not ok
            e[2] += n or 0
    got = {r["log_date"]: [r["files_processed"], r["files_skipped"], r["rows_total"]]
           for r in ingest_jobs.ingest_summary(spark, folder).collect()}
    assert got == want
    first = R.import_report(R.load(folder, "log_archive"), [])
    want_c = {}
    for p, (lt, d, st, n) in first.items():
        if st == "imported":
            e = want_c.setdefault(lt, [0, 0])
            e[0] += n
            e[1] += 1
    got_c = {r["log_type"]: [r["row_count"], r["files"]]
             for r in ingest_jobs.table_row_counts(spark, folder).collect()}
    assert got_c == want_c


def test_rerun_imports_nothing_and_tables_hold_rows(spark, folder):
    archive = spark.read.parquet(f"{folder}/log_archive.parquet")
    empty = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    wh = new_run_dir(spark, "wh-test")
    first = _report(ingest.import_archive(spark, archive, empty, wh))
    imported = {p: v for p, v in first.items() if v[2] == "imported"}
    second = _report(ingest.import_archive(spark, archive, ingest.stored_ledger(spark, wh), wh))
    assert {v[2] for p, v in second.items() if p in imported} <= {"unchanged"}
    assert all(second[p][2] == "failed" for p in first if first[p][2] == "failed")
    for lt in {v[0] for v in imported.values()}:
        n = sum(v[3] for v in imported.values() if v[0] == lt)
        if n:
            assert ingest.read_log_table(spark, wh, lt).count() == n


def test_changed_file_replaces_rows(spark, tmp_path):
    # Made-up two-version conn log at one path.
    def log(n):
        body = "".join(f"{1700000000 + i}.000000\tC{i}\t10.0.0.1\n" for i in range(n))
        return ("#fields\tts\tuid\tid.orig_h\n" + body).encode()
    path = "/nsm/x/logs/2024-01-01/conn.log"
    wh = new_run_dir(spark, "wh-change")
    mk = lambda data: spark.createDataFrame(
        [(path, dt.datetime(2024, 1, 2), len(data), data)],
        "path string, modification_time timestamp, length long, content binary")
    empty = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    ingest.import_archive(spark, mk(log(3)), empty, wh)
    rep = _report(ingest.import_archive(spark, mk(log(5)), ingest.stored_ledger(spark, wh), wh))
    assert rep[path][2:] == ("imported", 5)
    t = ingest.read_log_table(spark, wh, "conn")
    assert t.count() == 5
    assert set(t.columns) == {"ts", "uid", "id_orig_h", "log_date", "source_path"}
    # a version without data rows leaves none of the earlier ones
    rep = _report(ingest.import_archive(spark, mk(log(0)), ingest.stored_ledger(spark, wh), wh))
    assert rep[path][2:] == ("imported", 0)
    assert ingest.read_log_table(spark, wh, "conn").count() == 0


def test_log_with_the_importers_own_column_names(spark):
    # Made-up log whose columns are named like those that the importer adds.
    data = b"#fields\tts\tlog_date\timport_run\n1.5\tx\ty\n"
    path = "/nsm/x/logs/2024-01-01/odd.log"
    wh = new_run_dir(spark, "wh-names")
    ingest.import_archive(spark, spark.createDataFrame([(path, data)], "path string, content binary"),
                          ingest.stored_ledger(spark, wh), wh)
    row = ingest.read_log_table(spark, wh, "odd").first()
    assert (row["log_date_"], row["import_run_"], row["log_date"], row["source_path"]) == ("x", "y", dt.date(2024, 1, 1), path)


def test_long_files_are_read_in_blocks(spark):
    from sensorlake.sources import archive as A
    # Made-up log of many blocks, with all kinds of line ends and a broken last part.
    rows = "".join(f"{i}\tC{i}{end}" for i, end in zip(range(150_000), ["\n", "\r\n", "\r"] * 50_000))
    text = ("# note\n" * 200_000 + "#fields\tts\tuid\n" + rows + "#close\n").encode()
    files = spark.createDataFrame([("a/conn.log", text), ("b/conn.log", text + b"\xff")], "path string, content binary")
    decoded = A.decode_files(files)
    assert {(r["path"], r["reason"]) for r in decoded.collect()} == {("a/conn.log", None), ("b/conn.log", "bad_utf8")}
    assert decoded.filter("path = 'a/conn.log'").count() > 1
    got = A.file_rows(decoded, ["uid"], []).distinct().count()
    assert got == 150_000


def test_run_with_nothing_to_decode(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    archive = spark.read.parquet(f"{folder}/log_archive.parquet")
    one = archive.filter(F.col("path").endswith(".log.gz")).orderBy("path").limit(1)
    wh = new_run_dir(spark, "wh-nothing")
    empty = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    first = _report(ingest.import_archive(spark, one, empty, wh))
    again = _report(ingest.import_archive(spark, one, ingest.stored_ledger(spark, wh), wh))
    for p, v in first.items():
        assert again[p][2] == ("unchanged" if v[2] == "imported" else v[2])
    none = _report(ingest.import_archive(spark, one.filter("false"), empty, wh))
    assert none == {}
