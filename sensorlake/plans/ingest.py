"""Incremental import of a rotated log archive into per-type Parquet tables.

One run:

1. keeps the qualifying files (optionally only the newest date folders of
   each archive root, or one named folder) and fingerprints them with MD5;
2. marks a file ``unchanged`` when the ledger's current row for its path has
   that hash, so it is skipped;
3. decodes the rest once, in parallel, into a staging table in the warehouse
   (which also cuts the lineage), recording ``failed`` files with a reason;
4. writes each log type's rows to ``<warehouse>/<log_type>``, partitioned by
   ``log_date`` and run, with the path of their file;
5. appends one ledger row per imported file, after the data is written. Readers
   count a file's rows of the run that the ledger names, so a changed file's new
   rows replace its earlier ones at this moment, and an interrupted run leaves no trace;
6. writes the run report and returns it.

Failed files write no rows and no ledger row and are retried next run. Each
log type's columns come from its files' first ``#fields`` lines, all text,
matched by name, so reordered, missing and added columns are handled; readers
use ``mergeSchema`` to see the widened schema.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import bounded_broadcast
from sensorlake.sources import archive as A

LEDGER_SCHEMA = ("filepath string, file_hash string, processed_at timestamp, "
                 "rows_imported bigint, run_id bigint")
REPORT_COLUMNS = ["path", "log_type", "log_date", "status", "rows_imported"]
# Largest list of files to import that is broadcast to pick their bytes.
IMPORT_LIST_BROADCAST_ROWS = 1_000_000
# Columns that the importer adds; a log's own column of that name gets a '_' at its end.
TABLE_COLUMNS = ["source_path", "log_date", "import_run"]


def current_ledger(ledger: DataFrame) -> DataFrame:
    """One row per path: the newest ``processed_at``, then the larger ``run_id``."""
    last = F.max(F.struct("processed_at", "run_id", "file_hash", "rows_imported")).alias("m")
    return ledger.groupBy("filepath").agg(last).select(
        "filepath", "m.file_hash", "m.processed_at", "m.rows_imported", "m.run_id")


def pending_log_files(archive: DataFrame, ledger: DataFrame) -> DataFrame:
    """Qualifying files whose (path, content hash) pair is in no ledger row."""
    files = (A.with_manifest(archive.select("path", "content")).filter("qualifies")
             .select("path", F.md5("content").alias("file_hash")))
    seen = ledger.select("filepath", F.lower("file_hash").alias("h"))
    return files.join(seen, (files["path"] == seen["filepath"]) & (files["file_hash"] == seen["h"]),
                      "left_anti")


def select_recent_days(files: DataFrame, days: int | None,
                       all_files: DataFrame | None = None) -> DataFrame:
    """Keep files in the ``days`` newest date folders of each archive root.

    A folder counts when it is a valid date and directly holds at least one
    file of ``all_files`` (any name; by default ``files``). ``None`` or 0 keeps
    every folder; a negative value is an error.
    """
    if days is None or days == 0:
        return files
    if days < 0:
        raise ValueError(f"days must not be negative: {days}")
    listing = all_files if all_files is not None else files
    folders = (listing.select(A.archive_root(F.col("path")).alias("_root"),
                              A.folder_date(F.col("path")).alias("log_date"))
               .filter(F.col("log_date").isNotNull()).distinct())
    w = Window.partitionBy("_root").orderBy(F.desc("log_date"))
    kept = folders.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= days).drop("_n")
    return (files.withColumn("_root", A.archive_root(F.col("path")))
            .join(bounded_broadcast(kept), ["_root", "log_date"], "left_semi").drop("_root"))


def select_folder(files: DataFrame, folder: str) -> DataFrame:
    """Keep files lying directly in ``folder`` (its last part a date, '/' allowed at the end)."""
    f = folder.rstrip("/")
    return files.filter(A.parent_folder(F.col("path")) == F.lit(f))


def file_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Qualifying files with ``file_hash`` and ``unchanged`` from the current ledger.

    Only ``(path, hash)`` pairs meet the ledger, never the file bytes, so a
    shuffle join with a large ledger moves a few dozen bytes per file.
    """
    cur = current_ledger(ledger).select(F.col("filepath"), F.col("file_hash").alias("_known"))
    f = files.select("path", "log_type", "log_date", F.md5("content").alias("file_hash"))
    return (f.join(cur, f["path"] == cur["filepath"], "left")
            .withColumn("unchanged", F.coalesce(F.col("_known") == F.col("file_hash"), F.lit(False)))
            .drop("filepath", "_known"))


def _delete_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _next_run_id(ledger: DataFrame) -> int:
    top = ledger.agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


def import_archive(spark: SparkSession, archive: DataFrame, ledger: DataFrame, warehouse: str, *,
                   days: int | None = None, folder: str | None = None,
                   run_id: int | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Import new and changed files of ``archive`` into ``warehouse``; return the run report.

    ``ledger`` holds the import history known so far (``LEDGER_SCHEMA``); this
    run's ledger rows are appended to ``<warehouse>/_ledger``. The report has
    one row per selected qualifying file: ``path, log_type, log_date, status,
    rows_imported`` with status ``unchanged``, ``failed`` or ``imported``.
    """
    warehouse = warehouse.rstrip("/")
    run_id = run_id if run_id is not None else _next_run_id(ledger)
    now = now or _dt.datetime.now(_dt.timezone.utc)
    files = A.with_manifest(archive.select("path", "content"))
    if folder is not None:
        files = select_folder(files, folder)
        if files.isEmpty():
            raise FileNotFoundError(f"no archive files in folder {folder}")
        files = files.filter("qualifies")
    else:
        files = select_recent_days(files.filter("qualifies"), days, archive.select("path"))
    staging = f"{warehouse}/_staging/run_id={run_id}"
    status_df = file_status(files, ledger)
    status_df.write.mode("overwrite").parquet(f"{staging}/status")
    status = spark.read.schema(status_df.schema).parquet(f"{staging}/status")

    # Bring only the files to import back to their bytes: the path list is
    # broadcast when it is small (the usual hourly run), so bytes never shuffle.
    import_paths = status.filter(~F.col("unchanged")).select("path")
    to_import = (files.join(bounded_broadcast(import_paths, IMPORT_LIST_BROADCAST_ROWS),
                            "path", "left_semi")
                 .withColumn("file_hash", F.md5("content")))
    decoded = A.decode_files(to_import, keep=("log_type", "log_date", "file_hash"))
    decoded.write.mode("overwrite").partitionBy("log_type").parquet(f"{staging}/decoded")
    staged = spark.read.schema(decoded.schema).parquet(f"{staging}/decoded")

    by_type = A.columns_by_type(staged)

    def write_type(log_type: str) -> None:
        files = staged.filter(F.col("log_type") == log_type)
        table = A.file_rows(files, by_type[log_type], ["path", "log_date"])
        own = {c: f"{c}_" if c in TABLE_COLUMNS else c for c in by_type[log_type]}
        (table.toDF(*TABLE_COLUMNS[:2], *own.values()).withColumn("import_run", F.lit(run_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("log_date", "import_run").parquet(f"{warehouse}/{log_type}"))

    # One write job per log type, submitted together so small types overlap
    # with large ones instead of queueing behind them.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(by_type)))) as pool:
        for f in [pool.submit(write_type, t) for t in sorted(by_type)]:
            f.result()

    lines = F.coalesce(F.sum(F.size(A.data_lines(F.col("text")))), F.lit(0)).cast("bigint")
    outcome = staged.groupBy("path").agg(F.first("reason").alias("reason"), lines.alias("n"))
    report = (status.select("path", "log_type", "log_date", "file_hash", "unchanged")
              .join(outcome, "path", "left")
              .select("path", "log_type", "log_date", "file_hash",
                      F.when(F.col("unchanged"), "unchanged")
                       .when(F.col("reason").isNotNull(), "failed")
                       .otherwise("imported").alias("status"),
                      F.when(~F.col("unchanged") & F.col("reason").isNull(), F.col("n"))
                       .alias("rows_imported")))
    run_dir = f"{warehouse}/_runs/run_id={run_id}"
    report.write.mode("overwrite").parquet(run_dir)
    done = spark.read.schema(report.schema).parquet(run_dir)
    (done.filter(F.col("status") == "imported")
     .select(F.col("path").alias("filepath"), "file_hash",
             F.lit(now).alias("processed_at"), "rows_imported",
             F.lit(run_id).cast("bigint").alias("run_id"))
     .write.mode("append").parquet(f"{warehouse}/_ledger"))
    _delete_path(spark, staging)
    return done.select(*REPORT_COLUMNS)


def table_exists(spark: SparkSession, warehouse: str, name: str) -> bool:
    """Whether the warehouse has files of this table."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{warehouse.rstrip('/')}/{name}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(not f.getPath().getName().startswith("_") for f in fs.listStatus(p))


def stored_ledger(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ledger rows a warehouse has recorded, or an empty ledger."""
    if not table_exists(spark, warehouse, "_ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{warehouse.rstrip('/')}/_ledger")


def read_log_table(spark: SparkSession, warehouse: str, log_type: str) -> DataFrame:
    """A log type's imported rows, all columns of all its files merged by name.

    A row counts when the ledger's current entry for its file is of the run that
    wrote it. So the ledger's append is the moment at which a run's rows appear
    and those of its files' earlier versions go, also when a new version has no rows.
    """
    rows = spark.read.option("mergeSchema", "true").parquet(f"{warehouse.rstrip('/')}/{log_type}")
    current = current_ledger(stored_ledger(spark, warehouse)).select(
        F.col("filepath").alias("source_path"), F.col("run_id").alias("import_run"))
    return rows.join(current, ["source_path", "import_run"], "left_semi").drop("import_run")


def ingest_summary(report: DataFrame) -> DataFrame:
    """Processed and skipped files and imported rows per date folder, plus a total row."""
    processed = (F.col("status") == "imported") & (F.col("rows_imported") > 0)
    return (report.rollup("log_date")
            .agg(F.count_if(processed).alias("files_processed"),
                 F.count_if(~processed).alias("files_skipped"),
                 F.coalesce(F.sum("rows_imported"), F.lit(0)).cast("bigint").alias("rows_total")))


def table_row_counts(report: DataFrame) -> DataFrame:
    """Rows and files per imported log type."""
    return (report.filter(F.col("status") == "imported").groupBy("log_type")
            .agg(F.sum("rows_imported").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("files")))


def quarantine_bad_files(archive: DataFrame) -> DataFrame:
    """Qualifying files that cannot be imported, with the first failing check."""
    files = A.with_manifest(archive.select("path", "content")).filter("qualifies")
    return A.decode_files(files).filter(F.col("reason").isNotNull()).select("path", "reason")


def log_header_schemas(archive: DataFrame) -> DataFrame:
    """Column list of each readable qualifying file's first ``#fields`` line."""
    files = A.with_manifest(archive.select("path", "content")).filter("qualifies")
    h = A.headers_of(A.decode_files(files, keep=("log_type",)), keep=("log_type",))
    return h.select("path", "log_type", "columns", F.size("columns").cast("int").alias("n_columns"))


def log_schema_drift(archive: DataFrame) -> DataFrame:
    """Per log type and column: how many files declare it, at which positions, first path."""
    s = log_header_schemas(archive)
    e = s.select("log_type", "path", F.posexplode("columns").alias("pos", "column"))
    return (e.groupBy("log_type", "column")
            .agg(F.countDistinct("path").alias("files"),
                 F.array_sort(F.collect_set(F.col("pos").cast("int"))).alias("positions"),
                 F.min("path").alias("first_path")))


_COMMON = ["ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p"]
_TYPES = {
    "conn": _COMMON + ["proto", "service", "duration", "orig_bytes", "resp_bytes", "conn_state"],
    "dns": _COMMON + ["proto", "query", "rcode_name", "answers"],
    "http": _COMMON + ["method", "host", "uri", "user_agent"],
}
_INT = {"id_orig_p", "id_resp_p"}
_LONG = {"orig_bytes", "resp_bytes"}
_DOUBLE = {"duration"}
_SETS = {"answers"}


def typed(rows: DataFrame, log_type: str, keep: list[str]) -> DataFrame:
    """Text rows with the log type's main columns typed; a column that no file declares is null."""
    out = [F.col(c) for c in keep]
    for c in _TYPES[log_type]:
        v = F.col(c) if c in rows.columns else F.lit(None).cast("string")
        if c == "ts":
            out.append(A.epoch_seconds_ts(v).alias(c))
        elif c in _INT:
            out.append(A.unset(v).try_cast("int").alias(c))
        elif c in _LONG:
            out.append(A.unset(v).try_cast("bigint").alias(c))
        elif c in _DOUBLE:
            out.append(A.unset(v).try_cast("double").alias(c))
        elif c in _SETS:
            out.append(A.set_field(v).alias(c))
        else:
            out.append(A.unset(v).alias(c))
    return rows.select(*out)


def parse_log_files(archive: DataFrame, log_type: str) -> DataFrame:
    """Typed rows of one log type's readable files, columns matched by header name."""
    files = (A.with_manifest(archive.select("path", "content")).filter("qualifies")
             .filter(F.col("log_type") == log_type))
    return typed(A.file_rows(A.decode_files(files), _TYPES[log_type], ["path"]), log_type, ["path"])
