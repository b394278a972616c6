"""Structured Streaming versions of the notice rules, counters and the importer.

Sources are file streams over Parquet log tables (or the raw archive
folder). Every query keeps its progress and state in its own checkpoint, so
a restart neither repeats nor loses input. Two kinds of sink are used:

* append-only Parquet file sinks (exactly once through the checkpoint) for
  row-level outputs such as copies and notices;
* ``UpsertSink`` for aggregations in update mode: each micro-batch's changed
  rows are written to their own folder (rewritten if that batch is replayed
  after a failure), and readers take the newest row per key;
* ``TotalsSink`` for counts of rows that pass once: each micro-batch adds its own
  counts in the same way, and readers sum them.

Both merge their batches' folders as they grow in number.

Windowed counts are bounded by an event-time watermark, so their state holds
only windows that can still change. The bounded runs here publish them in
update mode, because a bounded run has no later event to close its last
windows; an always-on deployment can write the same DataFrames with
``outputMode("append")`` to emit each window once, after the watermark passes
its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from sensorlake.functions.names import query_key
from sensorlake.functions.timefn import tumbling_start
from sensorlake.operators import detections
from sensorlake.operators.detections import new_device_message, plaintext_http_message

# Rotated names contain colons; local-disk checksum files cannot be named
# after them, so local paths are read without the checksum layer.
LOCAL_FS_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                    "fs.file.impl.disable.cache": "true"}
# Back-filled rotated files can be much older than the newest one seen; the
# file source ignores files older than this relative to the newest.
ARCHIVE_MAX_AGE_DAYS = 36500
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state in RocksDB instead of executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or one ``.parquet`` file) as a file stream."""
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema).option("maxFileAge", f"{ARCHIVE_MAX_AGE_DAYS}d")
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def read_archive_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Raw archive files below ``root`` as a stream in the archive shape."""
    r = (spark.readStream.format("binaryFile")
         .schema("path string, modificationTime timestamp, length long, content binary")
         .option("recursiveFileLookup", "true")
         .option("maxFileAge", f"{ARCHIVE_MAX_AGE_DAYS}d"))
    for k, v in LOCAL_FS_OPTIONS.items():
        r = r.option(k, v)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.load(root).select("path", F.col("modificationTime").alias("modification_time"),
                               "length", "content")


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop (one bounded run)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


#: So many batches, and so many merged ones, are merged into one.
MERGED_BATCHES = 16


class _BatchFolders:
    """One table folder per micro-batch, merged step by step.

    After every ``MERGED_BATCHES`` batches these are merged into one more folder, after
    as many of those again, and so on. Readers take the merged folders, so their number
    grows only with the logarithm of the batches. A replayed batch writes the
    same folders again; a folder counts once it is complete.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _merge(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _folder(self, level: int, number: int) -> str:
        return f"{self.path}/{level}-{number}"

    def _save(self, rows: DataFrame, batch_id: int) -> None:
        level, number = 0, int(batch_id)
        rows.write.mode("overwrite").parquet(self._folder(level, number))
        while (number + 1) % MERGED_BATCHES == 0:
            parts = [self._folder(level, i) for i in range(number + 1 - MERGED_BATCHES, number + 1)]
            level, number = level + 1, number // MERGED_BATCHES
            merged = self._merge(rows.sparkSession.read.schema(rows.schema).parquet(*parts))
            merged.write.mode("overwrite").parquet(self._folder(level, number))

    def folders(self, spark: SparkSession) -> list[str]:
        """The fewest complete folders that hold all batches up to the last one."""
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

        def complete(level: int, number: int) -> bool:
            mark = jvm.org.apache.hadoop.fs.Path(self._folder(level, number) + "/_SUCCESS")
            return mark.getFileSystem(conf).exists(mark)

        level, number, found = 0, 0, []
        while complete(level + 1, 0):
            level += 1
        while level >= 0:
            if complete(level, number):
                found.append(self._folder(level, number))
                number += 1
            else:
                level, number = level - 1, number * MERGED_BATCHES
        return found


class UpsertSink(_BatchFolders):
    """Keyed results of an update-mode query, newest row per key wins."""

    def __init__(self, path: str, keys: list[str]):
        super().__init__(path)
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._save(batch.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")), batch_id)

    def _merge(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "_batch"]
        newest = F.max(F.struct("_batch", *values)).alias("_m")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_m.*").select(*rows.columns)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Current table: one row per key from the newest batch holding it."""
        folders = self.folders(spark)
        if not folders:
            return spark.createDataFrame([], schema)
        return self._merge(spark.read.schema(f"{schema}, _batch bigint").parquet(*folders)).drop("_batch")


class TotalsSink(_BatchFolders):
    """Rows of an append-mode query counted by all their columns, over all batches."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._save(batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("n")), batch_id)

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n"))

    def read(self, spark: SparkSession, counted: StructType) -> DataFrame:
        """``n``, the rows so far, for each combination of the columns ``counted``."""
        schema = StructType([*counted.fields, StructField("n", LongType())])
        folders = self.folders(spark)
        return self._merge(spark.read.schema(schema).parquet(*folders)) if folders else spark.createDataFrame([], schema)


def live_conn_copy(conn: DataFrame) -> DataFrame:
    """Connection rows as they arrive, unchanged."""
    return conn


def stream_plaintext_http(http: DataFrame) -> DataFrame:
    """Plaintext HTTP notices, one per request to port 80."""
    return http.filter(F.col("id_resp_p") == 80).select(
        "ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p",
        plaintext_http_message().alias("msg"))


def stream_new_devices(conn: DataFrame) -> DataFrame:
    """One notice per (address, source port, protocol) ever seen.

    Seen keys live in the checkpointed state of ``dropDuplicates``; the first
    row of a key to arrive supplies its time and uid.
    """
    return (conn.dropDuplicates(["id_orig_h", "id_orig_p", "proto"])
            .select("ts", "uid", "id_orig_h", "id_orig_p", "proto", new_device_message().alias("msg")))


def centred_window_counts(df: DataFrame, w: int, delay_s: int) -> DataFrame:
    """Rows per nearest-multiple bucket: ``time, value``, state bounded by the watermark.

    The tumbling window starting at ``w/2`` past each multiple covers
    ``[T - w/2, T + w/2)`` for bucket ``T = start + w/2``.
    """
    half_ms = int(w) * 500
    g = (df.withWatermark("ts", f"{int(delay_s)} seconds")
         .groupBy(F.window("ts", f"{int(w)} seconds", f"{int(w)} seconds", f"{half_ms} milliseconds"))
         .agg(F.count(F.lit(1)).alias("value")))
    time = ((F.unix_micros(F.col("window.start")) + F.lit(half_ms * 1000)) / F.lit(1_000_000)).cast("bigint")
    return g.select(time.alias("time"), "value")


def stream_dns_query_counts(dns: DataFrame) -> DataFrame:
    """Running request count and first time per DNS name."""
    return (dns.groupBy(query_key().alias("query"))
            .agg(F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen")))


def failed_logins_once(ssh: DataFrame, window_s: int = 3600, delay_s: int = 3600) -> DataFrame:
    """Window, source and target of each failed SSH login; repeated rows pass once.

    State is one small row per login, spread by uid, so a source that tries
    very often loads no single task. The watermark removes it.
    """
    return (ssh.filter(F.col("auth_success") == F.lit(False)).withWatermark("ts", f"{int(delay_s)} seconds")
            .dropDuplicates(["uid", "ts"])
            .select(tumbling_start(window_s).alias("window_start"), "id_orig_h", "id_resp_h"))


def injections_once(http: DataFrame, window_s: int = 3600, delay_s: int = 3600) -> DataFrame:
    """Window, role and host of both ends of each injection-like request; repeated rows pass once."""
    flagged = (http.withColumn("decoded_uri", detections.decode_uri(F.col("uri")))
               .filter(F.col("decoded_uri").rlike("(?i)" + detections.SQL_INJECTION))
               .withWatermark("ts", f"{int(delay_s)} seconds").dropDuplicates(["uid", "trans_depth", "ts"]))
    return detections.injection_roles(flagged, window_s)


STREAM_RUN_BASE = 1 << 40


def _import_stream(spark: SparkSession, files: DataFrame, ledger: DataFrame | None, warehouse: str, checkpoint: str) -> None:
    """One bounded run over a stream of files in the archive shape; each micro-batch is an import run.

    Its run id is ``STREAM_RUN_BASE + batch id``; a replayed batch ignores its own
    earlier ledger rows and rewrites its own report, so replays change nothing.
    """
    from sensorlake.plans import ingest

    def batch(df: DataFrame, batch_id: int) -> None:
        run_id = STREAM_RUN_BASE + int(batch_id)
        known = ingest.stored_ledger(spark, warehouse).filter(F.col("run_id") != F.lit(run_id))
        ingest.import_archive(spark, df, known if ledger is None else ledger.unionByName(known), warehouse, run_id=run_id)

    run_available(files.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint))


def stream_import(spark: SparkSession, root: str, ledger: DataFrame, warehouse: str,
                  checkpoint: str, strip_prefix: str | None = None,
                  max_files: int | None = None) -> None:
    """Import newly rotated files below ``root`` in one bounded stream run.

    The file source's checkpoint remembers which files were taken, so each
    file enters exactly one micro-batch across restarts. ``strip_prefix`` removes
    a mount prefix from listed paths so they match the ledger's spelling. Use one
    stream per warehouse.
    """
    src = read_archive_stream(spark, root, max_files)
    if strip_prefix:
        src = src.withColumn("path", F.when(F.col("path").startswith(strip_prefix),
                                            F.col("path").substr(len(strip_prefix) + 1, 1 << 30))
                             .otherwise(F.col("path")))
    _import_stream(spark, src, ledger, warehouse, checkpoint)


def stream_import_listings(spark: SparkSession, listings: str, warehouse: str, checkpoint: str,
                           ledger: DataFrame | None = None) -> None:
    """Import from a table of archive listings in one bounded stream run, trying failed files again.

    Each scheduled run first appends the archive's files (``sources.archive.read_archive``)
    to ``listings``; the stream takes each listing once. Files listed
    before are compared with the ledger by content, so unchanged imported files
    are left alone, changed ones replace their earlier rows, and failed ones,
    which have no ledger row, are tried in every run until they succeed.
    ``ledger`` holds imports from before the warehouse's own ledger.
    """
    _import_stream(spark, read_table_stream(spark, listings), ledger, warehouse, checkpoint)


def _stream_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The reports of all stream runs recorded in ``warehouse``, with their ``run_id``."""
    from sensorlake.plans import ingest

    schema = ("path string, log_type string, log_date date, file_hash string, "
              "status string, rows_imported bigint, run_id bigint")
    if not ingest.table_exists(spark, warehouse, "_runs"):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).parquet(f"{warehouse.rstrip('/')}/_runs")
            .filter(F.col("run_id") >= F.lit(STREAM_RUN_BASE)))


def stream_import_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each path's row in the report of the first stream run that saw it."""
    from sensorlake.plans import ingest

    first = F.min(F.struct("run_id", *ingest.REPORT_COLUMNS[1:])).alias("m")
    return _stream_runs(spark, warehouse).groupBy("path").agg(first).select(
        "path", *[f"m.{c}" for c in ingest.REPORT_COLUMNS[1:]])


def import_attempts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each path's status and rows from the last run that tried it, and in how many runs it failed."""
    tried = _stream_runs(spark, warehouse).filter(F.col("status") != "unchanged")
    last = F.max(F.struct("run_id", "log_type", "log_date", "status", "rows_imported")).alias("m")
    failed = F.count_if(F.col("status") == "failed").cast("int").alias("failed_runs")
    return tried.groupBy("path").agg(last, failed).select(
        "path", "m.log_type", "m.log_date", "m.status", "m.rows_imported", "failed_runs")
