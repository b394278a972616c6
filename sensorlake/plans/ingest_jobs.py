"""Archive and import jobs over a data folder holding ``log_archive`` and ``import_ledger``.

Jobs that import write into a fresh warehouse folder below the session's
shared folder and return the run report read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans import ingest
from sensorlake.plans.archive_dashboards import refresh_dashboards
from sensorlake.session import new_run_dir
from sensorlake.sources import archive as A
from sensorlake.tables import load


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "log_archive")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "import_ledger")


def log_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.log_file_manifest(_archive(spark, data_dir))


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.file_fingerprints(_archive(spark, data_dir))


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.current_ledger(_ledger(spark, data_dir))


def pending_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.pending_log_files(_archive(spark, data_dir), _ledger(spark, data_dir))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_bad_files(_archive(spark, data_dir))


def log_header_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.log_header_schemas(_archive(spark, data_dir))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.log_schema_drift(_archive(spark, data_dir))


def parse_conn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_log_files(_archive(spark, data_dir), "conn")


def parse_dns_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_log_files(_archive(spark, data_dir), "dns")


def parse_http_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parse_log_files(_archive(spark, data_dir), "http")


def incremental_log_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archive against the recorded ledger into a fresh warehouse."""
    return ingest.import_archive(spark, _archive(spark, data_dir), _ledger(spark, data_dir),
                                 new_run_dir(spark, "warehouse"))


def import_recent_days(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Import only the two newest date folders of each archive root."""
    return ingest.import_archive(spark, _archive(spark, data_dir), _ledger(spark, data_dir),
                                 new_run_dir(spark, "warehouse"), days=days)


def newest_date_folder(archive: DataFrame) -> str | None:
    """The newest valid date folder that directly holds an archive file."""
    m = A.with_manifest(archive.select("path"))
    row = (m.filter(F.col("log_date").isNotNull())
           .select(F.max(F.struct("log_date", A.parent_folder(F.col("path")).alias("folder")))
                   .alias("m")).first())
    return row["m"]["folder"] if row and row["m"] else None


def single_day_import(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Import one date folder (by default the newest one holding files)."""
    archive = _archive(spark, data_dir)
    folder = folder or newest_date_folder(archive)
    if folder is None:
        raise FileNotFoundError("the archive has no date folder")
    return ingest.import_archive(spark, archive, _ledger(spark, data_dir),
                                 new_run_dir(spark, "warehouse"), folder=folder)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_summary(incremental_log_import(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First import into an empty warehouse, then rows and files per log type."""
    empty = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    report = ingest.import_archive(spark, _archive(spark, data_dir), empty,
                                   new_run_dir(spark, "warehouse"))
    return ingest.table_row_counts(report)


def archive_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the whole archive into an empty warehouse and return the panels over time."""
    return refresh_dashboards(spark, _archive(spark, data_dir), new_run_dir(spark, "warehouse"))[0]
