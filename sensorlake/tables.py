"""Loading the log tables of a data folder.

A data folder holds one Parquet dataset per log type (``conn_log``,
``dns_log``, ...) plus the archive, ledger and site lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_TABLES = (
    "conn_log", "dns_log", "http_log", "ssh_log", "ssl_log", "x509_log",
    "ftp_log", "files_log", "payloads", "log_archive", "import_ledger", "site_lists",
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
