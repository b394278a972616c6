"""Rotated log archive: file manifest, fingerprints, decoding and line parsing.

An archive is a DataFrame shaped like Spark's ``binaryFile`` listing:
``path, modification_time, length, content``. A file qualifies for import
when its parent folder is a calendar date ``yyyy-mm-dd`` and its name ends
in ``.log`` or ``.log.gz``. Files are self-describing TSV: the first line that
starts with ``#fields`` names the tab-separated columns, later ``#`` lines
are comments, and ``-`` marks an unset value.

Only decompression and the UTF-8 check run in Python, inside ``mapInPandas`` and
a block of lines at a time; splitting lines and fields, matching columns by
header name and typing values are Spark expressions.
"""

from __future__ import annotations

import codecs
import gzip
import io
import zlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# About how much text a row of decoded lines holds.
BLOCK_CHARS = 1 << 20
_DATE_DIR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """List every file below ``root`` with its bytes, in the archive shape.

    Rotated names contain colons, which Hadoop paths reject inside globs, so
    the folder is listed recursively instead of globbed, and local files are
    read without the checksum layer, whose side files cannot carry such names.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
          .option("fs.file.impl.disable.cache", "true").load(root))
    return df.select("path", F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def archive_root(path: Column) -> Column:
    """The folder holding a file's date folder."""
    return F.regexp_extract(path, r"^(.*)/[^/]*/[^/]*$", 1)


def folder_date(path: Column) -> Column:
    """Date of the parent folder when it is a valid calendar date, else null."""
    p = parent_name(path)
    return F.when(p.rlike(_DATE_DIR), F.try_to_date(p, "yyyy-MM-dd"))


def route_log_type(name: Column) -> Column:
    """Table name: the file name up to its first '.', with '-' changed to '_'."""
    return F.translate(F.substring_index(name, ".", 1), "-", "_")


def with_manifest(archive: DataFrame) -> DataFrame:
    """Add ``log_date``, ``log_type``, ``compressed`` and ``qualifies`` to every file."""
    name = file_name(F.col("path"))
    return (archive
            .withColumn("log_date", folder_date(F.col("path")))
            .withColumn("log_type", route_log_type(name))
            .withColumn("compressed", name.endswith(".gz"))
            .withColumn("qualifies", F.col("log_date").isNotNull()
                        & (name.endswith(".log") | name.endswith(".log.gz"))))


def log_file_manifest(archive: DataFrame) -> DataFrame:
    """Files the importer would consider, with date, routed table and size."""
    m = with_manifest(archive.select("path", "length"))
    return m.filter("qualifies").select("path", "log_date", "log_type", "compressed",
                                        F.col("length").alias("size"))


def file_fingerprints(archive: DataFrame) -> DataFrame:
    """MD5 of the stored bytes of every file, qualifying or not."""
    return archive.select("path", F.md5("content").alias("file_hash"),
                          F.col("length").alias("size"))


def _is_readable(path: str, content: bytes) -> str | None:
    """Why the file can't be read: ``empty``, ``bad_gzip`` or ``bad_utf8``; None when it can."""
    if not content:
        return "empty"
    decoder, reason = codecs.getincrementaldecoder("utf-8")(), None
    try:
        with _opened(path, content) as f:
            while data := f.read(BLOCK_CHARS):
                try:
                    decoder.decode(data)
                except UnicodeDecodeError:  # a broken archive further on is the better reason
                    reason = "bad_utf8"
                    decoder.reset()
    except (OSError, EOFError, zlib.error):
        return "bad_gzip"
    try:
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        reason = "bad_utf8"
    return reason


def _opened(path: str, content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw


def _blocks(path: str, content: bytes) -> Iterator[tuple[str | None, str | None, int, str | None]]:
    """``reason, header, block, text`` for each block of lines after the file's header."""
    reason = _is_readable(path, content)
    if reason:
        yield reason, None, 0, None
        return
    header, block = None, 0
    with io.TextIOWrapper(_opened(path, content), encoding="utf-8") as f:  # all line ends become \n
        while lines := f.readlines(BLOCK_CHARS):
            if header is None:
                at = next((i for i, line in enumerate(lines) if line.startswith("#fields")), None)
                if at is None:
                    continue
                header, lines = lines[at].rstrip("\n"), lines[at + 1:]
            yield None, header, block, "".join(lines)
            block += 1
    if header is None:
        yield "no_header", None, 0, None


def _decode_batches(keep: list[str]):
    def run(batches):
        for b in batches:
            for i, (path, content) in enumerate(zip(b["path"], b["content"])):
                for reason, header, block, text in _blocks(path, bytes(content) if content is not None else b""):
                    out = b[["path", *keep]].iloc[i:i + 1].copy()
                    out["reason"], out["header"], out["block"], out["text"] = reason, header, block, text
                    yield out
    return run


def decode_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decompress (by the '.gz' suffix) and read each file's lines as UTF-8, a block at a time.

    Returns ``path, *keep, reason, header, block, text``. A file that can't be
    imported has one row with ``reason`` ``empty``, ``bad_gzip``, ``bad_utf8``
    or ``no_header``. Any other has a row for each block of whole lines after
    its first ``#fields`` line, numbered from 0, and one at least. A file is
    read through once before its first block is given out, so broken files give no lines.
    """
    schema = files.select("path", *keep).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return files.select("path", *keep, "content").mapInPandas(
        _decode_batches(list(keep)), f"{schema}, reason string, header string, block int, text string")


def header_columns(header_line: Column) -> Column:
    """Column names of a ``#fields`` line, with '.' changed to '_'."""
    parts = F.split(header_line, "\t", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda c: F.translate(c, ".", "_"))


def headers_of(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``path, *keep, header, columns`` for every readable file."""
    ok = decoded.filter(F.col("reason").isNull() & (F.col("block") == 0))
    return ok.select("path", *keep, "header", header_columns(F.col("header")).alias("columns"))


def data_lines(text: Column) -> Column:
    """Lines of a block that hold data: neither empty nor starting with '#'."""
    return F.filter(F.split(text, "\n", -1), lambda line: (line != "") & ~line.startswith("#"))


def file_rows(decoded: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """The data lines of readable files as rows of ``keep`` and ``columns``, all values text.

    Fields are matched by the names in their file's header, whose places are
    looked up once for each block of lines: '' for a short row, null when the
    header lacks the column. Fields beyond the header are dropped.
    """
    names = F.array(*[F.lit(c) for c in columns]).cast("array<string>")
    places = F.transform(names, lambda c: F.array_position(header_columns(F.col("header")), c).cast("int"))
    ok = decoded.filter(F.col("reason").isNull())
    lines = ok.select(*keep, places.alias("_places"), F.explode(data_lines(F.col("text"))).alias("_line"))
    lines = lines.withColumn("_fields", F.split("_line", "\t", -1))
    place = lambda i: F.get("_places", F.lit(i))
    return lines.select(*keep, *[F.when(place(i) > 0, F.coalesce(F.get("_fields", place(i) - 1), F.lit(""))).alias(c)
                                 for i, c in enumerate(columns)])


def columns_by_type(decoded: DataFrame) -> dict[str, list[str]]:
    """For each ``log_type`` of readable files, the columns that any of them declares, by first place, then name."""
    names = headers_of(decoded, keep=("log_type",)).select("log_type", F.posexplode("columns").alias("place", "name"))
    found: dict[str, list[str]] = {r["log_type"]: [] for r in decoded.filter("reason is null").select("log_type").distinct().collect()}
    for r in names.groupBy("log_type", "name").agg(F.min("place").alias("place")).orderBy("place", "name").collect():
        found[r["log_type"]].append(r["name"])
    return found


def unset(c: Column) -> Column:
    """'-' and empty text become null."""
    return F.when(~c.isin("-", ""), c)


def epoch_seconds_ts(c: Column) -> Column:
    """Timestamp from epoch seconds with fraction, exact to the microsecond."""
    d = unset(c).try_cast("decimal(24,6)")
    return F.timestamp_micros((d * F.lit(1_000_000)).try_cast("bigint"))


def set_field(c: Column) -> Column:
    """Set or vector field: null for '-', empty for '(empty)', else split on ','."""
    return (F.when(c == "(empty)", F.array().cast("array<string>"))
            .when(~c.isin("-", ""), F.split(c, ",", -1)))
