"""Time helpers: dashboard ranges, centred buckets and UTC days.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation and a range on the bare ``ts`` column reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UTC = _dt.timezone.utc


def range_bounds(from_ms: int, to_ms: int) -> tuple[_dt.datetime, _dt.datetime]:
    """Whole-second bounds of a dashboard range given in epoch milliseconds.

    The millisecond bounds are truncated to seconds (integer division), and the
    range is half-open: ``S <= ts < E``.
    """
    s = int(from_ms) // 1000
    e = int(to_ms) // 1000
    return (_dt.datetime.fromtimestamp(s, _UTC), _dt.datetime.fromtimestamp(e, _UTC))


def in_range(df: DataFrame, from_ms: int, to_ms: int, col: str = "ts") -> DataFrame:
    """Keep rows with ``S <= ts < E``; the literals let Parquet skip row groups."""
    lo, hi = range_bounds(from_ms, to_ms)
    return df.filter((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def nearest_bucket(w: int, col: str = "ts") -> Column:
    """Epoch seconds of the multiple of ``w`` nearest to ``ts``, halves rounding up.

    Computed exactly on microseconds: ``floor((us + w/2 s) / w s) * w``.
    """
    wu = int(w) * 1_000_000
    us = F.unix_micros(F.col(col))
    return F.floor((us + F.lit(wu // 2)) / F.lit(wu)).cast("bigint") * F.lit(int(w))


def tumbling_start(w: int, col: str = "ts") -> Column:
    """Start of the tumbling window ``[k*w, (k+1)*w)`` holding ``ts``."""
    wu = int(w) * 1_000_000
    us = F.unix_micros(F.col(col))
    return F.timestamp_micros(F.floor(us / F.lit(wu)).cast("bigint") * F.lit(wu))


def utc_day(col: str = "ts") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def adaptive_width(from_ms: int, to_ms: int) -> int:
    """Bucket width for a range: 5 s under an hour, 60 s up to a day, else 300 s."""
    length = int(to_ms) // 1000 - int(from_ms) // 1000
    if length < 3600:
        return 5
    if length <= 86400:
        return 60
    return 300
