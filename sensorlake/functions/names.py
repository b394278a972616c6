"""DNS name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII upper-case letters and their lower-case forms; other characters
# (including non-ASCII letters) are left unchanged.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def query_key(col: str = "query") -> Column:
    """Dashboard name key: the name exactly as stored, an unset name as ``-``."""
    return F.coalesce(F.col(col), F.lit("-"))


def normalize_name(c: Column | str, ascii_only: bool = True) -> Column:
    """Lower-case the name and drop one trailing dot. Null stays null.

    ``ascii_only`` lower-cases only ASCII letters; otherwise every letter is
    lower-cased.
    """
    c = F.col(c) if isinstance(c, str) else c
    low = F.translate(c, _UPPER, _LOWER) if ascii_only else F.lower(c)
    return F.when(low.endswith("."), low.substr(F.lit(1), F.length(low) - 1)).otherwise(low)


def parent_domain(c: Column) -> Column:
    """Last two dot-separated labels of a name (the name itself if it has fewer)."""
    labels = F.split(c, r"\.", -1)
    return F.when(F.size(labels) <= 2, c).otherwise(F.array_join(F.slice(labels, -2, 2), "."))
