"""DNS names that differ by one typing slip from a more widely used name.

Two names are a single edit apart when one becomes the other by inserting,
deleting or replacing a character or by swapping two neighbours. All such pairs
agree in a form: the name itself, or the name without one of its characters. So
each name is listed under its forms and only names that share one are compared;
no name meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import normalize_name
from sensorlake.operators.dns import in_zones


def name_clients(dns: DataFrame, zones: list[str]) -> DataFrame:
    """Each outside name with its distinct clients and first time: ``name, clients, first_seen``."""
    d = dns.select("ts", "id_orig_h", normalize_name("query").alias("name"))
    d = d.filter(F.col("name").isNotNull() & ~in_zones(F.col("name"), zones) & ~F.col("name").endswith(".arpa"))
    return d.groupBy("name").agg(F.countDistinct("id_orig_h").alias("clients"), F.min("ts").alias("first_seen"))


def name_forms(name: Column) -> Column:
    """Hashes of a name's forms: the whole name, then the name without its first, second, ... character."""
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.transform(F.sequence(F.lit(0), F.length(name)),
                       lambda i: F.xxhash64(F.when(i == 0, name).otherwise(without(i))))


def one_edit_apart(a: Column, b: Column, at: Column) -> Column:
    """Whether one edit turns ``a`` into ``b``; ``at`` is where two characters may have been swapped."""
    swapped = F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)),
                       F.substring(a, at, F.lit(1)), F.substring(a, at + 2, F.length(a)))
    return (a != b) & ((F.levenshtein(a, b, 1) >= 0) | ((at > 0) & (swapped == b)))


def lookalike_domains(dns: DataFrame, zones: list[str], ratio: float = 2) -> DataFrame:
    """Names one edit away from a name with at least ``ratio`` times as many clients.

    Forms travel as hashes with the name's own hash, so a long name costs a few
    bytes for each of its characters; the names come back for the pairs that
    share a form, and the edit is checked on them. Names that too few clients
    use to be worth imitating are listed only as possible imitations, which
    keeps random one-off names out of one side of the join.
    """
    names = name_clients(dns, zones).withColumn("key", F.xxhash64("name")).checkpoint()
    least = names.agg(F.min("clients")).first()[0] or 0
    forms = names.select("key", "clients", F.posexplode(name_forms(F.col("name"))).alias("at", "form"))
    known = forms.filter(F.col("clients") >= ratio * least).select(
        "form", F.col("key").alias("imitated_key"), F.col("clients").alias("imitated_clients"), F.col("at").alias("imitated_at"))
    pairs = (forms.join(known, "form")
             .filter((F.col("key") != F.col("imitated_key")) & (F.col("imitated_clients") >= ratio * F.col("clients")))
             # a replaced character is missing at one place in both forms, swapped ones at neighbouring places
             .filter((F.least("at", "imitated_at") == 0) | (F.abs(F.col("at") - F.col("imitated_at")) <= 1))
             .select("key", "imitated_key", F.least("at", "imitated_at").alias("at")).distinct())
    imitated = names.select(F.col("key").alias("imitated_key"), F.col("name").alias("imitated"),
                            F.col("clients").alias("imitated_clients"))
    found = pairs.join(names, "key").join(imitated, "imitated_key")
    return (found.filter(one_edit_apart(F.col("name"), F.col("imitated"), F.col("at")))
            .select("name", "imitated", "clients", "imitated_clients", "first_seen").distinct())
