"""Exact copies of texts, found with a Bloom filter of repeated hashes.

The first pass counts short text hashes and keeps those seen more than once;
they set the bits of a Bloom filter. In the second pass a row whose bit isn't
set has no copy and passes straight through. Only the others are grouped by
their SHA-256, which decides. A hash shared by chance costs a needless
comparison and never changes the result. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bits of the filter for each repeated hash, and the size at which it stops growing (128 MB).
BITS_PER_HASH = 16
MOST_FILTER_BITS = 1 << 30
_BLOCK_BITS = 32768  # of Spark's bitmap functions


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is; null gives an empty text."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _text_hash(text: Column) -> Column:
    # Lower-casing all letters joins more texts than ascii_lower does, so no copy is missed.
    return F.xxhash64(F.lower(F.coalesce(text, F.lit(""))))


def repeated_hash_filter(docs: DataFrame, text: str = "text", most_bits: int = MOST_FILTER_BITS) -> tuple[DataFrame, int]:
    """Bloom filter of the text hashes that occur more than once, as blocks of bits, and its size in bits."""
    repeated = (
        docs.groupBy(_text_hash(F.col(text)).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("hash").checkpoint()
    )
    wanted = max(_BLOCK_BITS, BITS_PER_HASH * repeated.count())
    bits = min(most_bits, 1 << (wanted - 1).bit_length())
    at = F.pmod("hash", F.lit(bits)) + 1
    blocks = (
        repeated.select(F.bitmap_bucket_number(at).alias("block"), F.bitmap_bit_position(at).alias("bit"))
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    return blocks, bits


def _may_repeat(rows: DataFrame, text: str, blocks: DataFrame, bits: int) -> DataFrame:
    """Add `may_repeat`: whether the filter has the text's hash."""
    at = F.pmod(_text_hash(F.col(text)), F.lit(bits)) + 1
    rows = rows.withColumn("block", F.bitmap_bucket_number(at)).withColumn("bit", F.bitmap_bit_position(at))
    byte = F.conv(F.hex(F.expr("substring(bitmap, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, int(bit % 8)) & 1") == 1
    return (
        rows.join(F.broadcast(blocks), "block", "left").withColumn("byte", byte)
        .withColumn("may_repeat", F.coalesce(is_set, F.lit(False))).drop("block", "bit", "bitmap", "byte")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The copies of every text: `id, keep_id, group_size, kept, text_sha256`, a row for each row of `docs`.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty. The row with the largest id stays. Rows without an id go when
    another copy has one, else all of them stay, as do repeated rows of the id
    that stays; `without_copies` leaves one. Other columns are not read. An
    empty table gives an empty result.
    """
    blocks, bits = repeated_hash_filter(docs, text)
    rows = _may_repeat(docs.select(F.col(id_col).alias("id"), F.col(text).alias("body")), "body", blocks, bits)
    rows = rows.select("id", "may_repeat", F.sha2(ascii_lower(F.col("body")), 256).alias("text_sha256"))
    suspects = rows.where("may_repeat")
    groups = suspects.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    compared = suspects.join(groups, "text_sha256")
    alone = rows.where(~F.col("may_repeat")).withColumn("keep_id", F.col("id")).withColumn("group_size", F.lit(1).cast("long"))
    return compared.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, less copies: one row of each text stays, that with the largest id."""
    blocks, bits = repeated_hash_filter(docs, text)
    rows = _may_repeat(docs.select(F.struct("*").alias("row"), F.col(text).alias("body")), "body", blocks, bits)
    suspects = rows.where("may_repeat").select("row", F.sha2(ascii_lower(F.col("body")), 256).alias("sha"))
    order = F.struct(F.col(f"row.`{id_col}`").isNotNull(), F.col(f"row.`{id_col}`"))
    one_each = suspects.groupBy("sha").agg(F.max_by("row", order).alias("row"))
    return rows.where(~F.col("may_repeat")).select("row.*").unionByName(one_each.select("row.*"))
