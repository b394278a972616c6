"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Each slot's number, with its bits reversed, is a
van der Corput point; the source in whose share of the cumulative slots the
point falls fills the slot. So every stretch of the mix, not just the whole,
holds the sources in their proportions. A source's documents are shuffled and
laid end to end, again and again up to the source's target. That line is cut
into equal blocks, one for each of the source's slots, so every source meets its
target to the word, however small its share is. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a slot, at most: a mix of any size changes its source this often.
SLOT_WORDS = 4096
#: Slots that are numbered in one task are two to this power, at most.
STRETCH_BITS = 16
#: Rows of a source that are laid end to end in one task.
ROWS_PER_STRETCH = 20_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Words that the mix should take of each source: `sizes` (`source, source_size, weight`) with `target`.

    The targets add up to all sources' size and follow the weights, but stop at
    `most_repeats` times the source's size; what is left goes to the others by
    weight. The sources that stop are those with the least size for their
    weight: in that order, the first that keeps within its bound ends the list.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    bound = most_repeats * F.col("source_size")
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total - F.coalesce(F.sum(bound).over(before), F.lit(0))) / weight_left
    ranked = sizes.withColumn("level", level).withColumn("over", bound < F.col("level") * F.col("weight"))
    ranked = ranked.withColumn("stops", F.bool_and("over").over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    free_level = F.first(F.when(~F.col("stops"), F.col("level")), ignorenulls=True).over(everything)
    target = F.when(F.col("stops"), bound).otherwise(free_level * F.col("weight")).cast("double")
    return ranked.withColumn("target", target).drop("level", "over", "stops")


def _slots(lines: DataFrame, point_bits: int) -> DataFrame:
    """`slot, slot_source, slot_block`: the source and block that each slot takes.

    `lines` holds `source` and the number of its `blocks`; all of them together fit into `point_bits` bits.
    Slots are made and ranked in stretches, so a source with most of the mix is many tasks' work.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    step = 1 << STRETCH_BITS
    ends = lines.select("source", "blocks", F.sum("blocks").over(order).alias("end"))
    runs = ends.select("source", "end", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1, F.lit(step))).alias("from"))
    runs = runs.repartition((1 << point_bits) // (step << 4) + 1, "from")
    points = runs.select("source", F.explode(F.sequence("from", F.least(F.col("from") + step, "end") - 1)).alias("point"))
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), point_bits, "0")), 2, 10).cast("long")
    slots = points.select("source", slot.alias("slot")).withColumn("stretch", F.shiftright("slot", STRETCH_BITS))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.groupBy("source", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("source").alias("slot_source"), F.col("stretch").alias("in_stretch"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot")) - 1
    same = F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("stretch") == F.col("in_stretch"))
    return slots.withColumn("rank", rank).join(before, same).select("slot", "slot_source", (F.col("before") + F.col("rank")).alias("slot_block"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """`row, doc_id, source, size, text_key` of every row of `docs`, kept in the checkpoint folder.

    `row` tells repeated rows apart; nothing in the mix depends on its value.
    """
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key"),
    ).checkpoint()


def _laid_out(sized: DataFrame, lines: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source's documents, lay them end to end and add where each begins, and its source's columns of `lines`.

    A source is dealt by hash to stretches of a bounded number of rows, so a
    large source is many tasks' work; only the stretches' sums are ordered as one.
    """
    stretches = sized.count() // ROWS_PER_STRETCH + 1
    docs = sized.where("size > 0").withColumn("order", F.xxhash64("doc_id", "size", "text_key", F.lit(seed)))
    docs = docs.withColumn("stretch", F.pmod("order", F.lit(stretches)))
    sums = docs.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("source").alias("in_source"), F.col("stretch").alias("in_stretch"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("stretch_begin"),
    )
    sums = sums.join(lines, sums.in_source.eqNullSafe(lines.source)).drop("source")
    within = Window.partitionBy("source", "stretch").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = docs.source.eqNullSafe(sums.in_source) & (docs.stretch == sums.in_stretch)
    return docs.join(sums, same).withColumn("begin", F.col("stretch_begin") + F.col("before")).drop(
        "order", "stretch", "in_source", "in_stretch", "stretch_begin", "before"
    )


def mix_sources(
    sized: DataFrame, weight: Column, most_repeats: int = 3, slot_words: int = SLOT_WORDS, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the sources' targets.

    `sized` comes from `sized_documents`; `weight` is a column over
    `source_number`, which numbers the sources from 0 in code point order, null
    last. Returns the columns of `sized` with `slot, place, pass, first_word,
    words` for each piece, to be read in the order of slot and place, and
    `source, source_size, weight, target` for each source. The words taken of a
    source are its target, rounded. No document is taken more than `most_repeats`
    times. Documents without words take no part; an empty table gives an empty mix.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    targets = source_targets(sizes.withColumn("source_number", number).withColumn("weight", weight), most_repeats)
    targets = targets.drop("source_number").checkpoint()
    total, sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count(F.lit(1))).first()
    lines = targets.select("source", "source_size", F.round("target").cast("long").alias("line")).where("line > 0")
    lines = lines.withColumn("blocks", F.ceil(F.col("line") / slot_words))
    slots = _slots(lines, (total // slot_words + 2 * sources + 1).bit_length())

    passes = F.explode(F.sequence(F.lit(0), F.expr("(line - 1 - begin) div source_size"))).alias("pass")
    laid = _laid_out(sized, lines, seed).where("begin < line")
    laid = laid.select("*", passes).withColumn("place", F.col("begin") + F.col("pass") * F.col("source_size"))
    end = F.least(F.col("place") + F.col("size"), "line")
    # block k begins at word k * line div blocks
    block_of = lambda word: F.call_function("div", (word + 1) * F.col("blocks") - 1, F.col("line"))
    begin_of = lambda block: F.call_function("div", block * F.col("line"), F.col("blocks"))
    parts = laid.withColumn("block", F.explode(F.sequence(block_of(F.col("place")), block_of(end - 1))))
    first_word = F.greatest(begin_of(F.col("block")) - F.col("place"), F.lit(0))
    end_word = F.least(begin_of(F.col("block") + 1), end) - F.col("place")
    parts = parts.withColumn("first_word", first_word).withColumn("words", end_word - first_word)
    same = parts.source.eqNullSafe(slots.slot_source) & (parts.block == slots.slot_block)
    pieces = parts.join(slots, same).drop("slot_source", "slot_block", "block", "begin", "source_size", "line", "blocks")
    return pieces, targets


def mixed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix itself: `slot, place, pass, doc_id, source, text`, each piece with the white space after its words."""
    texts = docs.groupBy("doc_id", F.xxhash64("text").alias("text_key")).agg(F.first("text").alias("text"))
    piece = F.struct("slot", "place", "pass", "source", F.col("first_word").cast("int").alias("first"), F.col("words").cast("int").alias("n"))
    of_text = pieces.groupBy("doc_id", "text_key").agg(F.collect_list(piece).alias("pieces"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def cut(split: Column) -> Column:
        text = lambda p: F.array_join(F.slice(split, p["first"] + 1, p["n"]), "")
        return F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in ("slot", "place", "pass", "source")], text(p).alias("text")))

    # As an array's only element, a text is split once for all its pieces.
    cuts = F.flatten(F.transform(F.array(words), cut))
    same = of_text.doc_id.eqNullSafe(texts.doc_id) & (of_text.text_key == texts.text_key)
    out = of_text.join(texts, same).select(of_text.doc_id, F.explode(cuts).alias("cut"))
    return out.select("cut.slot", "cut.place", "cut.pass", "doc_id", "cut.source", "cut.text")
