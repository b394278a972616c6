"""Find passages of benchmark items in documents with a prefix-filtered join.

A document holds a passage when some run of its words equals a window of an
item. Both sides are sets of shingles, short runs of words. For a match every
shingle of the window must be present, so it is enough to look for one, its
prefix: the shingle that is rarest in the documents. Where a document has
it, its place in the window gives where the match must begin and end; matches
that leave the document are dropped, and the rest are compared word by word.

Items are taken in blocks of bounded size, one after another. Each block but the last
writes the passages it finds before the next one starts, so neither a task nor the
program that starts the job ever holds more than one block, however large the benchmark is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import ALPHANUMERIC, Words, blocks, find_words, sequence_keys, text_bytes, windows
from sensorlake.session import new_run_dir

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bytes of item texts that are looked for at once.
BLOCK_BYTES = 8 << 20


@dataclass
class Windows:
    """Distinct windows of items, of one length.

    `at` is where each begins among the words of all items; window i stands in
    the items `items[first_item[i]:first_item[i + 1]]`.
    """

    length: int
    at: np.ndarray
    items: np.ndarray
    first_item: np.ndarray


def item_windows(words: Words, length: int) -> list[Windows]:
    """Windows of `length` words; an item with fewer is one window, and one without words has none."""
    n_words = np.diff(words.first)
    found = []
    for size in np.unique(np.r_[n_words[(n_words > 0) & (n_words < length)], length]).tolist():
        at = windows(words, length) if size == length else words.first[:-1][n_words == size]
        if not len(at):
            continue
        item = np.searchsorted(words.first, at, "right") - 1
        keys = [sequence_keys(words.key, size, which)[at] for which in (0, 1)]
        order = np.lexsort([item, *keys])
        at, item, keys = at[order], item[order], [key[order] for key in keys]
        new = np.r_[True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])]
        once = new | np.r_[True, item[1:] != item[:-1]]  # an item may repeat a window
        found.append(Windows(size, at[new], item[once], np.r_[np.flatnonzero(new[once]), once.sum()]))
    return found


def _places(key: np.ndarray, wanted: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `key` has one of the sorted `wanted` keys, and which; `flags` rules most out by their low bits."""
    at = np.flatnonzero(flags[key & np.uint64(len(flags) - 1)])
    which = np.searchsorted(wanted, key[at])
    same = wanted[np.minimum(which, len(wanted) - 1)] == key[at]
    return at[same], which[same]


def _flags(wanted: np.ndarray) -> np.ndarray:
    flags = np.zeros(1 << 20, bool)
    flags[wanted & np.uint64(len(flags) - 1)] = True
    return flags


def shingle_counts(docs: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle, by length and in order, occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast({n: (keys, _flags(keys)) for n, keys in wanted.items()})

    def count(batches):
        totals = {n: np.zeros(len(keys), np.int64) for n, (keys, _) in sent.value.items()}
        for batch in blocks(batches, text):
            words = find_words(*text_bytes(batch.column(text)), ALPHANUMERIC, lower=True)
            for n, (keys, flags) in sent.value.items():
                at, which = _places(sequence_keys(words.key, n), keys, flags)
                totals[n] += np.bincount(which, minlength=len(keys))
        for n, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), n)), pa.array(at), pa.array(total[at])], ["n", "at", "total"])

    found = docs.select(text).mapInArrow(count, "n long, at long, total long").groupBy("n", "at").agg(F.sum("total").alias("total"))
    n, at, total = (column.to_numpy() for column in found.toArrow().columns)
    counts = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
    for size in counts:
        counts[size][at[n == size]] = total[n == size]
    sent.unpersist()
    return counts


@dataclass
class _Prefixes:
    """Windows of one length in the order of their rarest shingles: its key, and its place in the window."""

    windows: Windows
    key: np.ndarray
    offset: np.ndarray
    order: np.ndarray
    flags: np.ndarray


@dataclass
class _Block:
    """The words of a block of items, the items' ids, and the windows to look for."""

    words: np.ndarray
    item_ids: list[str]
    prefixes: list[_Prefixes]


def _prefixes(windows_of: Windows, shingles: np.ndarray, keys: np.ndarray, counts: np.ndarray, shingle: int) -> _Prefixes:
    """`shingles` are those of all items' words in order, `keys` the wanted ones with their `counts`."""
    offset = np.zeros(len(windows_of.at), np.int64)
    least = counts[np.searchsorted(keys, shingles[windows_of.at])]
    for i in range(1, windows_of.length - shingle + 1):
        count = counts[np.searchsorted(keys, shingles[windows_of.at + i])]
        offset[count < least] = i
        least = np.minimum(least, count)
    prefix = shingles[windows_of.at + offset]
    order = np.argsort(prefix)
    return _Prefixes(windows_of, prefix[order], offset[order], order, _flags(prefix))


def _block(docs: DataFrame, text: str, items: pa.Table, length: int, shingle: int) -> _Block:
    """Windows of the given `item_id, text` rows, with their prefixes by how often `docs` has each shingle."""
    texts = items.column("text").combine_chunks()
    words = find_words(*text_bytes(texts), ALPHANUMERIC, lower=True)
    found = item_windows(words, length)
    shingles = {n: sequence_keys(words.key, n) for n in {min(shingle, w.length) for w in found}}
    wanted: dict[int, np.ndarray] = {}
    for w in found:
        n = min(shingle, w.length)
        used = np.zeros(len(shingles[n]), bool)
        for i in range(w.length - n + 1):
            used[w.at + i] = True
        wanted[n] = np.union1d(wanted.get(n, np.empty(0, np.uint64)), shingles[n][used])
    counts = shingle_counts(docs, text, wanted) if wanted else {}
    prefixes = [_prefixes(w, shingles[n], wanted[n], counts[n], n) for w in found for n in [min(shingle, w.length)]]
    return _Block(words.key, [str(i) for i in items.column("item_id").to_pylist()], prefixes)


def _matches(words: Words, block: _Block, prefixes: _Prefixes, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all matches in a block of texts, and the windows that match there."""
    length = prefixes.windows.length
    key = sequence_keys(words.key, min(shingle, length))
    at, first = _places(key, prefixes.key, prefixes.flags)
    several = np.searchsorted(prefixes.key, key[at], "right") - first
    at = np.repeat(at, several)
    which = np.repeat(first - np.cumsum(several) + several, several) + np.arange(len(at))
    begin = at - prefixes.offset[which]
    text = np.searchsorted(words.first, at, "right") - 1
    fits = (begin >= words.first[text]) & (begin + length <= words.first[text + 1])
    begin, window = begin[fits], prefixes.order[which[fits]]
    same = np.ones(len(begin), bool)
    for i in range(length):
        same &= words.key[begin + i] == block.words[prefixes.windows.at[window] + i]
    return begin[same], window[same]


def _find(sent, shingle: int):
    """A column function: the text's words, the runs of words that matches cover, and the items matched."""

    @F.arrow_udf("struct<n_words: long, runs: array<struct<first: int, last: int>>, items: array<string>>")
    def find(text: pa.Array) -> pa.Array:
        rows = []
        for batch in blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])])):
            words = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC, lower=True)
            covered = np.zeros(len(words.key) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for prefixes in sent.value.prefixes:
                of = prefixes.windows
                begin, window = _matches(words, sent.value, prefixes, shingle)
                np.add.at(covered, begin, 1)
                np.add.at(covered, begin + of.length, -1)
                pairs = np.unique(np.stack([np.searchsorted(words.first, begin, "right") - 1, window]), axis=1)
                for i, w in pairs.T.tolist():
                    items.setdefault(i, set()).update(sent.value.item_ids[x] for x in of.items[of.first_item[w] : of.first_item[w + 1]])
            hit = np.cumsum(covered)[:-1] > 0
            for i, n in enumerate(np.diff(words.first).tolist()):
                runs = []
                if i in items:
                    edge = np.flatnonzero(np.diff(np.r_[False, hit[words.first[i] : words.first[i + 1]], False]))
                    runs = [{"first": a, "last": b - 1} for a, b in edge.reshape(-1, 2).tolist()]
                rows.append({"n_words": n, "runs": runs, "items": sorted(items.get(i, ()))})
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return find


def _found(n_words: Column, runs: Column, items: Column) -> Column:
    covered = F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["last"]))))
    return F.struct(n_words.alias("n_words"), F.size(covered).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(items)).alias("items"))


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", length: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every row of `docs` as `doc`, a struct of its columns, and `found: struct<n_words, n_hit, items>`.

    `n_hit` counts the words inside any window of an item, `items` lists the
    ids of the items with such windows, as strings. `items` has `item_id,
    text`. Words are runs of letters and digits, compared with A-Z in lower
    case. A null or empty text has no words; an item without words is found
    nowhere. Repeated rows of `docs` are all returned, repeated items count once,
    and texts of any length are searched whole. One text of an item is never cut, so a block
    can exceed `block_bytes` by its longest text.
    """
    spark = docs.sparkSession
    items = items.where("text is not null").select("item_id", "text").distinct()
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    folder = new_run_dir(spark, "benchmark-passages")

    def search(number: int) -> tuple:
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number)
        sent = spark.sparkContext.broadcast(_block(docs, text, mine.toArrow(), length, shingle))
        return _find(sent, shingle), sent

    for number in range(1, n_blocks):
        find, sent = search(number)
        hits = docs.select(F.md5(text).alias("text_md5"), find.asNondeterministic()(text).alias("found"))  # called once, not again in the filter
        hits.where(F.size("found.items") > 0).dropDuplicates(["text_md5"]).write.parquet(f"{folder}/{number}")
        sent.unpersist()

    found = search(0)[0](F.col(text))
    rows = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    if n_blocks == 1:
        return rows.select("doc", _found(F.col("found.n_words"), F.col("found.runs"), F.col("found.items")).alias("found"))
    earlier = spark.read.parquet(*[f"{folder}/{number}" for number in range(1, n_blocks)]).groupBy("text_md5").agg(
        F.flatten(F.collect_list("found.runs")).alias("runs"), F.flatten(F.collect_list("found.items")).alias("items")
    )
    also = lambda name: F.concat(F.col(f"found.{name}"), F.coalesce(F.col(name), F.array()))
    joined = rows.join(earlier, F.md5(F.col("doc")[text]) == F.col("text_md5"), "left")
    return joined.select("doc", _found(F.col("found.n_words"), also("runs"), also("items")).alias("found"))
