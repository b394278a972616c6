"""Remove passages that repeat across documents, keeping the first document's copy.

A window is a run of words; it repeats when the same words also start in a
document with a smaller id. Three passes find the repeats without shuffling
every window:

1. Each task counts its windows in a count-min sketch; the sketches are added
   up. A count may be too high, never too low.
2. Only windows whose count is two or more are grouped exactly, by key, to find
   the first document of each.
3. Each document drops the words that its repeated windows cover.

The sketch counts a window under one of the shorter phrases it contains, that
with the least key. No window occurs more often than its phrase, so counts
stay upper bounds, and as neighbouring windows mostly share their phrase the
sketch is several times smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import Words, blocks, find_words, sequence_keys, text_bytes, windows

WINDOW_WORDS = 13
PHRASE_WORDS = 7
#: Cells of the sketch for each word of the corpus, and the most it may have (a task holds one bit for each).
CELLS_PER_WORD = 4
MOST_CELL_BITS = 30
_SLICE_BITS = 16
_TASK_CELLS = 1 << 22


def _phrases(words: Words, length: int, phrase: int) -> np.ndarray:
    """For each run of `length` words, the least key among its runs of `phrase` words."""
    least = sequence_keys(words.key, phrase)
    span, width = length - phrase + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _cells(words: Words, bits: int, length: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows, and the sketch cell of each."""
    at = windows(words, length)
    return at, (_phrases(words, length, phrase)[at] >> np.uint64(64 - bits)).astype(np.int64) if len(at) else at


def _slices(cells: list[np.ndarray]) -> pa.RecordBatch:
    """Cells as rows of one slice of the sketch each; two occurrences tell as much as more."""
    cell = np.sort(np.concatenate(cells))
    cell = cell[np.r_[True, True, cell[2:] != cell[:-2]][: len(cell)]]
    part = cell >> _SLICE_BITS
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    offsets = np.r_[first, len(cell)] * 2
    data = pa.py_buffer(cell.astype("<u2").tobytes())
    lists = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), data])
    return pa.RecordBatch.from_arrays([pa.array(part[first], pa.int32()), lists], ["slice", "cells"])


def repeated_cells(docs: DataFrame, bits: int, length: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """The merged sketch: for each slice, the bits of the cells counted twice or more, compressed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in blocks(batches):
            words = find_words(*text_bytes(batch.column("text")))
            at, cell = _cells(words, bits, length, phrase)
            if len(at):
                new = np.r_[True, (cell[1:] != cell[:-1]) | (at[1:] != at[:-1] + 1)]  # once for neighbours
                held.append(cell[new])
            if sum(map(len, held)) > _TASK_CELLS:
                yield _slices(held)
                held = []
        if held:
            yield _slices(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = None, np.zeros(1 << _SLICE_BITS, np.uint8)

        def done() -> pa.RecordBatch:
            twice = pa.compress(np.packbits(seen > 1).tobytes(), "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([twice])], ["slice", "twice"])

        for batch in batches:
            for part, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if part != now:
                    if now is not None:
                        yield done()
                    now, seen = part, np.zeros(1 << _SLICE_BITS, np.uint8)
                cell = np.frombuffer(cells.as_buffer(), "<u2")
                again = cell[1:][cell[1:] == cell[:-1]]
                seen[cell] = np.minimum(seen[cell] + 1, 2)
                seen[again] = 2
        if now is not None:
            yield done()

    counted = docs.select("text").mapInArrow(count, "slice int, cells binary")
    return counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice int, twice binary")


def _bitmap(sketch: dict) -> np.ndarray:
    """The sketch's bits, unpacked once in each Python process."""
    if "bitmap" not in sketch:
        size = 1 << _SLICE_BITS - 3
        bitmap = np.zeros(size << sketch["bits"] - _SLICE_BITS, np.uint8)
        for part, twice in sketch.pop("slices"):
            bitmap[part * size : (part + 1) * size] = np.frombuffer(pa.decompress(twice, size, "zstd"), np.uint8)
        sketch["bitmap"] = bitmap
    return sketch["bitmap"]


def repeated_windows(docs: DataFrame, length: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, most_bits: int = MOST_CELL_BITS) -> DataFrame:
    """`doc_id, at` of each window that starts in a document with a smaller id too.

    `at` is the window's first word with a hash of the text above it, which tells
    rows apart that share an id. A window that occurs in one text several times
    is listed once. `docs` has `doc_id, text`.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text", F.hash("text").alias("text_key"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(most_bits, max(_SLICE_BITS + 4, (letters * CELLS_PER_WORD // 5).bit_length()))
    merged = repeated_cells(docs, bits, length, phrase).toArrow()
    slices = list(zip(merged.column(0).to_pylist(), merged.column(1).to_pylist(), strict=True))
    sketch = spark.sparkContext.broadcast({"bits": bits, "slices": slices})

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = _bitmap(sketch.value)
        for batch in blocks(batches):
            words = find_words(*text_bytes(batch.column("text")))
            at, cell = _cells(words, bits, length, phrase)
            at = at[(bitmap[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1]
            text = np.searchsorted(words.first, at, "right") - 1
            key = sequence_keys(words.key, length)[at].view(np.int64) if len(at) else at
            order = np.lexsort([key, text])  # a window that a text repeats is sent once
            new = np.r_[True, (key[order][1:] != key[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(at)]
            at, text, key = (x[np.sort(order[new])] for x in (at, text, key))
            row = batch.column("text_key").to_numpy().astype(np.int64)[text] << 32 | at - words.first[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch.column("doc_id").take(pa.array(text)), pa.array(row)], ["key", "doc_id", "at"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(suspects, f"key long, doc_id {id_type}, at long")
    first = found.groupBy("key").agg(F.min("doc_id").alias("first_doc"))
    return found.join(first, "key").where("doc_id > first_doc").select("doc_id", "at")


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, most_bits: int = MOST_CELL_BITS) -> DataFrame:
    """`doc_id, n_words, n_removed, text`: every text less the words that repeated windows cover.

    The words left are joined by one space. Windows are judged on the given
    texts, so it doesn't matter what is removed elsewhere. Null and empty texts
    give no words, texts shorter than a window stay whole, and rows without an id stay
    whole and count for nobody. Repeats within one document stay. Only `doc_id` and `text` are read.
    """
    docs = docs.select("doc_id", "text")
    repeats = repeated_windows(docs, length, phrase, most_bits).groupBy("doc_id").agg(F.collect_list("at").alias("at"))

    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def cut(text: pa.Array, text_key: pa.Array, at: pa.Array) -> pa.Array:
        counts, removed, texts = [], [], []
        for batch in blocks(iter([pa.RecordBatch.from_arrays([text, text_key, at], ["text", "key", "at"])])):
            data, offsets = text_bytes(batch.column("text"))
            words, raw = find_words(data, offsets), data.tobytes()
            window = sequence_keys(words.key, length)
            for i, (key, rows) in enumerate(zip(batch.column("key").to_pylist(), batch.column("at"), strict=True)):
                a, b = words.first[i], words.first[i + 1]
                covered = np.zeros(b - a + 1, np.int64)
                if rows.is_valid:
                    rows = rows.values.to_numpy()
                    own = window[a : max(a, b - length + 1)]
                    starts = np.flatnonzero(np.isin(own, own[(rows & 0xFFFFFFFF)[rows >> 32 == key]]))
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + length, -1)
                keep = np.flatnonzero(np.cumsum(covered)[:-1] == 0) + a
                counts.append(b - a)
                removed.append(b - a - len(keep))
                texts.append(b" ".join([raw[x:y] for x, y in zip(words.start[keep].tolist(), words.end[keep].tolist(), strict=True)]))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "text"],
        )

    key = F.hash("text")
    return docs.join(repeats, "doc_id", "left").select("doc_id", cut("text", key, "at").alias("out")).select("doc_id", "out.*")
