"""Find stretches of a text in which the same words come again and again.

A run is a stretch of words that repeat after `period` words, at least
`REPEATS` periods long, which no neighbouring word prolongs. Two steps find all
runs of a text, however long it is:

1. Splitting. Each word of a run occurs in it at least `REPEATS` times. So words
   that are rarer than that within a segment belong to no run there and split it,
   which makes other words rarer within the parts. This goes on until no segment
   changes; most texts are gone by then.
2. Lag scan. For word sequences of one, two, four and more words, each place's
   lag is the distance from the last place with the same sequence. Within a run
   whose period is at most the sequence's length and more than half of it, this
   lag is the period at every place after the first period, and nowhere beside it. So stretches
   of equal lags are the runs. Sequences that occur once are left out of longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import blocks, find_words, text_bytes

REPEATS = 4
LEAST_WORDS = 6


def frequent_segments(word: np.ndarray, first: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to runs, and the number of each one's segment.

    `word` numbers the words of several texts; text i has those from `first[i]` to `first[i + 1]`.
    """
    start, end = first[:-1], first[1:]
    places, segments, count = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    kinds = int(word.max(initial=0)) + 1
    while True:
        long = end - start >= least
        start, size = start[long], (end - start)[long]
        if not len(start):
            return np.concatenate(places), np.concatenate(segments)
        segment = np.repeat(np.arange(len(start)), size)
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        _, which, copies = np.unique(segment * kinds + word[at], return_inverse=True, return_counts=True)
        often = copies[which] >= repeats
        stable = np.bincount(segment, ~often, len(start)) == 0
        places.append(at[stable[segment]])
        segments.append(segment[stable[segment]] + count)
        count += len(start)
        rest = often & ~stable[segment]
        at, segment = at[rest], segment[rest]
        new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1])][: len(at)])
        start, end = at[new], at[np.r_[new[1:], len(at)] - 1] + 1 if len(at) else at


def find_runs(word: np.ndarray, first: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of start, length and period of all runs within the texts, by start, then period."""
    at, segment = frequent_segments(word, first, repeats, least)
    order = np.argsort(at)
    at, segment = at[order], segment[order]
    sequence = np.full(len(word), -1, np.int64)  # numbers equal sequences of a segment alike; -1 where none is left
    sequence[at] = np.unique(segment * (int(word.max(initial=0)) + 1) + word[at], return_inverse=True)[1]
    found, length = [np.empty((0, 3), np.int64)], 1
    while len(at):
        key = sequence[at]
        order = np.argsort(key, kind="stable")
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        later, earlier = order[1:][same], order[:-1][same]
        lag = np.zeros(len(at), np.int64)
        lag[later] = at[later] - at[earlier]
        begins = np.flatnonzero(np.r_[True, (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + 1)])
        ends = np.r_[begins[1:], len(at)] - 1
        period = lag[begins]
        words = at[ends] - at[begins] + length + period
        runs = (period > length // 2) & (period <= length) & (words >= np.maximum(least, repeats * period))
        found.append(np.stack([at[begins] - period, words, period], 1)[runs])

        repeated = np.zeros(len(at), bool)
        repeated[later] = repeated[earlier] = True
        sequence[at[~repeated]] = -1
        at = at[repeated]
        both = at[at + length < len(word)]
        both = both[sequence[both + length] >= 0]
        longer = np.unique(sequence[both] * len(word) + sequence[both + length], return_inverse=True)[1]
        sequence[at] = -1
        sequence[both] = longer
        at, length = both, 2 * length
    runs = np.concatenate(found)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _collapsed(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that runs repeat."""
    data, offsets = text_bytes(batch.column("text"))
    words, raw = find_words(data, offsets), data.tobytes()
    runs = find_runs(np.unique(words.key, return_inverse=True)[1], words.first)
    again = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(again) == 0
    texts = []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        own = raw[offsets[i] : offsets[i + 1]].split()
        texts.append(b" ".join(own if keep[a:b].all() else compress(own, keep[a:b].tolist())))
    of = np.searchsorted(words.first, runs[:, 0], "right") - 1
    runs[:, 0] -= words.first[of]
    each = pa.StructArray.from_arrays([pa.array(column.copy()) for column in runs.T], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)), pa.int32()), each)
    return lists, pa.array(texts, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`doc_id, runs, text` for every row of `docs` (`doc_id, text`): its runs, and the text in which each run is left once.

    Words are what stands between ASCII white space and must be equal in every
    byte; the words left are joined by one space. A run has `start`, `length` and
    `period` in words. Runs are ordered by start, then period; they may overlap. A
    word goes if any run holds it after its first period. Null, empty and short
    texts have no runs. Texts of any length are searched whole, for periods of any
    length. Repeated rows stay, and other columns aren't read.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_collapsed(batch)], ["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {id_type}, runs {kind}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (`doc_id, text`): the number of runs, the one that repeats most, and digests of all runs and of the text left."""
    # quotients of whole numbers below 2**26 are equal as doubles only if they are equal
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"]))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("most", F.array_min(ranked))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
