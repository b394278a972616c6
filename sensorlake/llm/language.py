"""Language identification with one Bloom filter of n-grams for all languages.

The filter is bit-sliced: each cell holds a mask with one bit per language, so
two lookups tell all languages that have an n-gram. A text's language is the
one that has most of its n-grams, after taking off the hits that a filter as
full as that language's gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import blocks, text_bytes

#: Texts of each language from which the filter is learnt, about.
SAMPLE_TEXTS = 3_000
#: A language has an n-gram that is at least this share of its n-grams, and at least
#: this share of its use in the language that uses it most.
LEAST_USE = 1 / 50_000
LEAST_OF_MOST = 0.25
CELL_BITS = 18
UNKNOWN = "und"
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))
#: Letters in lower case and all else as spaces. Upper and lower case of accented Latin letters differ by 0x20 in their last byte.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A or 0x80 <= b < 0xA0 else b if 0x61 <= b <= 0x7A or b >= 0xA0 else 0x20 for b in range(256)
)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The four bytes from each place on, as one number; spaces follow each text's end."""
    raw = data.tobytes().translate(_FOLD) + b"    "
    ngram = np.ndarray(len(data), "<u4", raw, strides=(1,)).copy()
    for left in (1, 2, 3):
        at = offsets[1:][np.diff(offsets) >= left] - left
        own = np.uint32((1 << 8 * left) - 1)
        ngram[at] = ngram[at] & own | np.uint32(0x20202020) & ~own
    return ngram


@dataclass
class LanguageFilter:
    """Masks by cell, a row for every 64 languages, and the share of each language's cells that are set."""

    names: list[str]
    masks: np.ndarray
    full: np.ndarray

    @classmethod
    def build(cls, names: list[str], language: np.ndarray, ngram: np.ndarray) -> LanguageFilter:
        """A filter in which the languages numbered `language` have the n-grams beside them."""
        width = np.uint8 if len(names) <= 8 else np.uint64
        masks = np.zeros((len(names) // 64 + 1, 1 << CELL_BITS), width)
        for cell in cls._cells(ngram.astype(np.uint32)):
            np.bitwise_or.at(masks, (language // 64, cell), np.left_shift(width(1), (language % 64).astype(width)))
        full = np.array([(masks[i // 64] >> width(i % 64) & width(1)).mean() for i in range(len(names))])
        return cls(names, masks, full)

    @staticmethod
    def _cells(ngram: np.ndarray) -> list[np.ndarray]:
        return [(ngram ^ ngram >> np.uint32(15)) * f >> np.uint32(32 - CELL_BITS) for f in _FACTORS]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its share of all languages' hits."""
        one, two = self._cells(_ngrams(data, offsets))
        size = np.diff(offsets)
        some = np.flatnonzero(size)
        hits = np.zeros((len(self.names), len(size)))
        for row, mask in enumerate(self.masks):
            both = mask[one] & mask[two]
            for i in range(64 * row, min(64 * row + 64, len(self.names))):
                bit = (both >> both.dtype.type(i % 64) & both.dtype.type(1)).astype(np.int32)
                if len(some):
                    hits[i, some] = np.add.reduceat(bit, offsets[some])
        chance = (self.full**2)[:, None]
        hits = np.maximum(hits - size * chance, 0) / (1 - chance)
        best = hits.argmax(0)
        return best, hits[best, np.arange(len(size))] / np.maximum(hits.sum(0), 1e-9)


def learn_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilter:
    """Learn from `docs` (`text, lang`), about `sample_texts` texts of each language, picked by a hash of the text.

    Rows with a null text or language are left out. Without any row the filter knows no language.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row.lang: row.n for row in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not names:
        return LanguageFilter([], np.zeros((1, 1), np.uint8), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang in names for x in (lang, min(1.0, sample_texts / sizes[lang]) * 1e6)])
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in sorted(set(langs)):
                for part in blocks(iter([batch.filter(pa.array(langs == lang))])):
                    ngram, n = np.unique(_ngrams(*text_bytes(part.column("text"))), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(ngram.astype(np.int64)), pa.array(n)], ["lang", "ngram", "n"])

    counts = sample.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    used = counts.join(total, "lang").withColumn("use", F.col("n") / F.col("total")).where(F.col("use") >= LEAST_USE)
    most = used.groupBy("ngram").agg(F.max("use").alias("most"))
    table = used.join(most, "ngram").where(F.col("use") >= LEAST_OF_MOST * F.col("most")).select("lang", "ngram").toArrow()
    number = {lang: i for i, lang in enumerate(names)}
    language = np.array([number[lang] for lang in table.column("lang").to_pylist()], np.int64)
    return LanguageFilter.build(names, language, table.column("ngram").to_numpy())


def language_of(docs: DataFrame, text: str, languages: LanguageFilter) -> Column:
    """A column: `struct<lang, score>` of each text, with a score from 0 to 1.

    A text that is null or has no letter gets `und` and 0, as does every text
    if no language was learnt.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not languages.names:
        return unknown
    sent = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(text: pa.Array) -> pa.Array:
        found = [sent.value.predict(*text_bytes(b.column(0))) for b in blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])]))]
        best = np.concatenate([np.empty(0, np.int64), *[b for b, _ in found]])
        lang = pa.array(sent.value.names).take(pa.array(best))
        return pa.StructArray.from_arrays([lang, pa.array(np.concatenate([np.empty(0), *[s for _, s in found]]))], ["lang", "score"])

    return F.when(F.col(text).rlike(r"\p{L}"), predict(F.col(text))).otherwise(unknown)
