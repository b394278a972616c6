"""Draw documents that resemble a target collection: importance resampling over hashed n-grams.

Texts are handled as UTF-8 bytes. One table of 256 bytes makes letters small and
turns everything but ASCII letters, digits and characters outside ASCII into
spaces; splitting gives the words. The CRC-32 of a word is the seed for the next
word's, which makes the n-grams' hashes; these fall into a fixed number of
buckets. What is more frequent in the target than in the documents adds to a
document's weight. Adding Gumbel noise to the weights and taking the greatest
sums draws documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.ordering import numbered

BUCKETS = 10_000
#: The most words of an n-gram.
LONGEST = 2
LEAST_WORDS = 20
#: Weights, noise and scores are whole thousandths.
SCALE = 1000
WORD_TABLE = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def hashed_ngrams(text: bytes | None, longest: int) -> tuple[int, Counter]:
    """Number of words of a text, and how often each n-gram's CRC-32 occurs."""
    words = (text or b"").translate(WORD_TABLE).split()
    keys = list(map(crc32, words))
    found = Counter(keys)
    for length in range(1, longest):
        keys = [crc32(b" " + word, key) for key, word in zip(keys, words[length:], strict=False)]
        found.update(keys)
    return len(words), found


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> list[int]:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for key, n in hashed_ngrams(text.as_py(), longest)[1].items():
                    total[key % buckets] += n
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int32()), "n": pa.array(total.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * buckets
    for bucket, n in counted.collect():  # one row a bucket at most
        counts[bucket] = n
    return counts


def gains(source: list[int], target: list[int]) -> list[int]:
    """What an n-gram of each bucket adds to a weight: the log of its share in the target over that in the source."""
    s, t, buckets = float(sum(source)), float(sum(target)), len(source)
    return [math.floor(SCALE * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets)))) for a, b in zip(source, target, strict=True)]


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise that depends on the seed and the id only."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(even)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 1,
    longest: int = LONGEST, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
) -> DataFrame:
    """`doc_id, n_words, n_features, weight, score, rank, text_key` for every row of `docs` (`doc_id, text`).

    `percent` per cent of the documents with at least `least_words` words are
    drawn, rounded down. `rank` numbers them from 1, the greatest score first,
    ties by smaller id; it is null for all others. `target` has `text`. Null and
    empty texts have no n-grams and weigh 0, and so does every text when both
    tables are empty. Repeated rows count and are drawn each for themselves. Rows without an id share one
    noise value. `text_key` is Spark's 64-bit hash of the text, which tells rows
    apart that share an id. Only buckets' counts pass through the driver.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            n_words, found = hashed_ngrams(text.as_py(), longest)
            rows.append((n_words, found.total(), sum(n * gain.value[key % buckets] for key, n in found.items())))
        return pa.StructArray.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["n_words", "n_features", "weight"])

    weighed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), weigh("text").alias("found"))
    scored = weighed.select("doc_id", "found.*", (F.col("found.weight") + noise(F.col("doc_id"), seed)).alias("score"), "text_key")
    taking_part = F.col("n_words") >= least_words
    placed = numbered(scored, taking_part.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("text_key"))
    drawn = placed.where(taking_part).count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"), "text_key")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 1) -> DataFrame:
    """The rows of `docs` that `importance_ranks` draws, with all their columns."""
    drawn = importance_ranks(docs, target, percent, seed).where("rank is not null").select(F.col("doc_id").alias("id"), "text_key")
    same = docs.doc_id.eqNullSafe(drawn.id) & F.xxhash64(docs.text).eqNullSafe(drawn.text_key)
    return docs.join(drawn, same, "left_semi")
