"""Corpus jobs over a data folder: (spark, data_dir) -> DataFrame.

Each reads `documents` and the tables beside it in full and applies one operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import benchmark_overlap as benchmark
from sensorlake.llm import exact_copies as copies
from sensorlake.llm import curve_shards as curve
from sensorlake.llm import importance, language, mixture
from sensorlake.llm import near_copies as near
from sensorlake.llm import personal_data as personal
from sensorlake.llm import quality
from sensorlake.llm import repeated_passages as passages
from sensorlake.llm import token_counts as tokens
from sensorlake.tables import load

#: Texts with a lower score count as bad; few good texts are worth losing for a bad one.
QUALITY_THRESHOLD = 0.3


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the copy that stays, how many copies there are and the text's SHA-256."""
    return copies.exact_copies(load(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the corpus's size takes of each document; sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    sized = mixture.sized_documents(load(spark, data_dir, "documents"))
    pieces, targets = mixture.mix_sources(sized, F.col("source_number") % 3 + 1)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    same = sized.source.eqNullSafe(targets.source)
    return sized.join(targets, same).drop(targets.source).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many go as repeated passages, and the SHA-256 of what is left."""
    cut = passages.remove_repeats(load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those inside passages of benchmark items, and a digest of these items' ids."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark.find_items(docs, load(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text, from 0 to 1, learnt from the labels of four fifths of the ids."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.learn_quality(docs, load(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by 80 % of common word pairs."""
    return near.near_copies(load(spark, data_dir, "documents"), shingle=2)


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learnt from the texts and languages of three quarters of the ids."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    languages = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, "text", languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where it stands."""
    found = personal.personal_data(load(spark, data_dir, "documents"))
    name = F.array(*[F.lit(kind) for kind in personal.KINDS])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["first"], s["last"])), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)],
        F.sha2(text("rule_spans"), 256).alias("base_sha256"), text("spans").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the unigram vocabulary in TOKENIZER_DIR."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", tokens.token_count(docs, "text", tokens.read_vocabulary()).alias("n_tokens"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and place of every document, by source, language and size, so that filters by any of these skip shards."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    docs = load(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"), "source", "lang"
    )
    placed = curve.curve_shards(docs, ["source", "lang", "size"], shards, ties=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those likely whose words are frequent in the benchmark."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    ranks = importance.importance_ranks(docs, load(spark, data_dir, "benchmark"), percent=10, seed=2024, longest=1)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
