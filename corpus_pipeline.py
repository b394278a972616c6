"""Turn a folder's documents into a training mix.

The stages reject bad texts, remove exact and near copies, remove documents
that hold passages of a benchmark, and mix the sources to target weights.
Each is a function of (spark, docs, data_dir) over all that the one before
kept. Its result is written as Parquet and read again by the next stage, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import benchmark_overlap, exact_copies, mixture, near_copies, quality
from sensorlake.llm.jobs import QUALITY_THRESHOLD
from sensorlake.session import new_run_dir
from sensorlake.tables import load


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from `labels`, doesn't reject."""
    model = quality.learn_quality(docs, load(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(docs, "text", model) >= QUALITY_THRESHOLD)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.without_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: 80 % of common runs of five words."""
    return near_copies.without_near_copies(docs)


def clean_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of an item in `benchmark`."""
    found = benchmark_overlap.find_items(docs, load(spark, data_dir, "benchmark"))
    return found.where("found.n_hit = 0").select("doc.*")


def mixed_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix, as pieces of documents in slots: sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    pieces, _ = mixture.mix_sources(mixture.sized_documents(docs), F.col("source_number") % 3 + 1)
    return mixture.mixed_texts(docs, pieces)


STAGES = [
    ("quality classifier", good_texts),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("benchmark passages", clean_texts),
    ("source mixture", mixed_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents` and return the mix; each stage's result is kept in the shared folder."""
    docs = load(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
