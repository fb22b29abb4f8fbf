"""Clean a corpus for language-model training and tokenise it.

``STAGES`` are applied in order; each takes (spark, docs, data_dir) and returns the
documents that it keeps. ``docs`` has the columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, disclosure, minhash, toxicity
from shoplens.llm.bpe import BpeCodec
from shoplens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.

    Documents without an id stay.
    """
    groups = minhash.near_duplicates(docs).where("doc_id is not null")
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "key")).alias("first")).select(F.col("first.key").alias("_key"))
    # Different texts can share an id, so rows are told apart by both.
    named = docs.where("doc_id is not null").withColumn("_key", minhash.row_key(F.col("doc_id").cast("bigint"), F.col("text")))
    kept = named.join(first, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of an evaluation item."""
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.where(F.size("benchmark_hits.ranges") == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and the terms that give it away; ``n_chars`` follows the text."""
    return disclosure.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, after a check that they decode to its text."""
    codec = BpeCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), codec.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", "source", F.size("coded.ids").cast("bigint").alias("n_tokens"), "coded.ids",
                        (F.col("coded.text") == F.col("text")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
