"""Corpus jobs over a data folder with ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each function takes (spark, data_dir), works on the whole table and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    decontaminate, disclosure, gru_lm, imatch, minhash, packing, phrases, recompression, spelling, token_files, toxicity, warc,
)
from shoplens.llm.bpe import BpeCodec
from shoplens.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str = "doc_id") -> Column:
    """One of five folds for held-out measurements, from the id's CRC-32."""
    return F.crc32(F.col(id_col).cast("string")) % 5


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode the ids, with hashes of both results."""
    codec = BpeCodec(spark, _tokenizer("byte_bpe_50k.json"))
    coded = _table(spark, data_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("coded.text", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them."""
    docs = _table(spark, data_dir, "documents")
    return imatch.edit_resistance(docs, imatch.build_lexicon(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that learns from four folds of five."""
    docs = _table(spark, data_dir, "documents")
    model = gru_lm.train(docs, ~F.coalesce(_fold() == 1, F.lit(False)))
    return model.score(docs).select(
        "doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(int(model.words.total)).cast("bigint").alias("train_tokens"), "base_score", "score")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, make the archives seekable, and read all records back."""
    folder = scratch_path(spark, "warc")
    whole = warc.write_monolithic(warc.with_revisits(_table(spark, data_dir, "pages")), f"{folder}/whole")
    return warc.read_records(spark, warc.normalise(spark, whole, f"{folder}/seekable")).drop("url", "payload")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data, and terms that give it away, in every document."""
    found = disclosure.personal_spans(_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, disclosure.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s["first"], s.end)), ",")

    def of_kind(k: int) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == k)).cast("bigint")

    by_form = F.filter("spans", lambda s: s.kind < disclosure.KINDS.index("term"))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{name}") for k, name in enumerate(disclosure.KINDS[:4])),
                        F.sha2(joined(by_form), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of evaluation items, and which items."""
    hits = decontaminate.benchmark_hits(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                        _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("benchmark_hits.ranges", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r["first"])
    return (hits.select("doc_id", "benchmark_hits.n_words", n_hit.alias("n_hit"), F.col("benchmark_hits.items").alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that learns from four folds of five."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), _fold() != 0)
    scored = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Huffman-coded files and read them back."""
    files = token_files.write_tokens(_table(spark, data_dir, "documents"), scratch_path(spark, "tokens"),
                                     _tokenizer("word_bpe_49k.json"))
    return files.read(spark).select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                                    F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word shingles agree by 75 % or more; the smallest id is kept."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents")).drop("key", "group")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that a document with a smaller id has too."""
    return recompression.without_repeats(_table(spark, data_dir, "documents")).drop("text")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rare spellings with the usual one, after a letter is dropped here and there."""
    return spelling.spelling_forms(spelling.count_words(_table(spark, data_dir, "documents"), slip_one_in=199))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's token ids into sequences of 4,096, each beside similar documents."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
