import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe
from shoplens.llm.bpe import BpeCodec, Encoder

ODD = ["", " ", "<|endoftext|>a <|endoftext|><|endoftext|", "a" * 5000, "  \n\n  x ", "   é́", "日本語🙂🙂", "it's I'LL", "\x00\x1f"]


def test_ids_equal_those_of_the_library(tokenizers):
    """Random strings made up for the test, dense in letters that merge in many ways."""
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    own, library = Encoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice(letters) for _ in range(50)) for letters in
                   ("abAB eht.,'é\n 12🙂", "aeinrst", "a=- ", "theingro ") for _ in range(300)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = np.frombuffer(own.encode(text), "<i4")
        assert ids.tolist() == found.ids, text
        assert own.decode(ids) == text


def test_columns_keep_rows_and_nulls(make_docs, spark, tokenizers):
    docs = make_docs([*enumerate(ODD), (99, None), (99, None)]).withColumn("ids", F.lit("clash"))
    codec = BpeCodec(spark, os.path.join(tokenizers, "byte_bpe_50k.json"))
    rows = docs.select("doc_id", "text", codec.encode(F.col("text")).alias("coded")).select(
        "*", codec.decode(F.col("coded")).alias("back")).collect()
    assert len(rows) == len(ODD) + 2
    assert all(r.back == (r.text or "") and (r.coded == []) == (not r.text) for r in rows)
    assert docs.limit(0).select(codec.encode(F.col("text"))).count() == 0


def test_round_trip_encodes_once(make_docs, spark, tokenizers):
    docs = make_docs([*enumerate(ODD), (99, None)])
    codec = BpeCodec(spark, os.path.join(tokenizers, "byte_bpe_50k.json"))
    coded = docs.select("text", codec.encode(F.col("text")).alias("ids"), codec.round_trip(F.col("text")).alias("coded"))
    rows = coded.select("text", "ids", F.col("coded.ids").alias("same"), F.col("coded.text").alias("back")).collect()
    assert len(rows) == len(ODD) + 1
    assert all(r.same == r.ids and r.back == (r.text or "") for r in rows)
    # The plan names each call once: one to encode, and one that does both.
    plan = docs.select(codec.round_trip(F.col("text")).alias("c")).select("c.ids", "c.text")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("both(text") == 1


def test_a_full_memory_keeps_what_is_asked_for(tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 20)
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as f:
        codec = Encoder(f.read())
    learnt = []
    encoded = codec.words.encoded
    codec.words.encoded = lambda word: learnt.append(word) or encoded(word)
    for i in range(200):
        codec.encode(f"a usual word{i}")
        assert len(codec.words) + len(codec.words.older) <= 20
    assert learnt.count("usual") == 1


def test_results_leave_a_few_hundred_rows_at_a_time(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(bpe.F, "arrow_udf", lambda function, kind: lambda column: function)
    codec = BpeCodec(spark, os.path.join(tokenizers, "byte_bpe_50k.json"))
    asked = []

    def batches():
        for k in range(2):
            asked.append(k)
            yield pa.array([f"text {i}" for i in range(1500)])

    for call in (codec.encode, codec.round_trip):
        asked.clear()
        found = call("text")(batches())
        assert len(next(found)) <= 512 and asked == [0]
        assert sum(map(len, found)) > 2400
