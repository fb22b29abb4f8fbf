"""Collocations against counts of all phrases."""

import random

import pytest

from shoplens.llm import phrases
from tests.llm import brute


def made_up_texts(seed=8):
    """Invented texts with set phrases, a very common passage and odd rows."""
    draw = random.Random(seed)
    words = ["a", "The", "of", "É", "日本", "x y", "rare", "b", "c"]
    fixed = ["New York City", "in order to", "a b a b a b a", "strong\ttea", "once upon a time there"]
    rows = [(None, None), ("en", ""), ("de", " . ,, \n"), ("en", "a" * 70_000)]
    for _ in range(1500):
        some = [draw.choice(fixed if draw.random() < 0.3 else words) + draw.choice(["", "", "", ".", ",", "\r\n"]) for _ in range(20)]
        rows.append((draw.choice(["en", "en", "de", None]), draw.choice([" ", "  "]).join(some)))
    return rows + [("en", "the same words again and again and again")] * 200


@pytest.mark.parametrize("budget", [phrases.BUDGET, 2000, 40])
def test_collocations(spark, budget):
    rows = made_up_texts()
    docs = spark.createDataFrame([(lang, text, "kept apart") for lang, text in rows], "lang string, text string, words string")
    for least, top in ((30, 2000), (5, 40)):
        found = phrases.collocations(docs, budget=budget, least=least, top=top).collect()
        wanted = brute.collocations(rows, least, top)
        assert len(wanted) > 50
        assert {(r.lang, r.phrase): (r.rank, r.a, r.l, r.r, r.n, r.score) for r in found} == wanted


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0
