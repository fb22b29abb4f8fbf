"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from shoplens.llm import spelling
from tests.llm import brute

LEVELS = 15


def misspelt_corpus(seed=4):
    """Invented words, their misspellings, and odd rows."""
    draw = random.Random(seed)
    letters = "abcdeéÿ×"
    words = ["".join(draw.choice(letters) for _ in range(draw.choice([5, 6, 7, 9, 12]))) for _ in range(30)]
    for word in list(words):
        for _ in range(4):
            at, change = draw.randrange(len(word) + 1), draw.choice(["", draw.choice(letters)])
            words.append(word[:at] + change + word[at + draw.choice([0, 1]):])
    long = "".join(draw.choice(letters) for _ in range(LEVELS - 1))
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "baaaaaa", long, long + "a", long + "ab", long[:9] + long[10:] + "b", "b" + long + "a"]
    rows = [(None, None), (1, ""), (2, " .,\n"), (3, "Łaaaaaa日aaaaaa")]
    for i in range(200):
        some = [draw.choice(words[:20] if draw.random() < 0.5 else words) for _ in range(25)]
        rows.append((10 + i, draw.choice([" ", ", ", "1"]).join(w.upper() if w.isascii() and draw.random() < 0.1 else w for w in some)))
    return rows + rows[-3:]


@pytest.mark.parametrize("slip", [199, 7])
def test_forms(make_docs, slip):
    rows = misspelt_corpus()
    words = spelling.count_words(make_docs(rows), slip_one_in=slip)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(words, levels=LEVELS).collect()}
    wanted = brute.spelling_forms(rows, slip)
    assert sum(w[0] is not None for w in wanted.values()) > 20
    assert found == wanted


def test_short_words_and_none(spark, make_docs):
    words = spark.createDataFrame([("a", 1), ("b", 9), ("ab", 50), ("abc", 2)], "word string, n bigint")
    found = {r.word: (r.form, r.root, r.n_near) for r in spelling.spelling_forms(words).collect()}
    assert found == {"a": ("ab", "ab", 2), "b": ("ab", "ab", 2), "ab": (None, "ab", 3), "abc": ("ab", "ab", 1)}
    assert spelling.spelling_forms(spelling.count_words(make_docs([(1, None)]))).count() == 0
