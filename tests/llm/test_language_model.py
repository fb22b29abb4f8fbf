"""The language model on small texts made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import gru_lm


@pytest.fixture(scope="module")
def model(spark):
    """Learns from texts in which ``left`` is followed by ``lamp`` and ``right`` by ``rope``."""
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(("left lamp", "right rope")[k] for k in draw.integers(0, 2, 60)) + f" once{i}") for i in range(1500)]
    return gru_lm.train(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), F.lit(True))


def scores(model, make_docs, texts):
    return [r.score for r in model.score(make_docs(list(enumerate(texts)))).orderBy("doc_id").collect()]


def test_context_tells_words_of_one_class_apart(model):
    words = gru_lm.Words(model.words.codes, model.words.counts, np.zeros(len(model.words.codes), np.int64),
                         model.words.total, model.words.distinct, model.words.rare)
    network = gru_lm.Network.fresh(words, np.random.default_rng(1).normal(size=(len(words.codes), gru_lm.COMPANY)))
    text = words.read(b"left lamp right rope " * 40)
    read, wanted, _ = gru_lm.laid_out([text] * 8, words.start)
    for _ in range(40):
        state = np.zeros((read.shape[1], gru_lm.HIDDEN), np.float32)
        for t in range(0, len(read), gru_lm.WINDOW):
            state = network.learn(read[t:t + gru_lm.WINDOW], wanted[t:t + gru_lm.WINDOW], state, 0.01)
    left, lamp, right, rope = text[:4]
    states, _ = network.forward(np.array([[words.start, words.start], [left, right]]), np.zeros((2, gru_lm.HIDDEN), np.float32))
    odds = [network.within(states[1], np.array([w, w]))[0] for w in (lamp, rope)]
    assert odds[0][0] > odds[1][0] + 1 and odds[1][1] > odds[0][1] + 1


def test_unseen_words_have_a_share_at_every_size(model, make_docs):
    seen, unseen = scores(model, make_docs, ["left lamp right rope once7", "left lamp right rope never8"])
    assert seen - 3 < unseen < seen


def test_every_word_has_a_class(model):
    """Words without parameters of their own are told apart by their spelling."""
    numbers = model.words.read("ab 12 unheardof É left".encode())
    assert len(set(numbers)) == 6 and (numbers[:4] >= len(model.words.codes)).all() and numbers[4] < len(model.words.codes)


def test_a_word_takes_about_as_many_choices_as_its_share_has_bits():
    """The work for a word follows how rare it is, not how many words its class has."""
    counts = (1e6 / np.arange(1, 4001)).astype(np.int64)
    words = gru_lm.Words(np.arange(4000, dtype=np.uint64), counts, np.zeros(4000, np.int64), int(counts.sum()), 4000,
                         np.zeros((gru_lm.SPELLINGS, 3), np.int64))
    share = counts / counts.sum()
    assert (share * words.choices).sum() < 1 - (share * np.log2(share)).sum()
    network = gru_lm.Network.fresh(words, np.ones((4000, gru_lm.COMPANY)))
    network.outcome[:] = np.random.default_rng(2).normal(size=network.outcome.shape)
    for state, near in ((0.0, share), (0.5, None)):
        found = np.exp(network.within(np.full((4000, gru_lm.HIDDEN), state, np.float32), np.arange(4000))[0].astype(float))
        assert found.sum() == pytest.approx(1, abs=1e-4)
        assert near is None or found == pytest.approx(near, rel=1e-3)


def test_slopes_agree_with_small_changes_of_the_weights():
    """The slope of the loss by each common weight, against the difference that moving it makes."""
    draw = np.random.default_rng(3)
    words = gru_lm.Words(np.arange(50, dtype=np.uint64), draw.integers(2, 90, 50), draw.integers(0, 3, 50), 2000, 50,
                         np.ones((gru_lm.SPELLINGS, 3), np.int64))
    network = gru_lm.Network.fresh(words, draw.normal(size=(50, gru_lm.COMPANY)))
    read, wanted = draw.integers(0, words.start + 1, (6, 8)), draw.integers(0, words.start, (6, 8))
    start, slopes = np.zeros((8, gru_lm.HIDDEN), np.float32), []
    network._step = lambda slope, rate: slopes.append(slope)

    def loss():
        states = network.forward(read, start)[0].reshape(-1, gru_lm.HIDDEN)
        aim = wanted.ravel()
        known = aim < 50
        found = network.next_class(states, words.class_of[aim])[0].astype(float)
        found[known] += network.within(states[known], aim[known])[0]
        return -found.mean()

    network.learn(read, wanted, start, 0.0)
    for at in draw.integers(0, network.SIZE, 40):
        kept = network.weights[at]
        network.weights[at] = kept + 0.02
        more = loss()
        network.weights[at] = kept - 0.02
        assert (more - loss()) / 0.04 == pytest.approx(slopes[0][at], abs=2e-4, rel=0.02)
        network.weights[at] = kept
