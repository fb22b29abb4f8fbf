"""A gated recurrent language model that scores whole documents.

The network reads word embeddings. The probability of a word is that of its class, given
all words before it, times that of the word among the words of its class, given the same.
A class is a Huffman tree: its words are told apart by a few choices between two branches,
about as many as the word's share has bits, so that large classes cost little more than small ones.
Classes come from the company that words keep, by clustering the documents in which they
occur, and from how frequent they are, so that the common words are in small classes.

Parameters for each word are kept for the most frequent words that occur twice or more.
All others, words never seen included, belong to classes by spelling, which the network
reads and predicts too; within these, a word has its share by count. Words seen once teach
the network where unseen words are likely, whatever the size of the corpus.

The network is trained in numpy inside Spark tasks by truncated backpropagation; tasks
start from common weights and Spark averages what they learned. The hidden state is
carried from window to window, so a document's score depends on all of it, however long
it is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import IS_SPACE, lower_table, raw_texts, slices, word_codes
from shoplens.session import ensure_checkpoint_dir

LOWER = lower_table()
END = np.uint64(0x2545F4914F6CDD1D)  # code of the token after the last word
FREQUENT = 65_536  # words with parameters of their own
COMPANY = 16  # dimensions in which words' documents are compared, and of embeddings
GROUPS = 32  # clusters of words by company
BANDS = (2_000, 16_000)  # ranks at which a cluster is divided into classes
CLASSES = GROUPS * (len(BANDS) + 1)
LENGTHS = (6, 10)  # bytes at which words count as longer
ENDINGS = np.select([np.isin(np.arange(256), list(e)) for e in (b"aeiouy", b"s", b"nrlm", b"bcdfghjkpqtvwxz", b"0123456789", range(128))],
                    range(6), 6)
SPELLINGS = 7 * (len(LENGTHS) + 1)
HIDDEN = 24
WINDOW = 16  # steps of truncated backpropagation; up to eight times as many if few documents are side by side
STREAMS = 512  # documents read side by side


def tokens(text: bytes) -> np.ndarray:
    """Codes of the lower-cased words and one end."""
    return np.concatenate([word_codes(text.translate(LOWER)), [END]])


def spellings(text: bytes) -> np.ndarray:
    """Class by last byte and length of each of the ``tokens``."""
    codes = np.frombuffer(text.translate(LOWER), np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[codes]
    borders = np.diff(inside)
    starts, ends = np.flatnonzero(borders == 1), np.flatnonzero(borders == -1)
    return np.append(ENDINGS[codes[ends - 1]] * (len(LENGTHS) + 1) + np.searchsorted(LENGTHS, ends - starts, "right"), 0)


@dataclass
class Words:
    """The frequent words, sorted by code, and what is known of the others by spelling.

    A word's number is its place in the order of classes, so that a class is a range.
    After the frequent words come the spellings, and then the start of a document.
    """

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int
    rare: np.ndarray  # by spelling: tokens, distinct words, and words seen once

    def __post_init__(self) -> None:
        order = np.argsort(self.classes, kind="stable")
        self.numbers = np.empty(len(order), np.int64)
        self.numbers[order] = np.arange(len(order))
        self.class_of = np.concatenate([self.classes[order], CLASSES + np.arange(SPELLINGS)])
        self.first = np.searchsorted(self.classes[order], np.arange(CLASSES + 1))
        self.log_counts = np.log(self.counts[order]).astype(np.float32)
        self._plant(self.counts[order].tolist())
        self.start = len(order) + SPELLINGS
        # As many words are taken to be unseen as were seen once, and one more; each counts as half a word.
        self.rare_share = -np.log10(self.rare[:, 0] + 0.5 * (self.rare[:, 1] + self.rare[:, 2] + 1))

    def _plant(self, counts: list[int]) -> None:
        """A Huffman tree for each class, and the way from its root to each word.

        A class of n words has n - 1 forks, which are numbered like its words. ``odds`` holds the
        logarithm of how much more frequent a fork's first branch is.
        """
        size = len(counts)
        self.odds = np.zeros(size, np.float32)
        above, side = np.full(2 * size, -1), np.zeros(2 * size, np.float32)  # of words, then of forks
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist(), strict=True):
            branches = [(counts[i], i) for i in range(a, b)]
            heapq.heapify(branches)
            for fork in range(a, b - 1):
                (n, one), (m, other) = heapq.heappop(branches), branches[0]
                heapq.heapreplace(branches, (n + m, size + fork))
                above[[one, other]], side[one], side[other] = fork, 1, -1
                self.odds[fork] = np.log(n / m)
        ways, words, at = [], np.arange(size), np.arange(size)
        while len(at):
            words, at = words[above[at] >= 0], at[above[at] >= 0]
            ways.append((words, above[at], side[at]))
            at = size + above[at]
        words, forks, sides = map(np.concatenate, zip(*ways, strict=True)) if ways else (np.zeros(0, int),) * 3
        order = np.argsort(words, kind="stable")
        self.forks, self.sides = forks[order].astype(np.uint16 if size <= 1 << 16 else np.int64), sides[order]
        self.choices = np.bincount(words, minlength=size)
        self.way = np.cumsum(self.choices) - self.choices

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each code, and whether it is there at all."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return at, self.codes[at] == codes

    def read(self, text: bytes) -> np.ndarray:
        """Numbers of a text's tokens."""
        return self.numbered(text, tokens(text))

    def numbered(self, text: bytes, codes: np.ndarray) -> np.ndarray:
        """The same from the text's ``tokens``."""
        found = len(self.codes) + spellings(text)
        at, there = self.find(codes)
        found[there] = self.numbers[at[there]]
        return found


def _rows(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.take(table, at, axis=0, mode="clip")


def _row_sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; two columns are added at a time."""
    return np.add.reduceat(rows.view(np.complex64), starts, axis=0).view(np.float32)


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


class Network:
    """Gated recurrent unit over word embeddings, with a softmax over the next class and a tree of choices over its words."""

    SHAPES = ((COMPANY, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, CLASSES + SPELLINGS), (CLASSES + SPELLINGS,))
    SIZE = sum(int(np.prod(shape)) for shape in SHAPES)
    WIDTH = COMPANY + HIDDEN  # of a row: a word's embedding, and the weights of the fork with its number

    def __init__(self, words: Words, rows: np.ndarray):
        """``rows`` has one row for each number in ``words``, and then the common weights."""
        self.words = words
        self.embedding = rows[:words.start + 1, :COMPANY].astype(np.float32, order="C")
        self.outcome = rows[:words.start + 1, COMPANY:].astype(np.float32, order="C")
        self.common = rows[words.start + 1:].astype(np.float32)
        self.weights = self.common.reshape(-1)[:self.SIZE]
        self.parts, at = [], 0
        for shape in self.SHAPES:
            self.parts.append(self.weights[at:at + int(np.prod(shape))].reshape(shape))
            at += int(np.prod(shape))
        self.mean, self.square, self.steps = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        self.moved = np.ones((2, words.start + 1), np.float32)  # squared slopes so far of embeddings and outcomes

    @property
    def rows(self) -> np.ndarray:
        return np.concatenate([np.concatenate([self.embedding, self.outcome], axis=1), self.common])

    @classmethod
    def fresh(cls, words: Words, company: np.ndarray) -> Network:
        """Small random weights; all shares start as plain frequencies, the embeddings as the words' company."""
        draw = np.random.default_rng(5)
        shares = np.bincount(words.classes, words.counts, minlength=CLASSES + SPELLINGS) + 0.01
        shares[CLASSES:] += words.rare[:, 0]
        parts = [draw.normal(0, 0.3, cls.SHAPES[0]), draw.normal(0, 0.15, cls.SHAPES[1]), draw.normal(0, 0.015, cls.SHAPES[2]),
                 np.log(shares / shares.sum())]
        common = np.zeros((-(-cls.SIZE // cls.WIDTH), cls.WIDTH))
        common.reshape(-1)[:cls.SIZE] = np.concatenate([p.ravel() for p in parts])
        table = np.zeros((words.start + 1, cls.WIDTH))
        table[:, :COMPANY] = draw.normal(0, COMPANY ** -0.5, (len(table), COMPANY))
        table[words.numbers, :COMPANY] = company / np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
        return cls(words, np.concatenate([table, common]))

    def forward(self, read: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each step. ``read`` holds numbers of words as (steps, streams)."""
        into, hold, _, _ = self.parts
        given = (_rows(self.embedding, read.ravel()) @ into).reshape(*read.shape, 3 * HIDDEN)
        going = (read != self.words.start).astype(np.float32)[:, :, None]
        begins = (going == 0).any(axis=(1, 2)).tolist()
        states, before, new = (np.empty((*read.shape, HIDDEN), np.float32) for _ in range(3))
        gates, past = np.empty((*read.shape, 2 * HIDDEN), np.float32), np.empty_like(given)
        for t in range(len(read)):
            state = np.multiply(state, going[t] if begins[t] else 1, out=before[t])
            held = np.matmul(state, hold, out=past[t])
            gate = np.add(given[t, :, :2 * HIDDEN], held[:, :2 * HIDDEN], out=gates[t])
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            fresh = np.multiply(gate[:, HIDDEN:], held[:, 2 * HIDDEN:], out=new[t])
            fresh += given[t, :, 2 * HIDDEN:]
            np.tanh(fresh, out=fresh)
            state = np.subtract(state, fresh, out=states[t])
            state *= gate[:, :HIDDEN]
            state += fresh
        return states, (going, begins, before, gates[:, :, :HIDDEN], gates[:, :, HIDDEN:], new, past[:, :, 2 * HIDDEN:])

    def backward(self, from_output: np.ndarray, kept: tuple) -> tuple[np.ndarray, np.ndarray]:
        """The loss's slopes by what the words gave to each step, and by the weights of the state."""
        going, begins, before, keep, reset, new, past = kept
        hold = np.ascontiguousarray(self.parts[1].T)
        by_new, by_keep = (1 - keep) * (1 - new * new), (before - new) * keep * (1 - keep)
        by_reset = by_new * past * reset * (1 - reset)
        by_gate = np.concatenate([by_keep, by_reset, by_new * reset], axis=2).reshape(*keep.shape[:2], 3, HIDDEN)
        back = np.zeros_like(before[0])
        for t in range(len(before) - 1, -1, -1):
            slope = np.add(from_output[t], back, out=from_output[t])
            by_gate[t] *= slope[:, None]
            back = slope * keep[t]
            back += by_gate[t].reshape(-1, 3 * HIDDEN) @ hold
            if begins[t]:
                back *= going[t]
        by_gate = by_gate.reshape(-1, 3 * HIDDEN)
        d_hold = before.reshape(-1, HIDDEN).T @ by_gate
        by_gate[:, 2 * HIDDEN:] = (from_output * by_new).reshape(-1, HIDDEN)
        return by_gate, d_hold

    def next_class(self, states: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural logarithm of each class's probability, and all classes' shares with the sums that they are of."""
        out = states @ self.parts[2]
        out += self.parts[3]
        if (np.abs(self.parts[2]).sum(axis=0) + np.abs(self.parts[3])).max() > 80:  # else no exponential can overflow
            out -= out.max(axis=1, keepdims=True)
        found = out[np.arange(len(out)), classes]
        np.exp(out, out=out)
        sums = out @ np.ones(out.shape[1], np.float32)
        return found - np.log(sums), out, sums

    def within(self, states: np.ndarray, numbers: np.ndarray, rate: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithm of each frequent word's probability in its class, and the loss's slope by state.

        With a ``rate``, the weights of the forks on the words' ways learn.
        """
        slopes, choices = np.zeros_like(states), self.words.choices[numbers]
        ends = np.cumsum(choices)
        asked = np.repeat(np.arange(len(numbers)), choices)
        if not len(asked):
            return np.zeros(len(numbers), np.float32), slopes
        at = np.arange(len(asked)) + np.repeat(self.words.way[numbers] - ends + choices, choices)
        forks, sides = self.words.forks[at], self.words.sides[at]
        x, weights = _rows(states, asked), _rows(self.outcome, forks)
        wrong = np.exp(np.clip(-sides * (np.einsum("ij,ij->i", x, weights) + self.words.odds[forks]), -80, 80))
        found = -np.bincount(asked, np.log(1 + wrong), len(numbers)).astype(np.float32)
        if rate:
            slope = -sides * wrong / (1 + wrong)
            weights *= slope[:, None]
            some = np.flatnonzero(choices)
            slopes[some] = _row_sums(weights, (ends - choices)[some])
            order = np.argsort(forks, kind="stable")
            starts = _runs(forks[order])
            x = _rows(x, order)
            x *= slope[order][:, None]
            self._adapt(self.outcome, 1, forks[order[starts]], _row_sums(x, starts), rate)
        return found, slopes

    def _adapt(self, table: np.ndarray, kind: int, at: np.ndarray, slope: np.ndarray, rate: float) -> None:
        """Adagrad, with one rate for each row."""
        moved = self.moved[kind, at] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        self.moved[kind, at] = moved
        table[at] -= slope * (rate / np.sqrt(moved))[:, None]

    def learn(self, read: np.ndarray, wanted: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One window of truncated backpropagation; ``wanted`` is -1 where a stream has ended."""
        states, kept = self.forward(read, state)
        last, flat_states = states[-1], states.reshape(-1, HIDDEN)
        into, _, out, _ = self.parts
        flat, real = wanted.ravel(), (wanted.ravel() >= 0)
        classes = self.words.class_of[np.maximum(flat, 0)]
        _, error, sums = self.next_class(flat_states, classes)
        share = real.astype(np.float32) / max(1, int(real.sum()))
        error *= (share / sums)[:, None]
        error[np.arange(len(flat)), classes] -= share
        frequent = np.flatnonzero(real & (flat < len(self.words.codes)))
        from_output = error @ out.T
        from_output[frequent] += self.within(flat_states[frequent], flat[frequent], 10 * rate)[1] * share[frequent, None]
        d_out, d_bias = flat_states.T @ error, np.ones(len(error), np.float32) @ error
        given, d_hold = self.backward(from_output.reshape(states.shape), kept)
        d_into = _rows(self.embedding, read.ravel()).T @ given
        order = np.argsort(read, axis=None, kind="stable")
        starts = _runs(read.ravel()[order])
        slope = _row_sums(_rows(given @ into.T, order), starts) * max(1, int(real.sum()))
        self._adapt(self.embedding, 0, read.ravel()[order[starts]], slope, 10 * rate)
        self._step(np.concatenate([g.ravel() for g in (d_into, d_hold, d_out, d_bias)]), rate)
        return last

    def _step(self, slope: np.ndarray, rate: float) -> None:
        """Adam."""
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        self.weights -= (rate * (self.mean / (1 - 0.9 ** self.steps))
                         / (np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-7)).astype(np.float32)


def in_streams(lengths: np.ndarray) -> tuple[list[list[int]], int]:
    """Spread documents over streams of about equal length, longest first."""
    total, longest = int(lengths.sum()), int(lengths.max())
    n = max(1, min(STREAMS, len(lengths), total // max(longest, WINDOW) + 1))
    streams: list[list[int]] = [[] for _ in range(n)]
    filled = [(0, s) for s in range(n)]
    for doc in np.argsort(-lengths, kind="stable").tolist():
        steps, s = filled[0]
        streams[s].append(doc)
        heapq.heapreplace(filled, (steps + int(lengths[doc]), s))
    return streams, max(filled)[0]


def laid_out(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Numbers of words to read and to predict, as (steps, streams), and the documents of each stream."""
    streams, steps = in_streams(np.array([len(c) for c in texts]))
    steps = -(-steps // WINDOW) * WINDOW
    read, wanted = np.zeros((steps, len(streams)), np.int64), np.full((steps, len(streams)), -1, np.int64)
    for s, docs in enumerate(streams):
        at = 0
        for d in docs:
            n = len(texts[d])
            read[at, s], read[at + 1:at + n, s], wanted[at:at + n, s] = start, texts[d][:-1], texts[d]
            at += n
    return read, wanted, streams


@dataclass
class LanguageModel:
    words: Words
    weights: np.ndarray
    counts: DataFrame  # code and count of every training word

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per document: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Scores are base-10 logarithms of the whole text's probability, by single-word
        frequencies and by the model. Null texts are empty and have the end alone.
        """
        shared = docs.sparkSession.sparkContext.broadcast((self.words, self.weights))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, weights = shared.value
            for batch in batches:
                if batch.num_rows:
                    yield _scored(batch, Network(words, weights))

        rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(
            F.col(id_col).cast("bigint"), F.coalesce(text_col, F.lit(""))).alias("key"), F.col(text_col).alias("text"))
        found = rows.mapInArrow(read, "doc_id bigint, key bigint, n_tokens bigint, n_frequent bigint, frequent double, "
                                      "model double, rare array<bigint>").checkpoint()
        # Rare words' counts are joined in; each of a document's occurrences is a row.
        rare = (found.dropDuplicates(["key"]).select("key", F.explode("rare").alias("code"))
                .groupBy("key", "code").agg(F.count("*").alias("times")).join(self.counts, "code", "left")
                .groupBy("key").agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known"),
                                    F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum")))
        n, w, rare_sum = F.col("n_tokens"), self.words, F.coalesce("rare_sum", F.lit(0.0))
        all_words = float(np.log10(w.total + 0.5 * (w.distinct + 1)))
        return (found.drop("rare").join(rare, "key", "left")
                .select("doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
                        (F.col("frequent") + rare_sum - n * all_words).alias("base_score"),
                        (F.col("model") + rare_sum).alias("score")))


def _scored(batch: pa.RecordBatch, network: Network) -> pa.RecordBatch:
    words = network.words
    texts, rare, plain, model, frequent = [], [], np.zeros(batch.num_rows), np.zeros(batch.num_rows), []
    for i, text in enumerate(raw_texts(batch.column(2))):
        codes = tokens(text)
        texts.append(words.numbered(text, codes))
        there = texts[-1] < len(words.codes)
        rare.append(codes[~there].view(np.int64))
        frequent.append(int(there.sum()))
        plain[i] = np.log10(np.exp(words.log_counts[texts[-1][there]].astype(float)) + 0.5).sum()
        model[i] = words.rare_share[texts[-1][~there] - len(words.codes)].sum()
    read, wanted, streams = laid_out(texts, words.start)
    state = np.zeros((read.shape[1], HIDDEN), np.float32)
    found = np.zeros(read.shape)
    steps = max(WINDOW, 16_384 // read.shape[1])
    for t in range(0, len(read), steps):
        states, _ = network.forward(read[t:t + steps], state)
        state = states[-1]
        aim = wanted[t:t + steps].ravel()
        share = network.next_class(states.reshape(-1, HIDDEN), words.class_of[np.maximum(aim, 0)])[0]
        known = np.flatnonzero((aim >= 0) & (aim < len(words.codes)))
        share[known] += network.within(states.reshape(-1, HIDDEN)[known], aim[known])[0]
        found[t:t + steps] = share.reshape(-1, read.shape[1])
    for s, docs in enumerate(streams):
        lengths = np.array([len(texts[d]) for d in docs])
        model[docs] += _sums(found[:, s], lengths) / np.log(10)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), pa.array([len(t) for t in texts], pa.int64()), pa.array(frequent, pa.int64()),
         pa.array(plain), pa.array(model), pa.array(rare, pa.list_(pa.int64()))],
        ["doc_id", "key", "n_tokens", "n_frequent", "frequent", "model", "rare"])


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[ends] - sums[ends - lengths]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            texts = raw_texts(batch.column(0))
            codes, at, n = np.unique(np.concatenate([*map(tokens, texts)]), return_index=True, return_counts=True)
            spelling = np.concatenate([*map(spellings, texts)])[at]
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(spelling), pa.array(n)], ["code", "spelling", "n"])


def _clusters(company: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """K-means over directions, weighted by the words' counts."""
    unit = company / np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    centres = unit[np.linspace(0, min(len(unit), 4096) - 1, n).astype(int)].copy()
    nearest = np.zeros(len(unit), dtype=np.int64)
    for _ in range(20):
        nearest = (unit @ centres.T).argmax(axis=1)
        for k in range(n):
            mine = nearest == k
            if mine.any():
                middle = (unit[mine] * np.sqrt(counts[mine])[:, None]).sum(axis=0)
                centres[k] = middle / max(np.linalg.norm(middle), 1e-9)
    return nearest


def train(docs: DataFrame, learn_from: Column, text_col: str = "text") -> LanguageModel:
    """Learn from all documents that meet ``learn_from``.

    One pass counts words, one gathers the company of frequent ones, and two train the
    network, each on half of the documents. The network and the list of frequent words
    have a bounded size; the counts of all words stay a table.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.where(learn_from).select(F.col(text_col).alias("text"))
    counts = (texts.mapInArrow(_count, "code bigint, spelling bigint, n bigint").groupBy("code")
              .agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n")).checkpoint())
    rare = np.zeros((SPELLINGS, 3), np.int64)
    for r in counts.groupBy("spelling").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).collect():
        rare[r[0]] = r[1:]
    total, distinct = map(int, rare[:, :2].sum(axis=0))
    top = counts.where("n > 1").orderBy(F.desc("n"), "code").limit(FREQUENT).collect()
    codes, n = np.array([r.code for r in top], np.int64).view(np.uint64), np.array([r.n for r in top], np.int64)
    for r in top:
        rare[r.spelling, :2] -= (r.n, 1)
    order = np.argsort(codes)
    words = Words(codes[order], n[order], np.zeros(len(codes), np.int64), total, distinct, rare)
    if not len(codes):
        return LanguageModel(words, Network.fresh(words, np.zeros((0, COMPANY))).rows, counts.drop("spelling"))
    common = spark.sparkContext.broadcast((words, _anchors(words)))

    def company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places = common.value
        found = np.zeros((len(known.codes), COMPANY), np.float64)
        for part in (p for batch in batches for p in slices(batch)):
            at = [a[there] for a, there in map(known.find, map(tokens, raw_texts(part.column(0))))]
            beside = np.array([places[a].sum(axis=0) for a in at])
            beside /= np.maximum(1.0, np.linalg.norm(beside, axis=1, keepdims=True))
            words_of, every = [len(a) for a in at], np.concatenate(at)
            for k in range(COMPANY):
                found[:, k] += np.bincount(every, np.repeat(beside[:, k], words_of), len(found))
        used = np.flatnonzero(np.abs(found).sum(axis=1))
        for part in range(0, len(used), 8192):
            some = used[part:part + 8192]
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, found[some].T)],
                                             ["word", *(f"c{k}" for k in range(COMPANY))])

    columns = [f"c{k}" for k in range(COMPANY)]
    rows = (texts.mapInArrow(company, "word bigint, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).collect())
    beside = np.zeros((len(words.codes), COMPANY))
    if rows:
        table = np.array(rows, dtype=float)
        beside[table[:, 0].astype(int)] = table[:, 1:]
    beside -= np.average(beside / words.counts[:, None], axis=0, weights=words.counts) * words.counts[:, None] * 0.9
    band = np.searchsorted(BANDS, np.argsort(np.argsort(-words.counts, kind="stable"), kind="stable"), "right")
    classes = band * GROUPS + _clusters(beside, words.counts, min(GROUPS, len(codes)))
    words = Words(words.codes, words.counts, classes, total, distinct, rare)
    weights = Network.fresh(words, beside).rows
    for half in (0, 1):
        weights = _trained(texts.where(F.pmod(F.xxhash64("text"), F.lit(2)) == half), words, weights, 0.01 / (1 + half))
    return LanguageModel(words, weights, counts.drop("spelling"))


def _anchors(words: Words) -> np.ndarray:
    """A random direction for each of the 2000 most frequent words; zero for others."""
    places = np.random.default_rng(9).normal(size=(len(words.codes), COMPANY))
    rank = np.argsort(np.argsort(-words.counts, kind="stable"), kind="stable")
    return places * (rank < 2000)[:, None]


def _trained(texts: DataFrame, words: Words, weights: np.ndarray, rate: float) -> np.ndarray:
    """Train in every task from the same weights; returns the average by number of tokens.

    Rows that a task has not learned about count as unchanged there.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words, weights))
    columns = [f"w{k}" for k in range(Network.WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        network, seen = Network(known, start.copy()), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = [known.read(text) for text in raw_texts(batch.column(0))]
            read, wanted, _ = laid_out(numbers, known.start)
            state = np.zeros((read.shape[1], HIDDEN), np.float32)
            steps = min(8 * WINDOW, max(WINDOW, 1024 // read.shape[1]))
            for t in range(0, len(read), steps):
                state = network.learn(read[t:t + steps], wanted[t:t + steps], state, rate)
            seen += sum(map(len, numbers))
        if seen:
            change = network.rows - start
            at = np.flatnonzero(change.any(axis=1) | (np.arange(len(start)) == known.start))
            change = change[at] * np.float32(seen)
            for part in range(0, len(at), 8192):
                some = slice(part, part + 8192)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[some]), pa.array(np.where(at[some] == known.start, seen, 0)), *map(pa.array, change[some].T.copy())],
                    ["at", "seen", *columns])

    rows = (texts.mapInArrow(learn, "at bigint, seen bigint, " + ", ".join(f"{c} float" for c in columns))
            .groupBy("at").agg(F.sum("seen").alias("seen"), *(F.sum(c).cast("float").alias(c) for c in columns)).toArrow())
    found = weights.copy()
    if rows.num_rows:
        seen = float(np.sum(rows["seen"].to_numpy()))
        found[rows["at"].to_numpy()] += np.stack([rows[c].to_numpy() for c in columns], axis=1) / np.float32(seen)
    return found
