"""Removal of passages that repeat across documents, found by recompression.

Recompression gives equal stretches of text equal names. Runs of one word become one
symbol; then neighbours are joined into pairs, round by round. Whether two symbols are
joined depends on their names alone, so the inside of a repeated passage is named alike
in every document, whatever stands around it. At last each symbol that is smaller than
both neighbours is joined with them. Names are hashes, so all tasks agree on them.

For each high-level symbol the parser knows the words that it depends on. If a window of
words holds them all, every copy of that window has the symbol. So a window can only
repeat if its symbols do, and few symbols have to be compared: Spark finds the symbols
that more than one document has, and only the windows around them are compared in full.
The rare windows that hold no whole symbol are always compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import raw_texts, slices, small_enough, stored, word_codes

PAIR_ROUNDS = 1
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32)) ^ np.uint64(seed)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Parse:
    """Symbols of several documents laid end to end, and the windows that they cover."""

    def __init__(self, texts: list[bytes], size: int):
        self.size = size
        words = [word_codes(t) for t in texts]
        self.counts = np.array([len(w) for w in words], dtype=np.int64)
        # A code of its own ends each document, so nothing repeats across a border.
        ends = mixed(np.arange(1, len(words) + 1, dtype=np.uint64), 0x5BD1E995)
        self.codes = np.concatenate([x for w, e in zip(words, ends, strict=True) for x in (w, [e])]).astype(np.uint64)
        self.firsts = np.cumsum(self.counts + 1) - self.counts - 1
        names, low, high = self._runs()
        for k in range(PAIR_ROUNDS):
            names, low, high = _pairs(names, low, high, k + 1)
        self.names, self.low, self.high = _peaks(names, low, high)
        short = self.high - self.low < size
        self.names, self.low, self.high = self.names[short], self.low[short], self.high[short]
        self.doc = np.searchsorted(self.firsts, self.low, "right") - 1

    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of a word as one symbol each; they depend on the words next to them."""
        starts = np.flatnonzero(np.concatenate([[True], self.codes[1:] != self.codes[:-1]]))
        lengths = np.diff(np.concatenate([starts, [len(self.codes)]]))
        return mixed(self.codes[starts] + lengths.astype(np.uint64) * STEP), starts - 1, starts + lengths

    def windows(self, symbols: np.ndarray) -> np.ndarray:
        """First words of the windows that hold no symbol but the given ones.

        A window that repeats has all its symbols repeated.
        """
        inside = np.zeros(len(self.codes) + 1, dtype=bool)
        for first, n in zip(self.firsts, self.counts, strict=True):
            inside[first:first + max(0, n - self.size + 1)] = True
        return np.flatnonzero(inside[:-1] & ~self._holding(~symbols)[:len(self.codes)])

    def _holding(self, symbols: np.ndarray) -> np.ndarray:
        change = np.zeros(len(self.codes) + 2, dtype=np.int64)
        np.add.at(change, np.maximum(0, self.high[symbols] - self.size + 1), 1)
        np.add.at(change, self.low[symbols] + 1, -1)
        return np.cumsum(change)[:-1] > 0

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(starts), dtype=np.uint64)
        for k in range(self.size):
            total = mixed(total) * STEP + self.codes[starts + k]
        return mixed(total)


def _pairs(names: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Join each left-sided symbol with a right-sided one after it.

    A symbol's side is a bit of its hash. Left-sided symbols can only be joined to the
    right and right-sided ones to the left, so one that stays alone depends on that
    neighbour only.
    """
    right = (mixed(names, seed) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), dtype=bool)
    joins[:-1] = ~right[:-1] & right[1:]
    joined = np.concatenate([[False], joins[:-1]])
    after, before = np.minimum(np.arange(len(names)) + 1, len(names) - 1), np.maximum(np.arange(len(names)) - 1, 0)
    new = np.where(joins, mixed(names * STEP + names[after], seed + 100), names)
    new_low = np.where(right, np.minimum(low, low[before]), low)
    new_high = np.where(~right, np.maximum(high, high[after]), high)
    return new[~joined], new_low[~joined], new_high[~joined]


def _peaks(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join each symbol that is smaller than both neighbours with them."""
    if len(names) < 3:
        return names[:0], low[:0], high[:0]
    order = mixed(names, 77)
    at = np.flatnonzero((order[1:-1] < order[:-2]) & (order[1:-1] < order[2:])) + 1
    joined = mixed((mixed(names[at - 1] * STEP + names[at])) * STEP + names[at + 1])
    return (joined, np.minimum(np.minimum(low[at - 1], low[at]), low[at + 1]),
            np.maximum(np.maximum(high[at - 1], high[at]), high[at + 1]))


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], [*columns])


def _covered(firsts: pa.Array, size: int) -> pa.Array:
    """Ranges of words inside the windows that start at the given words."""
    out = []
    for starts in firsts:
        at = np.sort(starts.values.to_numpy())
        new = np.flatnonzero(np.concatenate([[True], np.diff(at) > size]))
        last = np.concatenate([new[1:], [len(at)]]) - 1
        out.append(np.stack([at[new], at[last] + size], axis=1).ravel())
    return pa.array(out, type=pa.list_(pa.int32()))


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text without the words in its ranges, with word counts and a hash."""
    out = []
    for text, gone in zip(raw_texts(texts), ranges.to_pylist(), strict=True):
        words = text.split()
        n, at, kept = len(words), 0, []
        for first, end in zip((gone or [])[::2], (gone or [])[1::2], strict=True):
            kept += words[at:first]
            at = end
        kept += words[at:]
        joined = b" ".join(kept)
        out.append({"n_words": n, "n_removed": n - len(kept), "text": joined.decode("utf-8", "replace"),
                    "kept_sha256": hashlib.sha256(joined).hexdigest()})
    return pa.array(out, type=pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()),
                                         ("kept_sha256", pa.string())]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13,
                    broadcast_symbols: int = 4_000_000, broadcast_docs: int = 400_000) -> DataFrame:
    """Remove each word inside a window of ``size`` words that a document with a smaller id has too.

    Windows are judged on the input. Returns per row ``doc_id``, ``n_words``, ``n_removed``,
    ``text`` (the kept words joined by single spaces) and its hash ``kept_sha256``. Null
    texts have no words. Documents without an id stay whole and are nobody's source.

    Repeated symbols are broadcast if they are at most ``broadcast_symbols`` (32 MB), and
    the ranges to remove if they concern at most ``broadcast_docs`` documents. Beyond that
    both are joined to the documents by a shuffle, with the same results.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    known = rows.where("doc_id is not null").select("doc_id", "key", "text")

    def symbols(owner: int):
        def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    parse = Parse(raw_texts(part.column(2)), size)
                    yield _batch({"symbol": parse.names.view(np.int64),
                                  "owner": part.column(owner).to_numpy(zero_copy_only=False)[parse.doc]})

        return known.mapInArrow(parsed, "symbol bigint, owner bigint")

    common = stored(symbols(0).groupBy("symbol").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
                    .where("low < high").select("symbol"), "symbols")
    if common.count() <= broadcast_symbols:
        everywhere = context.broadcast(np.sort(np.array([r.symbol for r in common.toLocalIterator()], dtype=np.int64)))
        candidates = known.withColumn("symbols", F.lit(None).cast("array<bigint>"))
    else:
        everywhere = None
        of_doc = symbols(1).join(common, "symbol").groupBy(F.col("owner").alias("key")).agg(F.collect_set("symbol").alias("symbols"))
        candidates = known.join(of_doc, "key", "left").select("doc_id", "key", "text", "symbols")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                parse = Parse(raw_texts(part.column(2)), size)
                ids, keys = (part.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                names = parse.names.view(np.int64)
                if everywhere is not None:
                    at = np.searchsorted(everywhere.value, names)
                    shared = np.append(everywhere.value, 0)[at] == names
                    shared &= at < len(everywhere.value)
                else:
                    shared = np.zeros(len(names), dtype=bool)
                    for doc, found in enumerate(part.column(3)):
                        if found.is_valid:
                            mine = slice(*np.searchsorted(parse.doc, [doc, doc + 1]))
                            shared[mine] = np.isin(names[mine], found.values.to_numpy())
                starts = parse.windows(shared)
                doc = np.searchsorted(parse.firsts, starts, "right") - 1
                yield _batch({"window": parse.hashes(starts).view(np.int64), "doc_id": ids[doc], "key": keys[doc],
                              "first": (starts - parse.firsts[doc]).astype(np.int32)})

    found = stored(candidates.mapInArrow(windows, "window bigint, doc_id bigint, key bigint, first int"), "windows")
    sources = (found.groupBy("window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("high"))
               .where("source < high").select("window", "source"))
    ranges = F.arrow_udf(lambda firsts: _covered(firsts, size), "array<int>")
    repeats = stored(found.join(sources, "window").where("doc_id > source").groupBy("key")
                     .agg(F.collect_set("first").alias("firsts")).select("key", ranges("firsts").alias("ranges")), "ranges")
    result = F.arrow_udf(_without, "struct<n_words:bigint,n_removed:bigint,text:string,kept_sha256:string>")
    return (rows.join(small_enough(repeats, broadcast_docs), "key", "left")
            .select("doc_id", result("text", "ranges").alias("r")).select("doc_id", "r.*"))
