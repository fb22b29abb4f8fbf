"""Find passages of evaluation items in training documents.

Items are cut into windows of consecutive normalised words, which are broadcast as a
hash set. Each task slides the same windows over its documents, looks them up and
compares the words of every hit. An evaluation set beyond ``block_bytes`` of text is
split by item into blocks that are broadcast one after another, so a broadcast stays
bounded whatever the size of the set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import lower_table, raw_texts, slices

#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
WORD_BYTES = lower_table(lambda b: b >= 128 or chr(b).isalnum())

STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text in UTF-8."""
    return text.translate(WORD_BYTES).split()


def _codes(n: int) -> np.ndarray:
    """A fixed pseudo-random 64-bit code for each word number."""
    x = np.arange(1, n + 1, dtype=np.uint64) * STEP
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Windows:
    """The windows of one block of items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        by_words: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for at in range(max(1, len(ids) - size + 1) if ids else 0):
                by_words[tuple(ids[at:at + size])].add(item)
        self.codes = np.concatenate([np.zeros(1, np.uint64), _codes(len(self.vocabulary))])
        self.items = {w: sorted(i) for w, i in by_words.items()}
        self.hashes = {}
        for n in sorted({len(w) for w in self.items}):
            ids = np.array([w for w in self.items if len(w) == n], dtype=np.int64).ravel()
            self.hashes[n] = np.unique(self.hash(ids, np.arange(0, len(ids), n), n))

    def hash(self, ids: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
        """Hash of the ``n`` word numbers from each start."""
        total = np.zeros(len(starts), dtype=np.uint64)
        for k in range(n):
            total = total * STEP + self.codes[ids[starts + k]]
        return total

    def find(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the hit word ranges, and the items found."""
        split = [words(t) for t in texts]
        counts = [len(w) for w in split]
        found = [(n, [], set()) for n in counts]
        # A zero between documents ends every window, as a word of no item does.
        ids = np.fromiter((i for w in split for i in (*map(self.vocabulary.get, w, repeat(0)), 0)),
                          dtype=np.int64, count=sum(counts) + len(counts))
        firsts = np.concatenate([[0], np.cumsum(np.array(counts) + 1)])
        unknown = np.flatnonzero(ids == 0)
        known = np.diff(np.concatenate([[-1], unknown])) - 1
        ends = unknown[known > 0]
        known = known[known > 0]
        for n, hashes in self.hashes.items():
            runs = known >= n
            room = known[runs] - n + 1
            if not len(room):
                continue
            starts = np.repeat(ends[runs] - known[runs] - np.cumsum(room) + room, room) + np.arange(room.sum())
            hit = starts[np.isin(self.hash(ids, starts, n), hashes)]
            for at, doc in zip(hit.tolist(), (np.searchsorted(firsts, hit, "right") - 1).tolist(), strict=True):
                if items := self.items.get(tuple(ids[at:at + n].tolist())):
                    found[doc][1].append((at - int(firsts[doc]), at - int(firsts[doc]) + n))
                    found[doc][2].update(items)
        return [(n, merged(ranges), items) for n, ranges, items in found]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


FOUND = "struct<n_words:bigint,ranges:array<struct<first:bigint,end:bigint>>,items:array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()),
                         ("ranges", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                         ("items", pa.list_(pa.string()))])


def _blocks(items: DataFrame, item_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of about ``block_bytes`` of text each; one empty block if there are none."""
    rows = items.select(F.col(item_col).cast("string").alias("item"),
                        F.col(text_col).cast("binary").alias("text")).where("item is not null and text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // block_bytes) or 1
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("item"), F.lit(n)) == k)
        yield [(r.item, bytes(r.text)) for r in block.collect()]


def benchmark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", size: int = 10, block_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: ``n_words``, the hit word ``ranges``
    (end exclusive, without overlaps) and the ``items`` found, as sorted strings.

    A window has ``size`` words; an item with fewer words is one window. A null or
    empty text has no words and no hits; items without an id or words are never found.
    Repeated documents and items count like single ones. All other columns are kept;
    one already named ``benchmark_hits`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    for k, block in enumerate(_blocks(items, item_col, item_text_col, block_bytes)):
        windows = context.broadcast(Windows(block, size))
        if k:
            # Cut the plan between blocks, so that no task holds two of them.
            docs = docs.checkpoint()
            docs = docs.withColumn("benchmark_hits", _finder(windows)(F.col(text_col), F.col("benchmark_hits")))
        else:
            docs = docs.withColumn("benchmark_hits", _finder(windows)(F.col(text_col)))
    return docs


def _finder(windows):
    """A function of a text column, and of the hits of earlier blocks if there are any."""
    def find(texts: pa.Array, *earlier: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts):
            rows += windows.value.find(raw_texts(part))
        for before in earlier:
            rows = [(n, merged(ranges + [(r["first"], r["end"]) for r in old["ranges"]]), items | {*old["items"]})
                    for (n, ranges, items), old in zip(rows, before.to_pylist(), strict=True)]
        return pa.array([{"n_words": n, "ranges": [{"first": a, "end": b} for a, b in ranges],
                          "items": sorted(items)} for n, ranges, items in rows],
                        type=FOUND_ARROW)

    return F.arrow_udf(find, FOUND)
