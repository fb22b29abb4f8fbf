"""Packs documents into sequences of one length, each next to documents about similar things.

Documents are brought into the order of their most telling terms and cut into shards, so
that related ones meet in one shard whatever its task. Each shard gets an inverted index
with BM25 weights. A window is begun by one document and filled with those of its unused
neighbours that score best; a document that does not fit is cut and begins the next window.
Windows are therefore always full. Terms are token ids, whose number the vocabulary bounds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import slices, stored
from shoplens.llm.token_files import tokens_of

QUERY_TERMS = 32  # heaviest terms of a document that its neighbours are sought by
FIRST_NEIGHBOURS = 16  # sorted before the others
SATURATION, LENGTH_SHARE = 1.2, 0.75  # k1 and b of BM25
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _unique_terms(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, term and count of each distinct term of each document, in that order."""
    bits = 8 * ids.itemsize
    kind = np.uint32 if bits == 16 and len(lengths) <= 1 << 16 else np.uint64
    docs = np.repeat(np.arange(len(lengths), dtype=kind) << kind(bits), lengths)
    keys = np.sort(docs | ids)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, n = keys[starts], np.diff(np.append(starts, len(keys)))
    return (keys >> kind(bits)).astype(np.int64), (keys & kind((1 << bits) - 1)).astype(np.int64), n


def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch, and how many each document has."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), kind), np.array([len(p) // kind.itemsize for p in packed], dtype=np.int64)


class Weights:
    """BM25 weights from the number of documents that hold each term."""

    def __init__(self, frequencies: np.ndarray, docs: int, tokens: int):
        self.idf = np.log(1 + (docs - frequencies + 0.5) / (frequencies + 0.5))
        self.mean_length = tokens / max(docs, 1)

    def of(self, docs: np.ndarray, terms: np.ndarray, n: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / self.mean_length)
        return self.idf[terms] * n * (SATURATION + 1) / (n + norm[docs])


class Shard:
    """An inverted index over some documents, from which each is taken once."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, weights: Weights):
        docs, terms, n = _unique_terms(ids, lengths)
        weight = weights.of(docs, terms, n, lengths)
        self.size, self.unused, self.next = len(lengths), np.ones(len(lengths), dtype=bool), 0
        ends = np.searchsorted(docs, np.arange(self.size + 1))
        self.queries = []
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            top = slice(None) if b - a <= QUERY_TERMS else np.argpartition(-weight[a:b], QUERY_TERMS)[:QUERY_TERMS]
            self.queries.append(terms[a:b][top])
        order = np.argsort(terms, kind="stable")
        self.docs, self.weight = docs[order], weight[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights.idf) + 1))

    def neighbours(self, doc: int) -> Iterator[int]:
        """Unused documents that share heavy terms with one, best first; each is used when it is returned."""
        found = [slice(self.ends[t], self.ends[t + 1]) for t in self.queries[doc]]
        scores = np.bincount(np.concatenate([self.docs[f] for f in found]), np.concatenate([self.weight[f] for f in found]), self.size)
        scores[~self.unused] = 0
        found = np.flatnonzero(scores)
        if len(found) > FIRST_NEIGHBOURS:  # a window seldom needs more of them
            found = found[np.argpartition(-scores[found], FIRST_NEIGHBOURS)]
        for some in (found[:FIRST_NEIGHBOURS], found[FIRST_NEIGHBOURS:]):
            for near in some[np.argsort(-scores[some])].tolist():
                self.unused[near] = False
                yield near

    def any_unused(self) -> int | None:
        """The next document in order."""
        while self.next < self.size and not self.unused[self.next]:
            self.next += 1
        if self.next == self.size:
            return None
        self.unused[self.next] = False
        return self.next


def _cut(length: int, room: int, window: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and offset of the pieces of a document that begins with some room left."""
    start = 0
    while start < length:
        size = min(room, length - start)
        yield start, size, window - room
        start, room = start + size, room - size or window


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", shard_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens`` (with the ``end`` id that follows each document), ``sequence_id``, ``offset``
    there, and ``ids`` as little-endian 32-bit integers. Null and empty texts are the ``end`` id
    alone. Rows with equal or null ids are documents of their own. Each task ends with less than a
    window of tokens, which become sequences with a power of two of tokens, so nothing is padded.
    ``window`` must be a power of two.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    spec, size = spark.sparkContext.broadcast(text), max(end, *json.loads(text)["model"]["vocab"].values()) + 1
    kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                packed = tokens_of(spec.value).encode([t or "" for t in part.column(1).to_pylist()], end)
                if kind.itemsize == 2:
                    packed = [np.frombuffer(p, "<u4").astype(kind).tobytes() for p in packed]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    tokens = stored(rows.mapInArrow(tokenise, "doc_id bigint, ids binary"), "token_ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size + 2, dtype=np.int64)  # documents with each term, documents, tokens
        for batch in batches:
            for part in slices(batch):
                ids, lengths = _ids(part.column(0), kind)
                held[:size] += np.bincount(_unique_terms(ids, lengths)[1], minlength=size)
                held[size:] += len(lengths), len(ids)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], ["term", "n"])

    totals = np.zeros(size + 2, dtype=np.int64)
    for r in tokens.select("ids").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[r.term] = r.n
    weights = spark.sparkContext.broadcast(Weights(totals[:size], *totals[size:].tolist()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The two heaviest terms of each document."""
        for batch in batches:
            for part in slices(batch):
                ids, lengths = _ids(part.column(1), kind)
                numbers, terms, n = _unique_terms(ids, lengths)
                order = np.lexsort((-weights.value.of(numbers, terms, n, lengths), numbers))
                first = np.searchsorted(numbers, np.arange(len(lengths)))  # each document has its end id at least
                second = np.minimum(first + 1, np.append(first[1:], len(numbers)) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(terms[order[first]]), pa.array(terms[order[second]]), *part.columns],
                                                 ["first", "second", "doc_id", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, room = TaskContext.get().partitionId() << 33, window
        last: list[tuple] = []  # pieces of the window that is not full yet

        def written(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces, strict=True), kinds, strict=True)], names)

        kinds, names = [pa.int64()] * 6 + [pa.binary()], [c.split()[0] for c in PIECES.split(", ")]
        for doc_ids, ids, lengths in _shards(batches, kind, shard_tokens):
            starts, shard, near = np.cumsum(lengths) - lengths, Shard(ids, lengths, weights.value), iter(())
            while True:
                doc = next(near, None)
                begins = doc is None  # no document shares a term with the one that began the window
                if begins and (doc := shard.any_unused()) is None:
                    break
                for start, length, offset in _cut(int(lengths[doc]), room, window):
                    at = starts[doc] + start
                    last.append((doc_ids[doc], start, length, int(lengths[doc]), sequence, offset, ids[at:at + length].astype("<u4").tobytes()))
                    room -= length
                    if not room:
                        yield written(last)
                        last, room, sequence = [], window, sequence + 1
                if begins or len(last) < 2:
                    near = shard.neighbours(doc)
        if last:
            yield written([*_by_powers(last, window - room, sequence)])

    by_terms = tokens.mapInArrow(describe, "first bigint, second bigint, doc_id bigint, ids binary")
    order = ["first", "second", "doc_id", "ids"]
    return by_terms.repartitionByRange(*order[:3]).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(pack, PIECES)


def _shards(batches: Iterator[pa.RecordBatch], kind: np.dtype, most: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Document ids, token ids and lengths of consecutive documents with about ``most`` tokens together."""
    docs, parts, held = [], [], 0
    for batch in batches:
        for part in slices(batch, 128):
            docs += part.column(0).to_pylist()
            parts.append(_ids(part.column(1), kind))
            held += len(parts[-1][0])
            if held >= most:
                yield docs, *map(np.concatenate, zip(*parts, strict=True))
                docs, parts, held = [], [], 0
    if parts:
        yield docs, *map(np.concatenate, zip(*parts, strict=True))


def _by_powers(pieces: list[tuple], total: int, sequence: int) -> Iterator[tuple]:
    """Deal the pieces of an unfinished window to sequences whose lengths are powers of two, the longest first."""
    room = size = 1 << (total.bit_length() - 1)
    for doc_id, start, length, doc_tokens, _, _, ids in pieces:
        at = 0
        while at < length:
            some = min(room, length - at)
            yield doc_id, start + at, some, doc_tokens, sequence, size - room, ids[4 * at:4 * (at + some)]
            at, room, total = at + some, room - some, total - some
            if not room and total:
                sequence, room = sequence + 1, 1 << (total.bit_length() - 1)
                size = room
