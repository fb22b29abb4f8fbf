"""I-Match fingerprints with randomised lexicon subsets.

A document is reduced to the terms whose document frequency lies in a band: too common
terms say nothing, too rare ones are mostly noise. Its distinct band terms are sorted and
hashed once per lexicon subset, so a document that differs in a few terms still agrees
in the subsets that hold none of them. Subsets are cells of random partitions of the
lexicon. Their density follows the document's size, so that a subset holds about one of
its terms; the share of equal hashes then estimates how much two documents have in common.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import lower_table, raw_texts, slices, word_codes

SUBSETS = 64
TOGETHER = 128  # texts whose fingerprints are taken at once
TERM_BYTES = lower_table(lambda b: b >= 128 or chr(b).isalnum())


class Lexicon:
    """Hashes of the terms in the band, as a sorted array."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)

    def band_terms(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the texts' distinct band terms one after the other, and how many each text has.

        A text without a term in the band has all its terms.
        """
        found = [term_hashes(text) for text in texts]
        terms, sizes = np.concatenate([np.zeros(0, np.uint64), *found]), np.array([len(f) for f in found], np.int64)
        if not len(self.hashes):
            return terms, sizes
        text_of = np.repeat(np.arange(len(texts)), sizes)
        inside = self.hashes[np.minimum(np.searchsorted(self.hashes, terms), len(self.hashes) - 1)] == terms
        inside |= (np.bincount(text_of[inside], minlength=len(texts)) == 0)[text_of]
        return terms[inside], np.bincount(text_of[inside], minlength=len(texts))

    def fingerprints(self, texts: list[bytes]) -> list[str]:
        """``level:hashes`` of each text for two neighbouring subset densities, joined by ``|``."""
        terms, sizes = self.band_terms(texts)
        text_of = np.repeat(np.arange(len(texts)), sizes)
        levels = np.array([max(0, round(math.log2(max(1, n)))) for n in sizes.tolist()], np.int64)
        marks: list[list[str]] = [[] for _ in texts]
        for level in sorted({*levels.tolist(), *(levels + 1).tolist()}):
            wanted = (levels == level) | (levels + 1 == level)
            mine, place = wanted[text_of], np.cumsum(wanted) - 1
            hashes = _subset_hashes(terms[mine], place[text_of[mine]], int(wanted.sum()), level)
            for i, found in zip(np.flatnonzero(wanted).tolist(), hashes, strict=True):
                marks[i].append(f"{level}:{found}")
        return ["|".join(m) for m in marks]


def term_hashes(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct terms."""
    return np.unique(word_codes(text.translate(TERM_BYTES)))


def _mixed(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _subset_hashes(terms: np.ndarray, text_of: np.ndarray, texts: int, level: int) -> list[str]:
    """For each text four hex digits for each of 64 subsets that hold one term in ``2 ** level``."""
    cells = 1 << level
    out = np.zeros(texts * SUBSETS, dtype=np.uint64)
    for k in range(max(1, SUBSETS // cells)):
        cell = _mixed(terms, level * SUBSETS + k + 1) & np.uint64(cells - 1)
        inside = np.flatnonzero(cell < SUBSETS)
        # A text's terms are distinct, so adding their codes hashes the set.
        np.add.at(out, text_of[inside] * SUBSETS + (cell[inside].astype(np.int64) + k * cells) % SUBSETS,
                  _mixed(terms[inside], 7) | np.uint64(1))
    digits = np.where(out == 0, 0, _mixed(out, 3) % np.uint64(65535) + np.uint64(1)).astype(">u2").tobytes().hex()
    return [digits[at:at + 4 * SUBSETS] for at in range(0, len(digits), 4 * SUBSETS)]


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the subsets that hold a term of either document, from 0 to 1.

    It is read at the sparsest density that both fingerprints have; documents without one
    in common differ too much in size to be alike.
    """
    if a == b:
        return 1.0
    both = [dict(part.split(":") for part in x.split("|")) for x in (a, b)]
    levels = both[0].keys() & both[1].keys()
    if not levels:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(f[max(levels, key=int)]), ">u2") for f in both)
    filled = (x > 0) | (y > 0)
    return float((x == y)[filled].mean()) if filled.any() else 0.0


def document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``term`` (its 64-bit hash) and ``n``, the number of documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_hashes(t) for part in slices(batch.column(0)) for t in raw_texts(part)]
            terms, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    return docs.select(text_col).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, text_col: str = "text", lowest: float = 0.0002, highest: float = 0.1) -> Lexicon:
    """Terms that occur in ``lowest`` to ``highest`` of all documents, and in two at least.

    Frequencies are counted over every document. The lexicon is bounded: at most
    (mean distinct terms a document) / ``lowest`` terms can reach the lower limit.
    """
    total = docs.count()
    band = F.col("n").between(max(2.0, lowest * total), max(2.0, highest * total))
    rows = document_frequencies(docs, text_col).where(band).select("term").collect()
    return Lexicon(np.array([r.term for r in rows], dtype=np.int64).view(np.uint64))


def fingerprints(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``fingerprint``; equal texts have equal ones, null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def make(texts: pa.Array) -> pa.Array:
        return pa.array([mark for part in slices(texts, TOGETHER) for mark in shared.value.fingerprints(raw_texts(part))],
                        type=pa.string())

    return docs.withColumn("fingerprint", F.arrow_udf(make, "string")(F.col(text_col)))


def _with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in ranges of descending id, each range with the document that comes after it.

    Columns: ``range``, ``doc_id``, ``text``, and ``extra``, which marks that added
    document. After the last range comes the first one. Documents without an id are last.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = 2 * max(2, docs.rdd.getNumPartitions())
    cuts = np.unique(rows.select("doc_id").approxQuantile("doc_id", [k / n for k in range(1, n)], 0.2 / n))

    def place(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(cuts, ids.fill_null(0).to_numpy(zero_copy_only=False), "right")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(cuts), len(cuts) - found), type=pa.int32())

    rows = rows.withColumn("range", F.arrow_udf(place, "int")("doc_id"))
    tops = rows.groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy("range").collect()
    if not tops:
        return rows.withColumn("extra", F.lit(False))
    wanted = docs.sparkSession.createDataFrame(
        [(top.doc_id, tops[i - 1].range) for i, top in enumerate(tops)], "top bigint, before int")
    heads = (rows.join(F.broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("top")))
             .groupBy("before", "doc_id").agg(F.min("text").alias("text")))
    return (rows.select("range", "doc_id", "text", F.lit(False).alias("extra"))
            .union(heads.select("before", "doc_id", "text", F.lit(True))))


def edit_resistance(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the fingerprint of each document survives an edit, and how it tells documents apart.

    The edit replaces the last third of a text by as much of the beginning of the next
    document in descending order of id (after the last comes the first). Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the
    likeness of the document's fingerprint to the edited text's (``near_edited``) and to
    the next document's (``near_next``). Documents that share an id are ordered by text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the document before, which waits for its successor
        for batch in batches:
            for part in slices(batch, TOGETHER):
                rows, pairs = list(zip(*(c.to_pylist() for c in part.columns), strict=True)), []
                for (at, doc, text, extra), mark in zip(rows, shared.value.fingerprints([r[2].encode() for r in rows]), strict=True):
                    if before is not None and before[0] == at:
                        third = len(before[2]) // 3
                        pairs.append((*before[1:], mark, (before[2][:len(before[2]) - third] + text[:third]).encode()))
                    before = None if extra else (at, doc, text, mark)
                edited_marks = shared.value.fingerprints([p[-1] for p in pairs])
                out = [(doc, len(text), hashlib.sha256(edited).hexdigest(), mark, edited_mark,
                        likeness(mark, edited_mark), likeness(mark, next_mark))
                       for (doc, text, mark, next_mark, edited), edited_mark in zip(pairs, edited_marks, strict=True)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=t) for c, t in zip(zip(*out, strict=True), (
                            pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2), strict=True)], names)

    return (_with_successors(docs, id_col, text_col).repartition("range")
            .sortWithinPartitions("range", "extra", F.col("doc_id").desc_nulls_last(), "text")
            .mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
