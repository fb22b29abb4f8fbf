"""Collocations of a corpus, counted in independent subtrees of its suffix tree.

Every place in a text starts a suffix, of which the first few words matter. Suffixes are
divided by their first word, or by their first two or three where so many begin alike that
they exceed a memory budget. Prefixes are dealt into groups that fit the budget, and each
group's subtree is built on its own: its suffixes are sorted, runs that begin alike are the
nodes, and the sum of a run's leaves is how often the phrase occurs.

Words are known by 64-bit hashes that include their language until the result is spelled out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import raw_texts, slices, stored, word_codes

DEPTH = 4  # words of the longest phrase
BUDGET = 1_500_000  # suffixes of a group; they take about 190 MB while they are counted
HELD_WORDS = 300_000  # distinct words that a task counts before it hands them on
MIX = np.uint64(0x9E3779B97F4A7C15)
WORD_COLUMNS = [f"w{k}" for k in range(1, DEPTH + 1)]


def _table(border: int) -> bytes:
    """Byte table that lower-cases A-Z and replaces all that ends a piece of text by one byte."""
    ends = set(b".,;:!?") | set(range(0x0A, 0x0E))
    return bytes(border if b in ends else b + 32 if 65 <= b <= 90 else b for b in range(256))


AS_SPACE, AS_DOT = _table(0x20), _table(0x2E)
BORDER = word_codes(b".")[0]


def _mixed(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of two hashes, never zero."""
    found = (a ^ (a >> np.uint64(31))) * MIX + b
    return ((found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)


def _language(lang: str) -> np.uint64:
    return word_codes(b"_" + lang.encode().hex().encode())[0]


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``code`` and ``n`` for every word of ``docs`` (``lang``, ``text``); the empty word counts all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for lang, words in totals.items():
                codes = _mixed(word_codes(b" ".join(words)), _language(lang))
                columns = [[lang] * (len(words) + 1), [*words, b""], [*codes.view(np.int64), 0], [*words.values(), words.total()]]
                kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "word", "code", "n"])
            totals.clear()

        for batch in batches:
            for part in slices(batch):
                for lang, text in zip(part.column(0).to_pylist(), raw_texts(part.column(1)), strict=True):
                    totals.setdefault(lang, Counter()).update(text.translate(AS_SPACE).split())
                if sum(map(len, totals.values())) > HELD_WORDS:
                    yield from handed_on()
        yield from handed_on()

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word binary, code bigint, n bigint")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _suffixes(batches: Iterator[pa.RecordBatch], held: int = 1_000_000) -> Iterator[np.ndarray]:
    """The first words of all suffixes with two words or more, as columns; words beyond a piece's end are 0."""
    border, codes, size = np.array([BORDER]), [], 0

    def columns() -> np.ndarray:
        found = np.concatenate([*codes, np.zeros(DEPTH, np.uint64)])
        rows = np.stack([found[k:len(found) - DEPTH + k] for k in range(DEPTH)])
        rows = rows[:, (rows[0] != 0) & (rows[1] != 0)]
        for k in range(2, DEPTH):
            rows[k, rows[k - 1] == 0] = 0
        return rows

    for batch in batches:
        for part in slices(batch):
            for lang, text in zip(part.column(0).to_pylist(), raw_texts(part.column(1)), strict=True):
                found = word_codes(text.translate(AS_DOT).replace(b".", b" . "))
                codes += [np.where(found == BORDER, np.uint64(0), _mixed(found, _language(lang))), border * np.uint64(0)]
                size += len(found)
                if size >= held:
                    yield columns()
                    codes, size = [], 0
    if codes:
        yield columns()


class Prefixes:
    """Prefixes that too many suffixes may share, by their hashes' buckets at one, two and three words."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.frequent: list[np.ndarray] = []

    def bucket(self, key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(8)) & np.uint64(self.buckets - 1)

    def keys(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each suffix's shortest prefix that is not too frequent, and how many words that has."""
        key, words = rows[0].copy(), np.ones(rows.shape[1], dtype=np.int64)
        for depth, frequent in enumerate(self.frequent, 1):
            more = np.flatnonzero((words == depth) & frequent[self.bucket(key)])
            key[more] = _mixed(key[more], rows[depth, more])
            words[more] += 1
        return key, words


def _too_frequent(docs: DataFrame, words: DataFrame, total: int, most: int) -> Prefixes:
    """Lengthen prefixes until at most ``most`` suffixes share each, or they have ``DEPTH`` words.

    Suffixes are counted by buckets of prefixes, about sixteen for each ``most`` suffixes. All
    prefixes of a bucket that holds too many are lengthened, which is never wrong.
    """
    prefixes = Prefixes(1 << (16 * total // most).bit_length())
    bucket = F.shiftrightunsigned("code", 8).bitwiseAND(prefixes.buckets - 1)
    counts = words.where("code <> 0").select(bucket.alias("bucket"), "n")
    while True:
        found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") > most).select("bucket").collect()
        if not found:
            return prefixes
        frequent = np.zeros(prefixes.buckets, dtype=bool)
        frequent[[r.bucket for r in found]] = True
        prefixes.frequent.append(frequent)
        depth = len(prefixes.frequent) + 1
        if depth == DEPTH:
            return prefixes

        def count(batches: Iterator[pa.RecordBatch], depth: int = depth) -> Iterator[pa.RecordBatch]:
            held = np.zeros(prefixes.buckets, dtype=np.int64)
            for rows in _suffixes(batches):
                key, size = prefixes.keys(rows)
                held += np.bincount(prefixes.bucket(key[size == depth]).astype(np.int64), minlength=len(held))
            buckets = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(held[buckets])], ["bucket", "n"])

        counts = docs.select("lang", "text").mapInArrow(count, "bucket bigint, n bigint")


def _runs(rows: np.ndarray) -> np.ndarray:
    """Where columns begin that differ from the one before."""
    return np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])) if rows.shape[1] else np.zeros(0, np.int64)


def count_phrases(docs: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """``w1`` to ``w4`` (0 beyond the end) and ``n`` for phrases of two words or more that occur ``least`` times or more."""
    total = words.where("code = 0").agg(F.sum("n")).first()[0] or 0
    prefixes = _too_frequent(docs, words, total, max(1, budget // 4))
    groups = 2 * total // budget + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _suffixes(batches):
            group = (_mixed(prefixes.keys(rows)[0], MIX) >> np.uint64(8)) % np.uint64(groups)
            # Equal suffixes become one with a count; two that share a hash by chance stay apart.
            order = np.argsort(_mixed(_mixed(rows[0], rows[1]), _mixed(rows[2], rows[3])))
            order = order[np.argsort(group[order], kind="stable")]
            rows, group = rows[:, order], group[order]
            starts = _runs(rows)
            n = np.diff(np.append(starts, rows.shape[1])).astype(np.uint64)
            rows, group = rows[:, starts], group[starts]
            ends = np.append(_runs(group[None]), len(group))
            blobs = [np.vstack([rows[:, a:b], n[a:b]]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            packed = [pa.compress(b, "zstd", asbytes=True) for b in blobs]
            yield pa.RecordBatch.from_arrays([pa.array(group[ends[:-1]].astype(np.int64)), pa.array([len(b) for b in blobs], pa.int64()),
                                              pa.array(packed, pa.binary())], ["group", "size", "suffixes"])

    def subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint64).reshape(DEPTH + 1, -1)
                 for batch in batches for size, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        rows = np.hstack(parts)
        del parts
        rows = rows[:, np.lexsort(rows[DEPTH - 1::-1])]
        words_in_prefix = prefixes.keys(rows)[1]
        for depth in range(2, DEPTH + 1):
            starts = _runs(rows[:depth])
            n = np.add.reduceat(rows[DEPTH], starts).astype(np.int64)
            # A node above the group's prefix has leaves in other groups too.
            kept = (rows[depth - 1, starts] != 0) & ((n >= least) | (words_in_prefix[starts] > depth))
            starts, found = starts[kept], np.zeros((DEPTH, int(kept.sum())), np.uint64)
            found[:depth] = rows[:depth, starts]
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.view(np.int64)), pa.array(n[kept])], [*WORD_COLUMNS, "n"])

    kind = ", ".join(f"{c} bigint" for c in [*WORD_COLUMNS, "n"])
    dealt = docs.select("lang", "text").mapInArrow(deal, "group bigint, size bigint, suffixes binary")
    return dealt.groupBy("group").applyInArrow(subtree, kind).groupBy(*WORD_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(first: Column | int, size: Column | int) -> Column:
    """Some of a phrase's words, as a list that other phrases are joined with."""
    return F.slice("words", first, size)


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000,
                 covered_percent: int = 80, budget: int = BUDGET) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how firmly they hold together.

    A phrase is as firm as its weakest cut into a first part and a rest: two million times its
    count ``a``, divided by the counts ``l`` and ``r`` of both parts together, rounded down. Phrases
    occur ``least`` times or more, within pieces of text between punctuation marks and line ends.
    Those are left out of which at least ``covered_percent`` % of occurrences lie in one longer
    phrase. ``n`` counts all words of the language; a null language is ``und``. Null texts are empty.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(count_words(docs).where((F.col("n") >= least) | (F.col("code") == 0)), "words")
    counted = count_phrases(docs, words, least, budget)
    phrases = stored(counted.select(F.filter(F.array(*WORD_COLUMNS), lambda w: w != 0).alias("words"), F.col("n").alias("a")), "phrases")
    parts = phrases.union(words.where("code <> 0").select(F.array("code"), "n"))

    longer = phrases.where(F.size("words") > 2).select("a", F.explode(F.array(_part(1, F.size("words") - 1), _part(2, DEPTH))).alias("words"))
    covered = longer.groupBy("words").agg(F.max("a").alias("most"))
    firm = phrases.join(covered, "words", "left").where(F.coalesce(100 * F.col("most") < covered_percent * F.col("a"), F.lit(True)))

    cuts = firm.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    for side, part in (("l", _part(1, F.col("cut"))), ("r", _part(F.col("cut") + 1, DEPTH))):
        cuts = cuts.withColumn("part", part).join(parts.select(F.col("words").alias("part"), F.col("a").alias(side)), "part").drop("part")
    score = F.expr("cast(2000000 as decimal(38, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(20, 0)) + r)").cast("bigint")
    weakest = cuts.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    scored = weakest.select("words", "a", "weakest.*").join(words.select(F.element_at(F.array("code"), 1).alias("code"), "lang"),
                                                            F.col("words")[0] == F.col("code")).drop("code", "cut")
    return _best(stored(scored, "scored"), words, top)


def _best(scored: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language, spelled out. Parts of a language are ranked before the whole."""
    order = [F.desc("score"), F.desc("a")]
    by_part, whole = Window.partitionBy("lang", "part"), Window.partitionBy("lang")
    ranked = scored.withColumn("part", F.pmod(F.hash("words"), F.lit(64))).withColumn("rank", F.rank().over(by_part.orderBy(*order)))
    near_top = stored(ranked.where(F.col("rank") <= top).drop("rank"), "near_top")  # with all that tie with the last one
    spelled = (near_top.select("words", F.posexplode("words").alias("at", "code")).join(words.select("code", "word"), "code")
               .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("words", F.array_join(F.transform("spelled", lambda s: s.word.cast("string")), " ").alias("phrase")))
    found = near_top.join(spelled, "words")
    for window in (by_part, whole):
        found = found.withColumn("rank", F.row_number().over(window.orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    totals = words.where("code = 0").select("lang", F.col("n").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
