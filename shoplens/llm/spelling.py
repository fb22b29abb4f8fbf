"""Spelling variants of a corpus's words, found by walking a trie in Spark.

The trie is a table of edges. A frontier of states (word, position, node, edits) is joined
with the edges of one level after another: a state follows the edge of its next letter, and
one that has no edit yet may also replace or insert a letter. A state that ends on a word
with one edit has found a neighbour; deleted letters are insertions seen from the other word.

One edit leaves the first or the second half of a word as it is. Each word therefore starts
at the node of its first half and, spelled backwards in the same trie, at that of its
second half, so that no state branches near the root, where nodes have very many words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import BASE, slices, stored

LEVELS = 60  # letters of a word that the trie holds
AHEAD = 3  # letters that a state looks ahead before it follows an edge
END = "$" * AHEAD
HELD_WORDS = 500_000  # distinct words that a task counts before it hands them on


def _letters() -> bytes:
    """Latin-1 table that lower-cases A-Z, keeps a-z and U+00C0 to U+00FF and blanks the rest."""
    return bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


LETTERS = _letters()


def slipped(word: bytes, before: int, one_in: int) -> bytes:
    """The word (in Latin-1), without one letter if the checksum of id and word is a multiple of ``one_in``."""
    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), before)
    if check % one_in:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6, least: int = 5,
                slip_one_in: int | None = None) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters that occur ``least`` times or more.

    Only A-Z are lower-cased. Null texts have no words. With ``slip_one_in``, about one of so many
    words of a document loses a letter, the same one in each run: a repeatable source of
    misspellings. A null id counts as an empty one there.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in totals], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(totals.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    words = Counter((text or "").encode("latin-1", "replace").translate(LETTERS).split())
                    if slip_one_in:
                        before = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                        for word, n in words.items():
                            word = slipped(word, before, slip_one_in)
                            if len(word) >= shortest:
                                totals[word] += n
                    else:
                        for word, n in words.items():
                            if len(word) >= shortest:
                                totals[word] += n
                if len(totals) >= HELD_WORDS:
                    yield handed_on()
                    totals.clear()
        yield handed_on()

    return (docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _ahead(at: Column) -> Column:
    """The next letters of a spelling from a position on, filled up with end marks."""
    return F.substring("spelling", at + 1, F.lit(AHEAD))


def _edges(spelled: DataFrame, shallowest: int) -> DataFrame:
    """Trie edges below a level, from ``node`` to ``child``, with what can ``follow`` there, end marks included.

    ``level`` is the length of ``node``."""
    depths = F.sequence(F.lit(shallowest + 1), F.length("spelling") - AHEAD)
    below = spelled.select("spelling", F.explode(depths).alias("depth")).select(
        F.substring("spelling", F.lit(1), F.col("depth")).alias("child"), _ahead(F.col("depth")).alias("follow"))
    children = below.groupBy("child").agg(F.array_join(F.collect_set("follow"), " ").alias("follow"))
    level = F.length("child") - 1
    return children.select(F.substring("child", F.lit(1), level).alias("node"), "child", "follow", level.alias("level"))


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Move each state over the edges of its node, and keep the states that can still end on a word."""
    position = F.col("position")
    own = F.substring("spelling", position + 1, F.lit(1))

    def can_end(at: Column) -> Column:
        return F.col("follow").contains(_ahead(at))

    def state(at: Column, edits: int) -> Column:
        return F.struct(at.alias("position"), F.lit(edits).alias("edits"))

    edited = frontier.where("edits = 1").withColumn("child", F.concat("node", own)).drop("node")
    exact = (edited.join(edges.drop("node"), "child").where(can_end(position + 1))
             .select("spelling", F.col("child").alias("node"), (position + 1).alias("position"), "edits"))

    # Of two words that differ in a letter, the one with the smaller letter finds the other.
    letter = F.right("child", F.lit(1))
    same, replaced = letter == own, (own != END[0]) & (letter > own) & can_end(position + 1)
    inserted = (letter != own) & can_end(position)
    moves = F.array(F.when(same, state(position + 1, 0)), F.when(replaced, state(position + 1, 1)), F.when(inserted, state(position, 1)))
    branched = (frontier.where("edits = 0").join(edges, "node").where(same | replaced | inserted)
                .select("spelling", F.col("child").alias("node"), F.explode(F.array_compact(moves)).alias("to"))
                .select("spelling", "node", "to.*"))
    return exact.union(branched)


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Pairs of words with one edit between them, each in one order at least."""
    half = F.floor(F.length("word") / 2).cast("int")
    spelled = words.select(F.explode(F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("spelling"), (half + 1).alias("start")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("spelling"), (F.length("word") - half + 1).alias("start"))))
        .alias("s")).select("s.*")
    starts = spelled.select("spelling", F.substring("spelling", F.lit(1), F.col("start")).alias("node"),
                            F.col("start").alias("position"), F.lit(0).alias("edits"))
    shortest = words.agg(F.min(half)).first()[0]
    if shortest is None:
        return words.select("word", F.col("word").alias("near"))
    edges = stored(_edges(spelled, shortest + 1), "edges")
    levels, going = [], None
    for level in range(shortest + 1, edges.agg(F.max("level")).first()[0] + 1):
        frontier = starts.where(F.col("position") == level)
        if going is not None:
            frontier = frontier.union(going)
        states = stored(_step(frontier, edges.where(F.col("level") == level).drop("level")), "frontier")
        at_end = (F.col("edits") == 1) & (F.col("position") == F.length("spelling") - AHEAD)
        levels.append(states.where(at_end).select("spelling", "node"))
        going = states.where(~at_end)
    found = levels[0]
    for more in levels[1:]:
        found = found.union(more)

    def word(spelling: Column) -> Column:
        letters = F.substring(spelling, F.lit(2), F.length(spelling))
        return F.when(spelling.startswith("<"), F.reverse(letters)).otherwise(letters)

    return found.select(word(F.rtrim(F.col("spelling"), F.lit(END[0]))).alias("word"), word(F.col("node")).alias("near"))


def _deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word as it is (``at`` is -1) and without each of its letters."""
    for batch in batches:
        for i in range(len(batch)):
            letters = np.frombuffer(batch.column(0)[i].as_py().encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1 << 20)
            powers = np.full(len(letters) + 1, BASE, dtype=np.uint64)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[:-1])])
            after = np.concatenate([np.cumsum((letters[1:] * powers[:len(letters) - 1])[::-1])[::-1], np.zeros(1, np.uint64)])
            keys = np.concatenate([before[-1:], before[:-1] + after])
            for at in range(0, len(keys), 1 << 16):
                some = keys[at:at + (1 << 16)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column(1)[i], len(some)), pa.array(some), pa.array(np.arange(at, at + len(some)) - 1)],
                    ["id", "key", "at"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """Neighbours among words beyond the trie's depth, which share what is left without one letter."""
    named = words.select("word", F.xxhash64("word").alias("id"))
    keys = stored(named.mapInArrow(_deletions, "id bigint, key bigint, at bigint"), "deletions")
    left, right = keys.alias("l"), keys.alias("r")
    met = F.col("l.key") == F.col("r.key")
    replaced = left.join(right, met & (F.col("l.at") == F.col("r.at")) & (F.col("l.at") >= 0))
    inserted = left.where("at = -1").join(right.where("at >= 0"), met)
    ids = replaced.union(inserted).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).where("a <> b").distinct()
    return (ids.join(named.toDF("word", "a"), "a").join(named.toDF("near", "b"), "b")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))


def neighbours(words: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``word`` and ``near`` for all pairs of words that one inserted, deleted or replaced letter tells apart.

    ``words`` has a column ``word`` without nulls, repeated or empty words. Each pair is
    returned in both orders. Words of more than ``levels`` letters are not walked but compared
    by hashes of what is left of them without one letter.
    """
    words = words.select("word")
    pairs = _trie_pairs(words.where(F.length("word") <= levels))
    long = words.where(F.length("word") >= levels)
    if not long.isEmpty():
        pairs = pairs.union(_long_pairs(long))
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def spelling_forms(words: DataFrame, factor: int = 5, levels: int = LEVELS) -> DataFrame:
    """The usual spelling of each word of ``words`` (``word``, ``n``).

    ``form`` is the most frequent neighbour (of equals the first in code-point order) if it
    is at least ``factor`` times as frequent as the word, else null, and ``form_n`` its
    count. ``root`` is where forms of forms end, the word itself if it has none.
    ``n_near`` counts the neighbours. ``levels`` is that of :func:`neighbours`.
    """
    words = stored(words.select("word", "n"), "words")
    near = neighbours(words, levels).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= factor * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")

    # Counts grow with each form, so chains are short; each pass doubles the part that is followed.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                 F.col("further").isNotNull().alias("moved")), "roots")
        moved, roots = not roots.where("moved").isEmpty(), roots.drop("moved")
        if not moved:
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
