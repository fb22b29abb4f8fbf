"""Personal data, and the terms that give it away.

Emails, IP addresses, payment cards and phone numbers are found by their form. Masking
them is not enough if another word of the document, such as a name, identifies the same
person. Information theory says how much a term reveals: the pointwise mutual information
of term and entity, as a share of the entity's own information. It is 1 if the term
occurs only in texts with that entity, and 0 if it is as common anywhere else. Terms
beyond one threshold are generalised, beyond a higher one removed, wherever they stand in
a document that holds the entity.

Copies prove nothing new, so all counts are of distinct texts. A term must share two of
them with the entity, or stand beside it in two different contexts of one text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import raw_texts, slices, small_enough, stored, word_codes
from shoplens.llm.imatch import TERM_BYTES, term_hashes
from shoplens.session import ensure_checkpoint_dir

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits either matches from its first digit or not at all, hence the look-behind.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
CONTEXT = 80  # characters on either side that tell apart two mentions of an entity in one text
BROADCAST_ROWS = 1_000_000  # more rows are joined by a shuffle

SPANS = "array<struct<kind:int,first:bigint,end:bigint>>"
FOUND = (f"doc_id bigint, key bigint, body bigint, spans {SPANS}, entities array<bigint>, "
         "repeated array<struct<entity:bigint,term:bigint>>")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """Kind, first character and end of each entity, by start and kind.

    Per kind, matches are leftmost and do not overlap; one that fails its check is dropped.
    """
    found = []
    if "@" in text:
        end = 0
        for m in DOMAIN.finditer(text):
            # Only the run of characters right before the @ can be the local part.
            first = max(end, text.rfind("@", end, m.start()) + 1)
            before = text[first:m.start()]
            size = len(before) - len(before.rstrip(LOCAL_PART))
            if size:
                found.append((0, m.start() - size, m.end()))
                end = m.end()
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((3, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], s[0]))


def entity_codes(text: str, spans: list[tuple[int, int, int]]) -> list[int]:
    """A 64-bit hash of each entity, whatever its case and the separators in its number."""
    names = [text[a:b].lower() if kind < 2 else re.sub(r"[ ().-]", "", text[a:b]) for kind, a, b in spans]
    return [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little", signed=True) for n in names]


def terms_outside(text: str, spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first character and end of every term that no entity overlaps."""
    taken = np.zeros(len(text) + 1, np.int64)
    for _, a, b in spans:
        taken[a + 1:b + 1] = 1
    taken = np.cumsum(taken)
    found = [m for m in TERM.finditer(text) if taken[m.start()] == taken[m.end()]]
    codes = word_codes(" ".join(m[0] for m in found).encode().translate(TERM_BYTES)).view(np.int64)
    return codes, np.array([m.start() for m in found], np.int64), np.array([m.end() for m in found], np.int64)


def repeated_neighbours(text: str, spans: list[tuple[int, int, int]], codes: list[int]) -> list[dict]:
    """Entities and terms that stand side by side in two different contexts of the text."""
    if len(set(codes)) == len(codes):
        return []
    terms, firsts, ends = terms_outside(text, spans)
    contexts = defaultdict(set)
    for entity, (_, a, b) in zip(codes, spans, strict=True):
        beside = terms[np.searchsorted(firsts, a - CONTEXT):np.searchsorted(ends, b + CONTEXT, "right")]
        contexts[entity].add(tuple(beside.tolist()))
    return [{"entity": entity, "term": term} for entity, found in contexts.items()
            for term, n in Counter(t for context in found for t in set(context)).items() if n > 1]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.int32()), ("first", pa.int64()), ("end", pa.int64())]))
    repeated_type = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())]))
    for batch in batches:
        for part in slices(batch):
            spans, codes, repeated = [], [], []
            for text in part.column(3).to_pylist():
                found = entities(text)
                spans.append([{"kind": k, "first": a, "end": b} for k, a, b in found])
                codes.append(entity_codes(text, found))
                repeated.append(repeated_neighbours(text, found, codes[-1]))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(spans, spans_type), pa.array(codes, pa.list_(pa.int64())),
                 pa.array(repeated, repeated_type)], ["doc_id", "key", "body", "spans", "entities", "repeated"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and distinct term, with all places of the term."""
    for batch in batches:
        for part in slices(batch, 64):
            for body, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                codes, firsts, ends = terms_outside(text, entities(text))
                order = np.argsort(codes, kind="stable")
                terms, starts = np.unique(codes[order], return_index=True)
                cuts = pa.array(np.append(starts, len(codes)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(terms), body), pa.int64()), pa.array(terms),
                     pa.ListArray.from_arrays(cuts, pa.array(firsts[order])), pa.ListArray.from_arrays(cuts, pa.array(ends[order]))],
                    ["body", "term", "firsts", "ends"])


def _text_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each of a text's copies adds its part of one."""
    for some in (some for batch in batches for some in slices(batch, 2048)):
        found, parts = [np.zeros(0, np.uint64)], [np.zeros(0)]
        for part in slices(some):
            for text, copies in zip(raw_texts(part.column(0)), part.column(1).to_pylist(), strict=True):
                found.append(term_hashes(text))
                parts.append(np.full(len(found[-1]), 1 / copies))
        terms, at = np.unique(np.concatenate(found), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(
            at, np.concatenate(parts), len(terms)).astype(float))], ["term", "n"])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with equal id and text share a key, so repeated rows get the same spans."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("_key", F.xxhash64(F.col(id_col).cast("bigint"), text))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` and ``spans`` (kind, first, end and, for terms, what they reveal).

    Spans are in code points with exclusive ends, sorted by start and kind; kinds are
    positions in ``KINDS``. Null texts count as empty and have none. Counts cover all documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = _keyed(docs, id_col, text_col).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col("_key").alias("key"), F.xxhash64(text).alias("body"), text.alias("text"))
    found = texts.mapInArrow(_find, FOUND).checkpoint()
    terms = _telling_terms(texts, found, generalise_at)
    with_share = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s["first"].alias("first"), s.end.alias("end"),
                                                         F.lit(None).cast("double").alias("revealed")))
    both = F.concat(with_share, F.coalesce("terms", F.array().cast(
        "array<struct<kind:int,first:bigint,end:bigint,revealed:double>>")))
    by_start = F.transform(F.array_sort(F.transform(both, lambda s: F.struct(
        s["first"].alias("first"), s.kind.alias("kind"), s.end.alias("end"), s.revealed.alias("revealed")))),
        lambda s: F.struct(s.kind.alias("kind"), s["first"].alias("first"), s.end.alias("end"), s.revealed.alias("revealed")))
    return found.join(terms, "body", "left").select("doc_id", "key", by_start.alias("spans"))


def _telling_terms(texts: DataFrame, found: DataFrame, generalise_at: float) -> DataFrame:
    """``body`` and ``terms``, the spans of all terms that give away an entity of that text."""
    bodies = found.groupBy("body").agg(F.count("*").alias("copies"), F.min("key").alias("key"))
    total = float(max(2, bodies.count()))
    copied = stored(bodies.where("copies > 1").select("body", "copies"), "copied")
    frequencies = (texts.select("body", "text").join(small_enough(copied, BROADCAST_ROWS), "body", "left")
                   .select("text", F.coalesce("copies", F.lit(1)).alias("copies"))
                   .mapInArrow(_text_frequencies, "term bigint, n double").groupBy("term").agg(F.round(F.sum("n")).alias("n")))

    holds = found.select("body", F.explode("entities").alias("entity")).distinct()
    repeated = found.select(F.explode("repeated").alias("r")).select("r.*").distinct().withColumn("repeated", F.lit(True))
    of_entity = (holds.groupBy("entity").agg(F.count("*").alias("n_entity"))
                 .join(repeated.select("entity").distinct().withColumn("again", F.lit(True)), "entity", "left")
                 .where("n_entity > 1 or again").drop("again"))
    holds = stored(holds.join(of_entity, "entity"), "holds")
    wanted = stored(holds.select("body").distinct().join(bodies.select("body", "key"), "body").select("key"), "wanted")
    places = stored(texts.join(small_enough(wanted, BROADCAST_ROWS), "key").select("body", "text")
                    .mapInArrow(_terms, "body bigint, term bigint, firsts array<bigint>, ends array<bigint>")
                    .dropDuplicates(["body", "term"]), "places")

    # A term shares at most all of an entity's texts, so one in more texts than this cannot reach the threshold.
    most = F.pow("n_entity", F.lit(generalise_at)) * F.pow(F.lit(total), F.lit(1 - generalise_at)) + 0.5
    together = stored(places.select("body", "term").join(frequencies, "term").join(holds, "body").where(F.col("n") <= most), "together")
    information = F.greatest(F.log(F.lit(total) / F.col("n_entity")), F.lit(1e-9))
    revealed = F.log(F.col("n_both") * total / (F.col("n") * F.col("n_entity"))) / information
    telling = (together.groupBy("entity", "term", "n", "n_entity").agg(F.count("*").alias("n_both"))
               .join(repeated, ["entity", "term"], "left").where("n_both > 1 or repeated")
               .withColumn("revealed", revealed).where(F.col("revealed") >= generalise_at).select("entity", "term", "revealed"))
    spans = F.transform(F.arrays_zip("firsts", "ends"), lambda p: F.struct(
        F.lit(KINDS.index("term")).alias("kind"), p.firsts.alias("first"), p.ends.alias("end"), F.col("revealed")))
    terms = stored(together.join(telling, ["entity", "term"]).groupBy("body", "term").agg(F.max("revealed").alias("revealed"))
                   .join(places, ["body", "term"]).select("body", spans.alias("spans"))
                   .groupBy("body").agg(F.flatten(F.collect_list("spans")).alias("terms")), "terms")
    return small_enough(terms, BROADCAST_ROWS // 100)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = 0.8,
             remove_at: float = 0.95) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[email]``.

    A term that reveals at least ``remove_at`` of an entity is removed; one that reveals
    ``generalise_at`` becomes ``[number]``, ``[name]`` (if capitalised) or ``[word]``.
    All columns are kept; other texts stay as they are, null included.
    """
    spans = personal_spans(docs, id_col, text_col, generalise_at).where(F.size("spans") > 0)
    spans = spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])

    def rewrite(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not s else rewritten(t, s, remove_at)
                         for some, spans in zip(slices(texts), slices(found), strict=True)
                         for t, s in zip(some.to_pylist(), spans.to_pylist(), strict=True)], type=pa.string())

    joined = _keyed(docs, id_col, text_col).join(spans, "_key", "left")
    return joined.withColumn(text_col, F.arrow_udf(rewrite, "string")(F.col(text_col), F.col("_spans"))).select(docs.columns)


def rewritten(text: str, spans: list[dict], remove_at: float) -> str:
    out, at = [], 0
    for s in spans:
        if s["end"] <= at:
            continue
        first = max(at, s["first"])
        word = text[s["first"]:s["end"]]
        if s["revealed"] is None:
            new = f"[{KINDS[s['kind']]}]"
        elif s["revealed"] >= remove_at:
            new = ""
        else:
            new = "[number]" if word.isdigit() else "[name]" if word[0].isupper() else "[word]"
        out += [text[at:first], new if first == s["first"] else ""]
        at = s["end"]
    return "".join([*out, text[at:]])
