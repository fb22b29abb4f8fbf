"""Near-duplicates, repeated passages, evaluation overlap and personal data against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import decontaminate, disclosure, minhash, recompression
from tests.llm import brute

WORDS = [f"w{i}" for i in range(300)] + ["The", "the", "of", "ß", "É"]


def made_up_corpus(seed=1):
    """Invented documents: copies, near copies in chains, shared passages, runs, odd rows."""
    draw = random.Random(seed)

    def prose(n):
        return [draw.choice(WORDS) for _ in range(n)]

    rows, passage = [], prose(25)
    for base in range(12):
        text = prose(draw.choice([3, 12, 60, 200]))
        for _ in range(draw.choice([1, 2, 8])):
            text = list(text)
            for _ in range(len(text) // 40):
                text[draw.randrange(len(text))] = draw.choice(WORDS)
            rows.append(" ".join(text if base % 3 else text[:40] + passage + text[40:]))
    rows += [None, "", " \n", "one", "ONE", "ha " * 40, "ha " * 90, "ab cd " * 30, "x ab cd " + "ab cd " * 20, rows[0], rows[0]]
    rows.append(" ".join(prose(12) + passage[:13] + prose(3)))
    draw.shuffle(rows)
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module", params=["made up", "store"])
def corpus(request, spark, sf_small):
    if request.param == "made up":
        return made_up_corpus()
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]


def test_near_duplicates(make_docs, corpus):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(make_docs(corpus)).collect()}
    assert found == brute.shingle_groups(corpus)


def test_documents_without_an_id_link_others(make_docs):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(["x"] * k + words[k:100 - m] + ["y"] * m) for k, m in ((14, 0), (0, 0), (0, 14))]
    found = minhash.near_duplicates(make_docs([(1, texts[0]), (None, texts[1]), (2, texts[2])])).collect()
    assert [r.component_id for r in found] == [1, 1, 1]


def test_different_texts_with_one_id_stay(spark, make_docs):
    rows = [(1, "one text of several words"), (5, "one text of several words"), (5, "quite another text than that"),
            (5, "and a third one here"), (5, "and a third one here"), (6, ""), (None, "no id")]
    found = corpus_pipeline.drop_near_duplicates(spark, make_docs(rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)


def test_repeated_passages(make_docs, corpus):
    wanted = brute.without_repeats(corpus)
    for limits in ({}, {"broadcast_symbols": 0, "broadcast_docs": 0}):
        rows = recompression.without_repeats(make_docs(corpus), **limits).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == wanted


def test_benchmark_hits(spark, make_docs, corpus):
    items = [(k, " ".join((text or "").split()[:n])) for k, (_, text) in enumerate(corpus[:30]) for n in [(4, 9, 10, 30)[k % 4]]]
    table = spark.createDataFrame([*items, items[0], (None, "the"), (500, None)], "item_id bigint, text string")
    wanted = brute.benchmark_hits(corpus, items)
    for block_bytes in (1 << 26, 1500):
        hits = decontaminate.benchmark_hits(make_docs(corpus), table, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.benchmark_hits.n_words, sum(x.end - x["first"] for x in r.benchmark_hits.ranges),
                           r.benchmark_hits["items"]) for r in hits} == wanted


def test_entities_by_form():
    """Strings made up for the test, dense in almost valid addresses and numbers."""
    draw = random.Random(3)
    for letters in ("a@b.c-_ %1", "0123456789.", "0123456789 -", "+0123456789 ().-x", "25.+@a "):
        for _ in range(1500):
            text = "".join(draw.choice(letters) for _ in range(60))
            found = [(disclosure.KINDS[k], a, b) for k, a, b in disclosure.entities(text)]
            assert found == brute.personal_spans(text), text
    assert disclosure.entities("9" * 100_000 + "@" * 1000) == []


def test_telling_terms_are_masked(make_docs):
    """People and addresses here are invented."""
    rows = [(i, f"report {i} says Zorblatt wrote from zed@example.org on day {i}") for i in range(6)]
    rows += [(10 + i, f"the report {i} says that day {i} was long and on time from here") for i in range(40)]
    rows += [(90, None), (91, "Zorblatt is mentioned alone"), (0, rows[0][1])]
    docs = make_docs(rows).withColumn("key", F.lit(1)).withColumn("spans", F.lit(2))
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    found = clean.select("doc_id", "text").collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    assert "Zorblatt" not in texts[0] and "[email]" in texts[0] and "report" in texts[0]
    assert texts[90] is None and texts[91] == "Zorblatt is mentioned alone" and texts[12] == rows[8][1]


def made_up_letters():
    """Two letters that name an invented person far from their address, and other texts."""
    rows = [(i, f"Zorblatt {i} " + "the long report of the day " * 20 + f"zed@example.org {i} " + "on and on " * 20 + "zorblatt")
            for i in range(2)]
    return rows + [(10 + i, f"the long report of the day {i} goes on and on") for i in range(300)]


def test_telling_terms_far_from_the_entity(make_docs):
    for r in disclosure.sanitise(make_docs(made_up_letters())).where("doc_id < 2").collect():
        assert "zorblatt" not in r.text.lower() and "[email]" in r.text and r.text.count("report") == 20


def test_telling_terms_in_copied_texts(make_docs):
    rows = [(1000 * k + i, t) for k in range(11) for i, t in made_up_letters()]
    found = disclosure.sanitise(make_docs(rows)).where("doc_id % 1000 < 2").collect()
    assert len(found) == 22 and not any("zorblatt" in r.text.lower() for r in found)


def test_names_beside_an_entity_twice_in_one_text(make_docs):
    """People and addresses here are invented."""
    rows = [(1, "Zorblatt wrote from zed@example.org today " + "and so on " * 30 + "ask Zorblatt at zed@example.org again")]
    rows += [(10 + i, f"they wrote and ask {i} from today at noon and so on again") for i in range(60)]
    found = {r.doc_id: r.text for r in disclosure.sanitise(make_docs(rows)).collect()}
    assert "Zorblatt" not in found[1] and found[1].count("and so on") == 30 and found[10] == rows[1][1]


def test_empty_tables_and_missing_ids(spark, make_docs):
    none = make_docs([])
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert minhash.near_duplicates(none).count() == 0
    assert recompression.without_repeats(none).count() == 0
    assert disclosure.personal_spans(none).count() == 0
    assert decontaminate.benchmark_hits(none, items).count() == 0
    some = make_docs([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")])
    assert [(r.component_id, r.kept) for r in minhash.near_duplicates(some).orderBy("doc_id").collect()] == [
        (4, False), (4, False), (4, True), (4, True)]
    assert recompression.without_repeats(some).where("n_removed > 0").count() == 0




@pytest.mark.parametrize("added", [0, 6])
def test_copies_far_from_the_hub_are_linked_through_others(make_docs, added):
    """A shortened copy may be linked with another copy alone; made up for this test."""
    rnd = random.Random(added)
    base = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(base))]
    for i in range(1, 60):
        words = base[:]
        words[rnd.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(words)))
    extra = [f"y{i}" for i in range(added)]
    rows += [(100, " ".join(base[:165] + extra)), (101, " ".join(base[:136] + extra)), (102, " ".join(base[:100])),
             (103, " ".join(base[:60] + [f"z{i}" for i in range(140)]))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(make_docs(rows)).collect()}
    assert found == brute.shingle_groups(rows)


def test_widespread_passages_alone_make_no_pairs(spark):
    """Made-up copies of one text, too different to be linked, share a passage; two of them are alike."""
    base, wide = [f"word{i}" for i in range(150)], [f"wide{i}" for i in range(12)]
    copies = [base[:112] + [f"own{i}x{k}" for k in range(26)] + wide for i in range(12)]
    rows = [(i, " ".join(words)) for i, words in enumerate([base, *copies, [*copies[3][:-1], "end"]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("key", minhash.row_key(F.col("doc_id"), F.col("text")))
    nodes = docs.mapInArrow(minhash._describe, "doc_id bigint, key bigint, n_shingles bigint, node bigint, bands array<bigint>, "
                                               "planes array<bigint>").localCheckpoint()
    placed = nodes.select(F.lit(1).alias("band"), "node", F.col("node").alias("component"))
    hubs = nodes.where("doc_id = 0").select(F.lit(1).alias("band"), F.col("node").alias("hub"))
    found = minhash._beside_hubs(placed, hubs, nodes, docs, 75).collect()
    names = {r.node: r.doc_id for r in nodes.collect()}
    assert [{names[r.a], names[r.b]} for r in found] == [{4, 13}]
