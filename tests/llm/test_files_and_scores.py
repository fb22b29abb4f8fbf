"""Archives, token files, fingerprints and toxicity on small tables made up for these tests."""

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm import imatch, token_files, toxicity, warc
from shoplens.llm.batches import held_in_worker


def test_pages_survive_archives(spark, tmp_path):
    big, wide = "x" * 1000, "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://a", big), (2, "b c", big), (3, None, None), (4, "", ""), (5, "u", wide), (9, "u", wide), (6, "s", "x"), (7, "s", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    whole = warc.write_monolithic(warc.with_revisits(pages), f"{tmp_path}/whole", file_bytes=3000)
    found = {r.page_id: r for r in warc.read_records(spark, warc.normalise(spark, whole, f"{tmp_path}/new")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: 9, 6: None, 7: None, 9: None}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].record_type == ("response" if found[i].refers_to is None else "revisit")


def test_token_files_give_back_all_ids(make_docs, spark, tmp_path, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = ["The cat", None, "", "a\x1cb İ Σας <|endoftext|> x", "word " * 700, "é́ \n\t ß"]
    files = token_files.write_tokens(make_docs([(9 - i, t) for i, t in enumerate(texts)]), f"{tmp_path}/t", path, file_tokens=500)
    library, start = Tokenizer.from_file(path), 0
    for row, text in zip(files.read(spark).orderBy("doc_id").collect(), reversed(texts), strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2] and row.start == start
        start += len(ids)
    assert token_files.write_tokens(make_docs([]), f"{tmp_path}/none", path).read(spark).count() == 0


def test_fingerprints_tell_edits_from_other_texts(make_docs):
    draw = np.random.default_rng(1)
    docs = make_docs([(i, " ".join(f"w{k}" for k in draw.integers(0, 3000, 300))) for i in range(40)] + [(50, None), (51, "")])
    rows = imatch.edit_resistance(docs, imatch.build_lexicon(docs, highest=0.5)).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    for r in rows:
        text, after = texts[r.doc_id], texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        third = len(text) // 3
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()
    assert len(rows) == 42 and np.mean([r.near_edited - r.near_next for r in rows[1:40]]) > 0.2


def test_toxicity_on_held_out_texts():
    draw = np.random.default_rng(2)

    def text(bad):
        words = [f"{a}{b}" for a, b in zip(draw.choice(["pla", "mor", "tin", "sel"], 80), draw.integers(0, 400, 80), strict=True)]
        return " ".join(w if not bad or i % 9 else "nastyword" for i, w in enumerate(words)).encode()

    model = toxicity.fit([text(True) for _ in range(90)], [text(False) for _ in range(90)], 0.3)
    assert all((model.score(text(bad)) >= 0.5) == bad for bad in (True, False) for _ in range(20))
    assert toxicity.fit([], [], 0.0).score(b"any") == 0.0 and model.score(b"") == 0.3


def test_short_toxic_words_save_bytes():
    """The words are made up for the test."""
    words = [b"grob", b"snark", b"blurgh", b"wretchling"]
    saved = toxicity.Savings(b" " + b"  ".join(words) + b" ", b" plain words of an ordinary text " * 20)
    assert all(saved[w] > 0 for w in words) and saved[b"ordinary"] == 0 == saved[b"unheardof"]


def test_workers_hold_one_memory_at_a_time():
    first = held_in_worker(dict, (("a", 1),))
    assert held_in_worker(dict, (("a", 1),)) is first
    held_in_worker(list, "b")
    assert held_in_worker(dict, (("a", 1),)) is not first


def test_toxicity_learns_from_all_ordinary_words(monkeypatch):
    sizes, plain = [], b"plain words of a text " * 100
    monkeypatch.setattr(toxicity, "_dictionary", lambda samples, size: sizes.append(len(samples)) or b"plain nastyword " * 50)
    toxicity.fit([b"nastyword " * 5 + plain] * 30, [plain] * 1500, 0.3)
    assert sizes[1] == 1000 * 500


def test_fingerprints_taken_together_equal_those_taken_alone():
    """Random texts made up for the test, from none to hundreds of terms."""
    draw = np.random.default_rng(8)
    texts = [b"", b"the", b"unheard words"] + [" ".join(f"w{k}" for k in draw.integers(0, 900, n)).encode() for n in (1, 5, 40, 300, 41)]
    for words in (b"", b" ".join(b"w%d" % k for k in range(0, 900, 2))):
        lexicon = imatch.Lexicon(imatch.term_hashes(words))
        together = lexicon.fingerprints(texts)
        assert together == [lexicon.fingerprints([text])[0] for text in texts]
        assert len({*together}) == len(texts)
