"""Columns of the corpus jobs against plain versions, on a folder of made-up documents."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from shoplens.llm import jobs
from tests.llm import brute
from tests.llm.test_pairs_and_passages import made_up_corpus

#: Addresses and numbers made up for the test.
PRIVATE = ["write to a.b@example.org or c@example.com", "+1 555 010 9999 and 10.0.0.1, 10.0.0.300", "4111 1111 1111 1111", "none"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = made_up_corpus() + [(5000 + i, t) for i, t in enumerate(PRIVATE)]
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "'en' as lang", "'web' as source", "length(text) as n_chars").write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_personal_data_columns(spark, folder):
    path, rows = folder
    found = {r.doc_id: r for r in jobs.personal_data(spark, path).collect()}
    for i, text in rows:
        spans = brute.personal_spans(text)
        counts = [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        r = found[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_round_trip_encodes_each_text_once(spark, folder, tokenizers):
    path, rows = folder
    found = jobs.bpe_round_trip(spark, path)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("both(text") == 1 and "ids(text" not in plan
    library, of = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json")), {r.doc_id: r for r in found.collect()}
    assert len(of) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (of[i].n_tokens, of[i].ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert of[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
