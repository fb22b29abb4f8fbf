import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def make_docs(spark):
    """Documents from (id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)

    return make
