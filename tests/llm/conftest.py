"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """A documents table from texts, or from pairs of a text and its source."""
    def make(*texts, first: int = 0):
        pairs = [t if isinstance(t, tuple) else (t, "web") for t in texts]
        return spark.createDataFrame(
            [(first + i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(pairs)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
