"""Small document tables for the corpus tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from texts (ids in order) or (doc_id, text) pairs, over several partitions."""

    def make(texts, lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, "made", len(t or "")) for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def sample(spark, sf_tiny):
    """Real documents for comparisons with plain Python."""
    return spark.read.parquet(f"{sf_tiny}/documents.parquet")
