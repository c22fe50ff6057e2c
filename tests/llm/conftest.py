"""Fixtures for small document tables that the tests build."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts; ids count from 0."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("the session needs a checkpoint folder")

    def make(texts, languages=None):
        rows = [(k, text, languages[k] if languages else None, "s", None if text is None else len(text)) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture()
def prose():
    """Makes lines of invented words from a seed."""

    def make(n, seed, lines=1, alphabet="abcdefgh"):
        draw = random.Random(seed)
        words = ["".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(n)]
        size = -(-n // lines)
        return "\n".join(" ".join(words[k:k + size]) for k in range(0, n, size))

    return make
