"""Rows that the corpus tests share."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (doc_id, text) or longer rows; absent columns are null."""
    def make(rows, extra: str = ""):
        full = [((k, r) if r is None or isinstance(r, str) else tuple(r)) for k, r in enumerate(rows)]
        width = 5 + (extra.count(",") + 1 if extra else 0)
        return spark.createDataFrame([r + (None,) * (width - len(r)) for r in full], DOCUMENT + (f", {extra}" if extra else ""))
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented words, the same for the same seed."""
    def make(n: int, seed: int = 0, vocabulary: int = 500) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
    return make
