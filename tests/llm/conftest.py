"""Small tables of documents that hold odd rows; every text here is made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) pairs or full rows."""
    def make(rows, schema=SCHEMA):
        full = [r if len(r) > 2 else (r[0], r[1], "en", "src0", None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(full, schema)
    return make


@pytest.fixture(scope="session")
def prose():
    """A function giving n invented words from a vocabulary of 3,000, the same for the same seed."""
    def text(n: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(3000)}" + ("\n" if rng.random() < 0.05 else "") for _ in range(n))
    return text


@pytest.fixture(scope="session")
def odd_texts(prose):
    """Texts that are missing, blank, short, long, repeated or in several scripts."""
    return [None, "", " \n\t ", "one", "one two three", "a b c a b c", "é ß 漢字  x 😀 😀", "l1 x\nl1 x\n\nl1 x\n \n", "the " * 300,
            prose(80, 1), prose(80, 1), prose(400, 2), prose(400, 2) + " tail", "x" * 5000, "#*$ % & | < > a#b", prose(20_000, 3)]
