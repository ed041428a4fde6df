"""Small documents for the text operators."""

from __future__ import annotations

import random

import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "sta") for b in ("ba", "den", "fi", "gor", "hu", "l", "m")]


@pytest.fixture(scope="session")
def prose():
    """Makes a text of ``n`` invented words from a seed."""
    def make(n: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(WORDS, k=n))
    return make


@pytest.fixture(scope="session")
def corpus(spark, prose):
    """Documents (doc_id, text, source) made up for the tests: copies, near copies, and odd rows."""
    base, long = prose(300, 1), prose(3000, 2)
    texts = {i: prose(60 + 7 * i, 100 + i) for i in range(30)}
    texts |= {40: base, 41: base, 42: base.replace("kaba", "kuba", 1), 43: f"{prose(80, 7)} {base[:900]}",
              44: long, 45: long + " tail", 46: None, 47: "", 48: " \n\t ", 49: "one", 50: "One",
              51: "two words", 52: "again " * 200, 53: "été \U0001f600 " * 30, 54: base.upper()}
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words string").repartition(3)
