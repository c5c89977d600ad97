"""Rows with every kind of odd value, made up for these tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n_words: int) -> str:
    """Invented words in a row."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Copies, near copies, shared passages, a very long text, nulls, an empty text and a repeated row."""
    shared = prose(1, 60)
    texts = [
        prose(2, 300),
        prose(2, 300),
        prose(2, 300) + " one more word",
        f"{prose(3, 40)} {shared} {prose(4, 40)}",
        f"{prose(5, 10)}\n{shared}\t{prose(6, 90)}",
        prose(7, 40_000),
        "é" * 150 + " ab" * 200,
        "  ",
        "",
        None,
        "short",
    ]
    rows = [(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[3], (None, prose(8, 50), None, "x", 1), (None, shared, None, "x", 1)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)
