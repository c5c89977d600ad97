"""Fingerprints against the exact likeness of shingle sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.llm.fingerprints import as_text, fingerprint, fingerprints, likeness
from tests.llm.conftest import prose


def exact(a: str, b: str) -> float:
    one, other = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split()))
    return len(one & other) / len(one | other)


def test_likeness_is_close_to_exact(spark):
    """Over few and many shingles, from nothing in common to everything."""
    pairs = []
    for seed, (words, kept) in enumerate((w, k) for w in (1, 4, 12, 60, 400, 3000) for k in (0, 5, 8, 10) for _ in range(8)):
        text = prose(1000 + seed, words)
        shared = text.split()[: words * kept // 10]
        pairs.append((text, " ".join([*shared, *prose(seed, words - len(shared)).split()])))
    rows = spark.createDataFrame(pairs, "a string, b string").repartition(4)
    got = rows.select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("estimate")).collect()
    errors = [row.estimate - exact(row.a, row.b) for row in got]
    assert max(map(abs, errors)) < 0.15
    assert abs(sum(errors) / len(errors)) < 0.01
    assert all(row.estimate == 1 for row in got if row.a == row.b)


def test_odd_texts(spark, odd_documents):
    """Every row stays as it is; texts without words share a fingerprint that is like no other."""
    marked = fingerprints(odd_documents.withColumn("fingerprint", F.lit("old")))
    assert marked.drop("fingerprint").exceptAll(odd_documents).count() == 0
    rows = marked.select("text", as_text("fingerprint").alias("digits")).collect()
    assert len(rows) == odd_documents.count() and all(len(row.digits) == 256 for row in rows)
    by_words: dict[tuple, set] = {}
    for row in rows:
        by_words.setdefault(tuple((row.text or "").split()), set()).add(row.digits)
    assert all(len(digits) == 1 for digits in by_words.values())
    assert len({next(iter(digits)) for digits in by_words.values()}) == len(by_words)
    assert by_words[()] == {"f" * 256}


def test_no_python_in_the_plan(spark, odd_documents, capsys):
    fingerprints(odd_documents).explain()
    assert "Python" not in capsys.readouterr().out and fingerprints(odd_documents.limit(0)).collect() == []
