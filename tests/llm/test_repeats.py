"""Repeated strings and passages against a direct count of every stretch."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm import repeats, substring_dedup, suffix_index
from tests.llm.conftest import DOCUMENTS, prose


def _cut(units, is_repeat, length):
    covered = [False] * len(units)
    for start in range(len(units) - length + 1):
        if is_repeat(units[start : start + length]):
            covered[start : start + length] = [True] * length
    return [unit for unit, out in zip(units, covered) if not out]


@pytest.mark.parametrize("batch_bytes", [2_000, 4 << 20])
def test_repeated_strings_match_a_direct_count(odd_documents, monkeypatch, batch_bytes):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_documents.collect()]
    seen = Counter(text[i : i + 50] for _, text in rows for i in range(len(text) - 49))
    expected = Counter((doc_id, bytes(_cut(text, lambda s: seen[s] > 1, 50))) for doc_id, text in rows)
    found = suffix_index.remove_repeated_strings(odd_documents, length=50).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected


@pytest.mark.parametrize("batch_bytes", [2_000, 4 << 20])
def test_repeated_passages_match_a_direct_count(odd_documents, monkeypatch, batch_bytes):
    monkeypatch.setattr(repeats, "BATCH_BYTES", batch_bytes)
    last = float("inf")
    rows = [(last if r.doc_id is None else r.doc_id, tuple((r.text or "").encode().split())) for r in odd_documents.collect()]
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 12):
            first[words[i : i + 13]] = min(first.get(words[i : i + 13], last), doc_id)
    expected = Counter(
        (None if doc_id == last else doc_id, b" ".join(_cut(words, lambda s, own=doc_id: first[s] < own, 13)))
        for doc_id, words in rows
    )
    found = substring_dedup.remove_repeated_passages(odd_documents).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected


def test_texts_keep_their_columns_and_stay_readable(odd_documents):
    cut = suffix_index.without_repeated_strings(odd_documents)
    assert cut.columns == odd_documents.columns and cut.count() == odd_documents.count()


def test_columns_of_any_name_stay_as_they_are(spark):
    shared = prose(1, 60)
    rows = [(i, "b", i, f"{shared} {i}", [i]) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id int, batch string, _key long, text string, `range.of` array<int>")
    cut = suffix_index.without_repeated_strings(docs)
    assert cut.columns == docs.columns and [f.dataType for f in cut.schema] == [f.dataType for f in docs.schema]
    assert sorted(map(tuple, cut.collect())) == [(i, "b", i, str(i), [i]) for i in range(4)]


def test_bytes_that_are_not_utf8(spark):
    shared = bytes(range(128, 256)) * 2
    rows = [(1, b"one " + shared), (2, shared + b" two"), (3, b"\xff three")]
    docs = spark.createDataFrame(rows, "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))
    found = {r.doc_id: bytes(r.kept) for r in suffix_index.remove_repeated_strings(docs).collect()}
    assert found == {1: b"one ", 2: b" two", 3: b"\xff three"}
    words = {r.doc_id: (bytes(r.kept), r.n_words) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert words == {1: (rows[0][1], 2), 2: (rows[1][1], 2), 3: (b"\xff three", 2)}
    kept = suffix_index.without_repeated_strings(docs).select("doc_id", F.col("text").cast("binary")).collect()
    assert {r.doc_id: bytes(r.text) for r in kept} == found


def test_a_phrase_with_very_many_surroundings():
    rng, questions = np.random.default_rng(3), []
    for _ in range(50):
        around = rng.choice(100_000, 4_000, replace=False).astype(np.uint64)
        questions.append((np.full(4_000, 7, np.uint64), np.sort(around), np.zeros(4_000, np.int64)))
    questions.append((np.array([8], np.uint64), np.array([5], np.uint64), np.zeros(1, np.int64)))
    counts = Counter(a for _, around, _ in questions[:-1] for a in around.tolist())
    first = set()
    *answers, alone = suffix_index.scan_into_family(questions)
    assert alone.tolist() == [0]
    for (_, around, _), answer in zip(questions, answers):
        new = np.array([a not in first for a in around.tolist()])
        assert ((answer & repeats.LOOK_CLOSER > 0) == new).all()
        assert ((answer & repeats.ELSEWHERE > 0) == [counts[a] > 1 for a in around.tolist()]).all()
        first.update(around.tolist())


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert suffix_index.remove_repeated_strings(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
