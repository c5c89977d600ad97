from __future__ import annotations

import random

import numpy as np

from cardpulse.llm import near_duplicates
from tests.llm.conftest import DOCUMENTS, prose


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(3)
    estimates, truths = [], []
    for _ in range(50):
        values = rng.integers(0, 2**60, 40).astype(np.uint64)
        a = rng.integers(1, 9, 40)
        b = np.maximum(1, a + rng.integers(-3, 4, 40))
        owner = np.repeat([0, 1], [a.sum(), b.sum()])
        found = near_duplicates.signatures(np.concatenate([np.repeat(values, a), np.repeat(values, b)]), owner, 2)
        estimates.append((found[0] == found[1]).mean())
        truths.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(estimates) - np.mean(truths)) < 0.02


def test_copies_share_a_group_and_others_do_not(odd_documents):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(odd_documents).collect()}
    assert groups[0] == groups[1] == groups[2] == 0
    assert groups[8] == groups[9] == 8
    assert [groups[i] for i in (3, 4, 5, 6, 7, 10)] == [3, 4, 5, 6, 7, 10]


def test_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_light_copies_among_thousands_of_heavier_ones(spark):
    # Made-up copies of one invented text. Words five apart are replaced, so
    # that each edit changes five shingles of 296.
    words = prose(30, 300).split()
    rng = random.Random(4)

    def copy(number: int, places: list[int]) -> tuple[int, str]:
        edited = {5 * place: f"edit{number}x{place}" for place in places}
        return number, " ".join(edited.get(i, word) for i, word in enumerate(words))

    light = [copy(i, rng.sample(range(10), 2)) for i in range(3)]
    heavier = [copy(i, rng.sample(range(10, 60), 7)) for i in range(3, 4000)]
    docs = spark.createDataFrame(light + heavier, "doc_id long, text string").repartition(4)
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {number: number if number >= len(light) else 0 for number, _ in light + heavier}


def test_joining_links_compares_every_text_of_other_groups():
    rng = np.random.default_rng(5)
    core = rng.integers(0, 2**32, 60)
    texts = [np.unique(np.append(rng.choice(core, rng.integers(40, 60), False), rng.integers(0, 2**32, 3))) for _ in range(60)]
    packed = [text.astype("<u4").tobytes() for text in texts]
    links = near_duplicates.joining_links(packed[:30], np.arange(30), packed[30:], np.arange(30, 60), 0.8)

    def parts(pairs: list[tuple[int, int]]) -> list[int]:
        label = list(range(60))
        for a, b in pairs:
            label = [label[a] if own == label[b] else own for own in label]
        return [label.index(own) for own in label]

    alike = near_duplicates.similarity
    every = [(a, b) for a in range(30) for b in range(30, 60) if alike(packed[a], packed[b]) >= 0.8]
    assert len(every) > len(links) > 0
    assert parts(links) == parts(every)
