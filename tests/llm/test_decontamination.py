from __future__ import annotations

import random

from cardpulse.llm import decontamination
from tests.llm.conftest import prose


def _distance(item: str, text: str) -> int:
    """Edit distance of the item to the closest part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 30)))
        assert decontamination.Item(item, 3).best(text)[0] == _distance(item, text)


def test_finds_items_with_few_edits_and_leaves_others(spark):
    item = prose(20, 30)
    edited = item.upper().replace(" ", "  ", 3).replace("A", "Z", 2)
    docs = [(1, f"{prose(21, 50)} {item}, {prose(22, 50)}"), (2, f"{prose(23, 9)} {edited}"), (3, prose(24, 200)), (4, None)]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(1, 7, 0), (2, 7, 2)}
    assert {(r.start, r.end) for r in found if r.doc_id == 1} == {(50, 80)}
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).count() == 0


def test_the_range_of_words_fits_an_edited_match():
    words = prose(30, 40).split()
    matcher = decontamination.Matcher([(1, " ".join(words))], 0.2)
    before, after = ["zz", "zzz"], ["yy", "yyy"]
    for kept in (words, words[1:], words[:-1], words[:9] + words[10:], words[:20] + ["zz"] + words[20:]):
        (match,) = matcher.matches(" ".join(before + kept + after))
        assert match[2:] == (2, 2 + len(kept))


def test_finds_every_text_of_an_item_id(spark, monkeypatch):
    one, two, three = (prose(seed, 30) for seed in (60, 61, 62))
    documents = spark.createDataFrame([(i, text) for i, text in enumerate((one, two, three))], "doc_id long, text string")
    items = [(0, one), (0, two), (0, two.upper()), (5, two), (None, three), (None, one)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.BLOCK_CHARACTERS, 200):
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", size)
        found = decontamination.benchmark_matches(documents, benchmark).collect()
        pairs = sorted(((r.doc_id, r.item_id) for r in found), key=str)
        assert pairs == [(0, 0), (0, None), (1, 0), (1, 5), (2, None)]
