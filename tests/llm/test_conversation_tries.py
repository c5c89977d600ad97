"""The prefix tree against one built by plain recursion. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cardpulse.llm import conversation_tries
from tests.helpers import assert_same_rows

TURNS = "conv_id long, turn long, role string, text string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node, from the conversations' turns in order."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def sums(path):
        own = (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [sums(child) for child in children.get(path, [])]
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    nodes = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes.append((min(own), len(path), parent, len(own), len(children.get(path, [])), *sums(path), digest))
    return nodes


def made_up(n: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations over so few different turns that many begin alike, some of them empty."""
    rng = random.Random(seed)
    texts = ["", "hello there", "what  is\tthis", "no", "é " * 3]
    return {
        i * 997: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
        for i in range(n)
    }


@pytest.mark.parametrize("narrow", [False, True])
def test_tree_matches_recursion(spark, monkeypatch, narrow):
    """Also with a sketch so small that it proves next to nothing, and ids of one node in many parts."""
    if narrow:
        monkeypatch.setattr(conversation_tries, "BLOCK", 64)
        monkeypatch.setattr(conversation_tries, "LARGEST_ROW", 16)
    monkeypatch.setattr(conversation_tries, "IDS_PER_PART", 5000)
    conversations = made_up(300, 1)
    conversations[10**12] = [("user", "a long talk")] * 3000
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_tries.prefix_tree(turns, ids).collect()
    conversations[10**12] = conversations[10**12][:40]  # deeper nodes follow a simple rule
    deep = [row for row in got if row.conv_id == 10**12 and row.depth > 40]
    assert len(deep) == 2960 and {(row.parent_conv_id, row.n_convs, row.saved_tokens) for row in deep} == {(10**12, 1, 0)}
    shallow = [row for row in got if not (row.conv_id == 10**12 and row.depth >= 40)]
    assert_same_rows(shallow, [row for row in expected_nodes(conversations) if not (row[0] == 10**12 and row[1] == 40)])


def test_odd_rows(spark):
    """Nulls, repeated rows, ties and clashing column names."""
    rows = [
        (1, None, None, None, "x"),
        (1, 0, "user", "a", "x"),
        (1, 0, "user", "a", "y"),
        (2, 5, "", "", None),
        (None, 1, "user", "lost", None),
        (3, None, "user", "b", None),
        (3, None, "user", "a", None),
    ]
    turns = spark.createDataFrame(rows, TURNS + ", tail string")
    got = conversation_tries.prefix_tree(turns, turns.select("conv_id")).collect()
    user = [("user", "a")]
    assert_same_rows(got, expected_nodes({1: [("", ""), *user, *user], 2: [("", "")], 3: [*user, ("user", "b")]}))


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_tries.prefix_tree(nothing, nothing.select("conv_id")).collect() == []
