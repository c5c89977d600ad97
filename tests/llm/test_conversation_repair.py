"""Repairs against a search over all lists of edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from cardpulse.llm import conversation_repair
from cardpulse.llm.conversation_repair import repair, repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
PROPER = re.compile(r"(s?(ua)+)?")


def every_repair(turns, least_bound):
    """All (cost, audit, turns) of proper outcomes up to a price."""
    found = []

    def go(i, cost, audit, out):
        if cost > least_bound:
            return
        if i == len(turns) and PROPER.fullmatch("".join(role[0] for role, _ in out)):
            found.append((cost, audit, out))
        for role in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*out, (role, "")])
        if i < len(turns):
            (role, text), fault = turns[i]
            go(i + 1, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                go(i + 1, cost + extra, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + 3 + extra, audit + "R", [*out, (other, text)])

    go(0, 0, "", [])
    return found


def run(turns):
    written = []
    rows = ((7, i, role, text, fault) for i, ((role, text), fault) in enumerate(turns))
    (report,) = [r for r in repair(rows, lambda _, role, text: written.append((role, text))) if r.complete]
    return report.cost, "".join(report.audit), written


def test_cheapest_and_first_of_all_repairs(monkeypatch):
    monkeypatch.setattr(conversation_repair, "SETTLE_AFTER", 2)
    rng = random.Random(1)
    for _ in range(400):
        turns = [
            ((rng.choice(["user", "assistant", "system", "tool"]), str(i)), rng.choice([None, None, "truncated", "blank"]))
            for i in range(rng.randint(1, 4))
        ]
        cost, audit, written = run(turns)
        assert (cost, audit, written) == min(every_repair(turns, cost), key=lambda found: found[:2])


def test_settling_changes_nothing(monkeypatch):
    """Long conversations give the same edits, however often shared ones are written down."""
    rng = random.Random(2)
    roles = ["user", "user", "assistant", "assistant", "system", "tool"]
    turns = [((rng.choice(roles), str(i)), rng.choice([None, None, "truncated", "blank"])) for i in range(3000)]
    often = run(turns)
    monkeypatch.setattr(conversation_repair, "SETTLE_AFTER", 10**9)
    assert run(turns) == often


def test_reports_and_turns(spark):
    """Every fault, nulls, ties, a repeated row, a gap and a clashing column name."""
    rows = [
        (1, 0, "system", "Be brief.", 0),
        (1, 1, "user", "Hello there", 0),
        (1, 1, "user", "Hello there", 0),
        (1, 5, "assistant", " \t", 0),
        (2, 0, "user", "Why?", 0),
        (2, 1, "assistant", "So.\n", 0),
        (3, None, None, None, 0),
        (None, 1, "user", "Lost.", 0),
        (4, 3, "assistant", "é!", 0),
    ]
    turns = spark.createDataFrame(rows, TURNS + ", fault int").repartition(3)

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    faults = [None, "truncated", "duplicate", "blank"]
    texts = [(role, text) for _, _, role, text, _ in rows[:4]]
    cost, audit, written = min(every_repair(list(zip(texts, faults)), 14), key=lambda found: found[:2])
    got = {row.conv_id: tuple(row)[1:] for row in repair_reports(turns).collect()}
    assert got == {
        1: (3, 1, 1, 1, 1, cost, audit, digest(*(f"{role}:{text}" for role, text in written))),
        2: (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?", "assistant:So.\n")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:é!")),
    }
    repaired = repaired_turns(turns).filter("conv_id = 4").orderBy("turn").collect()
    assert [tuple(row) for row in repaired] == [(4, 0, "user", ""), (4, 1, "assistant", "é!")]


def test_no_turns(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert repair_reports(nothing).collect() == [] and repaired_turns(nothing).collect() == []
