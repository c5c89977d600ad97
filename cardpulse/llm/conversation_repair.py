"""The cheapest edits that give a conversation a proper structure, with an audit trail.

A proper conversation is empty, or has turns of user and assistant in
alternation, with one system turn before them at most and the assistant last.
Turns may be kept, given another role, deleted or inserted at a price. Of
equally cheap repairs, the one whose audit (the initials of its edits, in order)
comes first is chosen.

The search keeps one cheapest list of edits for each of the four places in the
pattern where the turns so far can leave off. The lists share their beginnings:
an edit is a node linked to the edit before it, with a rolling hash of all edits
so far and links to its 2nd, 4th, 8th ... ancestor. Two equally cheap lists are
compared at their first difference, which these links find in logarithmic time.
Edits that all lists share are final; they are written down and dropped, so a
conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Where the turns so far leave off: before any turn, after a system turn, after
# a user turn, after an assistant turn. The first and the last may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
# The place after a user or assistant turn that is given its role to fit.
FITTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# From any place, the turns to come can be made to fit as they would from any
# other for this much at most: two insertions and one deletion.
FARTHEST = 2 * INSERT_COST + DELETE_COST
LEGAL_PAIRS = {"su", "ua", "au"}
# Turns after which the edits that all lists share are written down.
SETTLE_AFTER = 512


class Edit:
    """An edit linked to the ones before it."""

    __slots__ = ("letter", "depth", "digest", "up")

    def __init__(self, letter: str, before: Edit | None):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.digest = (before.digest * 1_000_003 + ord(letter)) % (2**61 - 1) if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def at(self, depth: int) -> Edit:
        """The ancestor (or the edit itself) at this depth."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node


def same(one: Edit, other: Edit) -> bool:
    """Whether two lists of edits are equal. Equal hashes are verified, edit by edit up to the first shared one."""
    if one.digest != other.digest or one.depth != other.depth:
        return False
    while one is not other:
        if one.letter != other.letter:
            return False
        one, other = one.up[0], other.up[0]
    return True


def fork(one: Edit, other: Edit) -> tuple[Edit, Edit]:
    """The first edits of the two lists that differ; of a list that begins with the other one whole, the last shared ones."""
    depth = min(one.depth, other.depth)
    one, other = one.at(depth), other.at(depth)
    if same(one, other):
        return one, other
    for k in reversed(range(len(one.up))):
        # A jump leaves fewer ancestors to jump to.
        if k < len(one.up) and not same(one.up[k], other.up[k]):
            one, other = one.up[k], other.up[k]
    return one, other


def comes_first(one: Edit, other: Edit) -> bool:
    a, b = fork(one, other)
    return a.letter < b.letter if a.letter != b.letter else one.depth < other.depth


def letters(last: Edit, root: Edit) -> str:
    """The initials of the edits after ``root``."""
    found = []
    while last is not root:
        found.append(last.letter)
        last = last.up[0]
    return "".join(reversed(found))


class Search:
    """The cheapest edits so far for each place in the pattern."""

    def __init__(self) -> None:
        self.root = Edit("", None)
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}
        self._insert()

    def _offer(self, to: dict[int, tuple[int, Edit]], place: int, cost: int, before: Edit, letter: str) -> None:
        known = to.get(place)
        if known is None or cost < known[0]:
            to[place] = cost, Edit(letter, before)
        elif cost == known[0]:
            edit = Edit(letter, before)
            if comes_first(edit, known[1]):
                to[place] = cost, edit

    def _insert(self) -> None:
        """Allow for inserted turns here. More than two in a row never pay."""
        for _ in range(2):
            for place, (cost, edit) in list(self.best.items()):
                self._offer(self.best, FITTED[place], cost + INSERT_COST, edit, INSERT)

    def turn(self, initial: str, unusable: bool, truncated: bool) -> None:
        """Take in the next turn. An ``unusable`` one must go."""
        extra = TRUNCATED_COST if truncated else 0
        after: dict[int, tuple[int, Edit]] = {}
        for place, (cost, edit) in self.best.items():
            self._offer(after, place, cost + DELETE_COST, edit, DELETE)
            if not unusable:
                if (place, initial) in NEXT:
                    self._offer(after, NEXT[place, initial], cost + extra, edit, KEEP)
                self._offer(after, FITTED[place], cost + REROLE_COST + extra, edit, REROLE)
        self.best = after
        self._insert()
        least = min(cost for cost, _ in self.best.values())
        self.best = {place: own for place, own in self.best.items() if own[0] <= least + FARTHEST}

    def settled(self) -> str:
        """Initials of the edits that all lists share; the lists go on without them."""
        ends = [edit for _, edit in self.best.values()]
        shared = ends[0]
        for edit in ends[1:]:
            a, b = fork(shared, edit)
            shared = a if same(a, b) else a.up[0]
        done = letters(shared, self.root)
        if done:
            new = {id(shared): Edit("", None)}

            def rebuilt(edit: Edit) -> Edit:
                chain = []
                while id(edit) not in new:
                    chain.append(edit)
                    edit = edit.up[0]
                last = new[id(edit)]
                for old in reversed(chain):
                    last = new[id(old)] = Edit(old.letter, last)
                return last

            self.best = {place: (cost, rebuilt(edit)) for place, (cost, edit) in self.best.items()}
            self.root = new[id(shared)]
        return done

    def finish(self) -> tuple[int, str]:
        """The price of the cheapest repair, and its edits that are not settled yet."""
        ends = [self.best[place] for place in (START, ASSISTANT) if place in self.best]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and comes_first(other, edit)):
                cost, edit = other_cost, other
        return cost, letters(edit, self.root)


@dataclass
class Report:
    """What was found in a conversation and done about it."""

    conv_id: int
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: list[str] = field(default_factory=list)
    complete: bool = False


def repair(
    turns: Iterator[tuple[int, int | None, str, str, str]], write: Callable[[Report, str, str], None]
) -> Iterator[Report]:
    """Repair conversations from their ordered turns ``(conv_id, turn, role, text, fault)``.

    ``write`` gets every turn of the repaired conversation, in order. The report
    of a conversation comes when it is complete, and before that now and then.
    """
    report: Report | None = None

    def apply(edits: str) -> None:
        nonlocal place
        report.audit.append(edits)
        for letter in edits:
            role, text = ("", "") if letter == INSERT else waiting.popleft()
            if letter == DELETE:
                continue
            place = NEXT[place, role[:1]] if letter == KEEP else FITTED[place]
            write(report, role if letter == KEEP else ("user" if place == USER else "assistant"), text)

    def close() -> Report:
        report.cost, rest = search.finish()
        apply(rest)
        report.gaps = last_turn - first_turn + 1 - distinct if distinct else 0
        report.complete = True
        return report

    for conv_id, turn, role, text, fault in turns:
        if report is None or conv_id != report.conv_id:
            if report is not None:
                yield close()
            report, search, waiting, place = Report(conv_id), Search(), deque(), START
            before, seen, first_turn, last_turn, distinct = None, 0, None, None, 0
        if turn is not None and turn != last_turn:
            first_turn, last_turn, distinct = turn if first_turn is None else first_turn, turn, distinct + 1
        if before is not None and before + role[:1] not in LEGAL_PAIRS:
            report.illegal += 1
        before = role[:1]
        if fault:
            setattr(report, fault, getattr(report, fault) + 1)
        waiting.append((role, text))
        search.turn(before, fault in ("blank", "duplicate"), fault == "truncated")
        seen += 1
        if seen % SETTLE_AFTER == 0:
            apply(search.settled())
            yield report
    if report is not None:
        yield close()


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault`` of all turns, those of a conversation together and in order.

    The first fault counts: ``blank`` (only white space), ``duplicate`` (an
    earlier turn of the conversation has the same role and text) or
    ``truncated`` (the last character but white space ends no sentence).
    """
    own = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    earlier = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    return own.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(*order)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        turn = [None if missing else int(t) for t, missing in zip(batch["turn"], batch["turn"].isna())]
        yield from zip(batch["conv_id"].tolist(), turn, batch["role"], batch["text"], batch["fault"])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The conversations as repaired: ``conv_id, turn, role, text``, with turns numbered from 0.

    See :func:`repair_reports` for the rules and for odd rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        last = None, 0

        def write(report: Report, role: str, text: str) -> None:
            nonlocal last
            last = report.conv_id, last[1] + 1 if last[0] == report.conv_id else 0
            held.append((*last, role, text))

        for _ in repair(_rows(batches), write):
            if len(held) >= 1000:
                yield pd.DataFrame(held, columns=["conv_id", "turn", "role", "text"])
                held.clear()
        yield pd.DataFrame(held, columns=["conv_id", "turn", "role", "text"])

    return with_faults(turns).mapInPandas(run, "conv_id long, turn long, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair does, from rows of ``conv_id, turn, role, text``.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault, ``illegal`` the neighbours whose
    roles may not follow each other. ``cost`` is the price of the cheapest
    repair and ``audit`` its edits: K keeps a turn, R gives it another role, D
    deletes it, I inserts an empty one. Blank and duplicate turns are always
    deleted. ``repaired_sha256`` is a checksum of the repaired turns, written
    as ``role:text`` on lines of their own.

    Roles are told apart by their first letter. Turns are ordered by ``turn``
    (null first), equal ones by role and text. A null role or text counts as
    one space; rows without ``conv_id`` and other columns are left out. An
    empty table gives no rows.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv_id", *counts, "audit", "repaired_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests: dict[int, hashlib._Hash] = {}
        done: list[tuple] = []

        def write(report: Report, role: str, text: str) -> None:
            line = f"{role}:{text}".encode("utf-8", "replace")
            if report.conv_id in digests:
                digests[report.conv_id].update(b"\n" + line)
            else:
                digests[report.conv_id] = hashlib.sha256(line)

        for report in repair(_rows(batches), write):
            if not report.complete:
                continue
            digest = digests.pop(report.conv_id, hashlib.sha256()).hexdigest()
            done.append((report.conv_id, *[getattr(report, c) for c in counts], "".join(report.audit), digest))
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=columns)
                done.clear()
        yield pd.DataFrame(done, columns=columns)

    longs = ", ".join(f"{c} long" for c in counts)
    return with_faults(turns).mapInPandas(run, f"conv_id long, {longs}, audit string, repaired_sha256 string")
