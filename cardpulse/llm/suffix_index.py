"""Removing long byte strings that occur more than once, with a family of suffix indexes.

Suffixes are sampled at anchors chosen by content and sorted by the hash of
their first bytes. New batches are merge-scanned against every level of the
family for suffixes with the same beginning; what they add becomes a level of
its own, and levels of about equal size are merged. A family of n suffixes so
has a logarithmic number of levels, and each suffix is moved that often.

Each range of hashes has its own family, which takes one sorted run from every
batch of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import repeats
from cardpulse.llm.text_arrays import mix

# Bytes in a repeat, and at the beginning of a sampled suffix.
REPEAT_BYTES, HEAD_BYTES = 200, 40


class IndexFamily:
    """Levels of sorted suffixes, each different (beginning, surroundings) once.

    A level holds beginnings, surroundings and the number of the first suffix
    that has both, sorted by a hash of the two. However many surroundings one
    beginning has, a scan looks each suffix up once per level.
    """

    def __init__(self, size: int):
        self.levels: list[tuple[np.ndarray, ...]] = []
        self.answers = np.zeros(size, np.uint8)

    def add(self, head: np.ndarray, around: np.ndarray, number: np.ndarray) -> None:
        """Scan a run of different suffixes against all levels, note the matches on both sides, and keep what is new."""
        both = mix(head ^ mix(around))
        order = np.argsort(both)
        run = (both[order], head[order], around[order], number[order])
        known = np.zeros(len(order), bool)
        for level in self.levels:
            place = np.minimum(np.searchsorted(level[0], run[0]), len(level[0]) - 1)
            same = (level[1][place] == run[1]) & (level[2][place] == run[2])
            self.answers[run[3][same]] |= repeats.ELSEWHERE
            self.answers[level[3][place[same]]] |= repeats.ELSEWHERE
            known |= same
        level = tuple(part[~known] for part in run)
        if not len(level[0]):
            return
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = tuple(map(np.concatenate, zip(self.levels.pop(), level)))
            order = np.argsort(level[0], kind="stable")
            level = tuple(part[order] for part in level)
        self.levels.append(level)

    def finish(self) -> np.ndarray:
        """The answers, once every run has been added: a beginning with several surroundings needs a closer look."""
        if self.levels:
            _, head, _, number = map(np.concatenate, zip(*self.levels))
            order = np.argsort(head)
            twin = head[order][1:] == head[order][:-1]
            varied = np.append(twin, False) | np.append(False, twin)
            self.answers[number[order[varied]]] |= repeats.LOOK_CLOSER
        return self.answers


def scan_into_family(questions: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    sizes = [len(head) for head, _, _ in questions]
    ends = np.cumsum(sizes)
    family = IndexFamily(int(ends[-1]))
    for (head, around, _), end in zip(questions, ends):
        family.add(head, around, np.arange(end - len(head), end))
    return np.split(family.finish(), ends[:-1])


def _finder(length: int) -> repeats.RepeatFinder:
    head = min(HEAD_BYTES, length)
    return repeats.RepeatFinder(lambda texts: repeats.byte_units(texts, length, head), scan_into_family, ordered=False)


def remove_repeated_strings(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that start anywhere else as well.

    Returns ``doc_id, kept`` (the remaining bytes), ``n_bytes`` and the
    ``removed`` byte ranges. Texts count as UTF-8, matches never reach from
    one document into the next, and all occurrences go, judged on the texts as
    given. Null texts are empty; a repeated row is another occurrence. Other
    columns are left out, an empty table gives no rows.
    """

    def finish(table: pa.Table, units: repeats.Units, covered: np.ndarray) -> pa.Table:
        kept, removed = [], []
        for text, first, last in zip(table["text"].to_pylist(), units.bounds[:-1], units.bounds[1:]):
            gone, own = covered[first:last], text or b""
            kept.append(np.frombuffer(own, np.uint8)[~gone].tobytes() if gone.any() else own)
            removed.append([{"start": a, "end": b} for a, b in repeats.spans_of(gone).tolist()])
        return pa.table({
            "doc_id": table["_key"],
            "kept": pa.array(kept, pa.binary()),
            "n_bytes": pa.array(np.diff(units.bounds), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
        })

    schema = "doc_id long, kept binary, n_bytes long, removed array<struct<start: long, end: long>>"
    return repeats.mark_repeats(repeats.id_and_bytes(docs), "doc_id", _finder(length), finish, schema)


def without_repeated_strings(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` with all its columns and the repeated strings cut out of ``text``.

    Characters of which only a part was repeated are dropped whole. Null texts
    stay null, a repeated row is another occurrence, an empty table gives no
    rows, and other columns may have any name.
    """
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), others.alias("others"))

    def finish(table: pa.Table, units: repeats.Units, covered: np.ndarray) -> pa.Table:
        texts = []
        for text, first, last in zip(table["text"].to_pylist(), units.bounds[:-1], units.bounds[1:]):
            gone = covered[first:last]
            if gone.any():
                text = np.frombuffer(text, np.uint8)[~gone].tobytes().decode("utf-8", "ignore").encode()
            texts.append(text)
        return pa.table({"text": pa.array(texts, pa.binary()), "others": table["others"]})

    schema = rows.select("text", "others").schema
    cut = repeats.mark_repeats(rows, "doc_id", _finder(length), finish, schema)
    text = F.col("text").cast("string").alias("text")
    return cut.select(*[text if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])
