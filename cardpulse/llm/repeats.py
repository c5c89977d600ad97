"""Finding stretches of text that occur more than once in a corpus.

A stretch is ``length`` units (words or bytes) of one text. From every stretch
the gram with the smallest hash is its anchor, so equal stretches have equal
anchors, and neighbouring stretches mostly share one. Texts are dealt into
batches of bounded size, and a batch asks about its anchors, each once however
often it occurs, instead of about every stretch:

1. For each anchor the batch sends the hash of the anchor and that of the whole
   zone of stretches around it. A zone that others have too is settled.
2. Where an anchor is shared but its surroundings differ, the stretches of the
   zone are asked about one by one.

Questions are sorted and packed into arrays by ranges of the hash, so each
range gathers one row per batch. The answers come back to the batches, whose
texts stay where they are: they are stored partitioned by batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import stored
from cardpulse.llm.text_arrays import BASE, INVERSE, column_bytes, mix, powers, sliding_minimum

BATCH_BYTES = 4 << 20
PARTITION_BYTES = 64 << 20
# Stretches worked on at a time; a power of two.
SEGMENT = 1 << 19

QUESTIONS = "batch long, range long, anchors binary, zones binary, ranks binary"
ANSWERS = "batch long, range long, answers binary"
# Answers to a question: the same zone has a smaller rank elsewhere (or, where
# order does not matter, is anywhere else); ask about its stretches.
ELSEWHERE, LOOK_CLOSER = 1, 2


@dataclass
class Zones:
    """Runs of stretches with one anchor: ``first`` to ``last`` start, in text number ``owner``."""

    anchor: np.ndarray
    zone: np.ndarray
    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray


@dataclass
class Units:
    """The units of a batch of texts as one array of hash values, with each text's first unit (plus the end)."""

    values: np.ndarray
    bounds: np.ndarray
    length: int
    gram: int

    def segments(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(offset, starts, prefix sums) of stretches that lie within one text, a segment at a time."""
        inside = np.ones(max(0, len(self.values) - self.length + 1), bool)
        for end in self.bounds[1:]:
            inside[max(0, end - self.length + 1) : end] = False
        for low in range(0, len(inside), SEGMENT):
            starts = np.flatnonzero(inside[low : low + SEGMENT])
            if len(starts):
                own = self.values[low : low + SEGMENT + self.length - 1]
                sums = np.zeros(len(own) + 1, np.uint64)
                np.cumsum(own * powers(BASE, len(own)), out=sums[1:])
                yield low, starts, sums

    def zones(self) -> Zones:
        parts = []
        for low, starts, sums in self.segments():
            back = powers(INVERSE, len(sums))
            grams = mix((sums[self.gram :] - sums[: -self.gram]) * back[: len(sums) - self.gram])
            place = np.uint64(2 * SEGMENT - 1)
            ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
            anchors = (sliding_minimum(ranked, self.length - self.gram + 1)[starts] & place).astype(np.int64)
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
            heads = np.flatnonzero(new)
            first, last = starts[heads], starts[np.append(heads[1:], len(starts)) - 1]
            anchor, end = anchors[heads], last + self.length
            zone = mix((sums[end] - sums[first]) * back[first] + mix((anchor - first << 32 | end - first).astype(np.uint64)))
            # Anchors are small hashes; mixed again they spread over all ranges.
            parts.append((mix(grams[anchor]), zone, first + low, last + low))
        if not parts:
            empty, none = np.empty(0, np.uint64), np.empty(0, np.int64)
            return Zones(empty, empty, none, none, none)
        anchor, zone, first, last = map(np.concatenate, zip(*parts))
        return Zones(anchor, zone, first, last, np.searchsorted(self.bounds, first, "right") - 1)

    def stretches(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, hash) of the stretches whose start is marked in ``wanted``."""
        parts = []
        for low, starts, sums in self.segments():
            starts = starts[wanted[low + starts]]
            back = powers(INVERSE, len(sums))
            parts.append((starts + low, mix((sums[starts + self.length] - sums[starts]) * back[starts])))
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        starts, hashes = map(np.concatenate, zip(*parts))
        return starts, hashes


@dataclass
class Asked:
    """What a batch asks: each different (anchor, zone) once, with its smallest rank.

    ``question`` maps every occurrence to its question.
    """

    anchor: np.ndarray
    zone: np.ndarray
    rank: np.ndarray
    count: np.ndarray
    question: np.ndarray

    @classmethod
    def about(cls, anchor: np.ndarray, zone: np.ndarray, rank: np.ndarray) -> Asked:
        order = np.lexsort((rank, zone, anchor))
        a, z = anchor[order], zone[order]
        new = np.ones(len(order), bool)
        new[1:] = (a[1:] != a[:-1]) | (z[1:] != z[:-1])
        heads = np.flatnonzero(new)
        question = np.empty(len(order), np.int64)
        question[order] = np.cumsum(new) - 1
        return cls(a[heads], z[heads], rank[order][heads], np.diff(np.append(heads, len(order))), question)

    def rows(self, batch: int, n_ranges: int) -> pa.Table:
        """The questions packed by range of the anchor."""
        ranges = range_of(self.anchor, n_ranges)
        cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])) if len(ranges) else np.empty(0, int)
        ends = np.append(cuts[1:], len(ranges))
        pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
        return pa.table({
            "batch": pa.array([batch] * len(cuts), pa.int64()),
            "range": pa.array(ranges[cuts], pa.int64()),
            "anchors": pack(self.anchor), "zones": pack(self.zone), "ranks": pack(self.rank),
        })


def range_of(anchor: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((anchor >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)


def unpack(answers: pa.Table) -> np.ndarray:
    """A batch's answers in the order of its questions."""
    rows = sorted(zip(answers["range"].to_pylist(), answers["answers"].to_pylist()))
    return np.frombuffer(b"".join(x for _, x in rows), np.uint8)


@dataclass
class RepeatFinder:
    """How to read a batch and judge its repeats.

    ``read`` gives the units of a text column, ``answer`` the answers to the
    packed questions of one range. With ``ordered`` only repeats of a stretch
    in a document with a smaller id count; else any other occurrence does.
    """

    read: Callable[[pa.ChunkedArray], Units]
    answer: Callable[[list[tuple[np.ndarray, np.ndarray, np.ndarray]]], list[np.ndarray]]
    ordered: bool

    def ranks(self, table: pa.Table) -> np.ndarray:
        """A null id comes after all others."""
        return table["_key"].fill_null(2**63 - 1).to_numpy() if self.ordered else np.zeros(len(table), np.int64)

    def repeated(self, asked: Asked, rank: np.ndarray, answers: np.ndarray) -> np.ndarray:
        """Whether each occurrence is a repeat, by the answers and by what the batch itself holds."""
        if self.ordered:
            near = rank > asked.rank[asked.question]
        else:
            near = asked.count[asked.question] > 1
        return near | (answers[asked.question] & ELSEWHERE > 0)

    def closer(self, units: Units, zones: Zones, asked: Asked, answers: np.ndarray, rank: np.ndarray):
        """(starts, hashes, ranks) of the stretches to ask about one by one."""
        look = (answers[asked.question] & LOOK_CLOSER > 0) & (rank == asked.rank[asked.question])
        marks = np.zeros(len(units.values) + 1, np.int32)
        np.add.at(marks, zones.first[look], 1)
        np.add.at(marks, zones.last[look] + 1, -1)
        starts, hashes = units.stretches(np.cumsum(marks) > 0)
        return starts, hashes, np.searchsorted(units.bounds, starts, "right") - 1

    def covered(self, units: Units, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(units.values) + 1, np.int32)
        np.add.at(marks, first, 1)
        np.add.at(marks, last + units.length, -1)
        return np.cumsum(marks[:-1]) > 0


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the bytes of ``text``, which need not be valid UTF-8."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def mark_repeats(
    docs: DataFrame, key: str, finder: RepeatFinder, finish: Callable[[pa.Table, Units, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Apply ``finish`` to every batch of ``docs`` with a mark on each unit that a repeat covers.

    ``docs`` must not have columns named ``_key`` or ``batch``, which are added here.
    The partitioned texts stay stored on the executors' disks until
    ``spark.catalog.clearCache()``; lost ones are rebuilt from ``docs``.
    """
    context = docs.sparkSession.sparkContext
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_batches = size // BATCH_BYTES + 1
    n_parts = min(n_batches, max(size // PARTITION_BYTES, 8 * context.defaultParallelism))
    # The text has a say, so that documents without an id do not share a batch.
    batch = F.pmod(F.xxhash64(key, "text"), F.lit(n_batches))
    texts = docs.withColumn("_key", F.col(key).cast("long")).withColumn("batch", batch)
    texts = texts.repartition(n_parts, "batch").persist(StorageLevel.DISK_ONLY)
    # Once the texts are in place, the steps below group them without a shuffle.
    texts.write.format("noop").mode("overwrite").save()
    groups = texts.groupBy("batch")

    def ask_zones(table: pa.Table) -> pa.Table:
        zones = finder.read(table["text"]).zones()
        asked = Asked.about(zones.anchor, zones.zone, finder.ranks(table)[zones.owner])
        return asked.rows(table["batch"][0].as_py(), n_batches)

    def answer(table: pa.Table) -> pa.Table:
        packed = zip(*(table[c].to_pylist() for c in ("anchors", "zones", "ranks")))
        questions = [tuple(np.frombuffer(x, t) for x, t in zip(row, (np.uint64, np.uint64, np.int64))) for row in packed]
        found = [x.astype(np.uint8).tobytes() for x in finder.answer(questions)]
        return pa.table({"batch": table["batch"], "range": table["range"], "answers": pa.array(found, pa.binary())})

    def look_closer(table: pa.Table, answers: pa.Table):
        units = finder.read(table["text"])
        zones, ranks = units.zones(), finder.ranks(table)
        rank = ranks[zones.owner]
        asked, found = Asked.about(zones.anchor, zones.zone, rank), unpack(answers)
        starts, hashes, owner = finder.closer(units, zones, asked, found, rank)
        closer = Asked.about(hashes, np.zeros_like(hashes), ranks[owner])
        settled = finder.repeated(asked, rank, found)
        return units, zones, settled, starts, ranks[owner], closer

    def ask_stretches(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return Asked.about(*[np.empty(0, t) for t in (np.uint64, np.uint64, np.int64)]).rows(0, 1)
        return look_closer(table, answers)[-1].rows(table["batch"][0].as_py(), n_batches)

    def finish_batch(table: pa.Table, answers: pa.Table) -> pa.Table:
        of_zones = answers.filter(pa.compute.equal(answers["step"], 1))
        of_stretches = answers.filter(pa.compute.equal(answers["step"], 2))
        units, zones, settled, starts, rank, closer = look_closer(table, of_zones)
        single = starts[finder.repeated(closer, rank, unpack(of_stretches))]
        first = np.concatenate([zones.first[settled], single])
        last = np.concatenate([zones.last[settled], single])
        return finish(table, units, finder.covered(units, first, last))

    zone_answers = stored(groups.applyInArrow(ask_zones, QUESTIONS).groupBy("range").applyInArrow(answer, ANSWERS))
    questions = groups.cogroup(zone_answers.groupBy("batch")).applyInArrow(ask_stretches, QUESTIONS)
    stretch_answers = stored(questions.groupBy("range").applyInArrow(answer, ANSWERS))
    both = zone_answers.withColumn("step", F.lit(1)).unionByName(stretch_answers.withColumn("step", F.lit(2)))
    return groups.cogroup(both.groupBy("batch")).applyInArrow(finish_batch, schema)


def spans_of(marked: np.ndarray) -> np.ndarray:
    """Start and end of every run of marks."""
    edges = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.column_stack([np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)])


def byte_units(texts: pa.ChunkedArray, length: int, gram: int) -> Units:
    from cardpulse.llm.text_arrays import BYTE_VALUES

    data, offsets = column_bytes(texts)
    return Units(BYTE_VALUES[data], offsets, length, gram)
