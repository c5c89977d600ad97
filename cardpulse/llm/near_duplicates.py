"""Near-duplicate documents by weighted MinHash signatures of word shingles.

A text is the multiset of its five-word shingles. Its signature follows
BagMinHash: every shingle starts Poisson processes over the range of its
multiplicity, laid out in doubling layers, whose points fall into the slots of
the signature; the smallest point of a slot is kept, and two signatures agree
in a slot with the probability of the weighted Jaccard similarity. A process
is followed only while it can still lower a slot.

Texts that agree in a band of slots are candidates, and candidates are verified
on their whole shingle multisets. This takes two steps, so that a large group
of copies costs little. First each text of a band bucket meets up to four
leaders, and the verified links are joined into groups; most copies find their
group here. Then the texts of a bucket that are still in different groups are
compared with each other, in parts of bounded size that are spread over the
tasks, and only links that join two groups are returned. So any two texts that
share a bucket are either compared or in one group already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.frames import id_and_text, stored, with_null_ids
from cardpulse.llm.text_arrays import BASE, column_bytes, mix, runs_of, word_hashes, words
from cardpulse.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity of 0.8 shares a band with probability 0.9994, one at
# 0.5 with probability 0.14.
BANDS, ROWS = 40, 8
# Texts of a band bucket that all others of the bucket meet first.
LEADERS = 4
TEXTS_AT_A_TIME, SHINGLES_AT_A_TIME = 256, 20_000
# Bytes of shingles on either side of a comparison of many texts with many.
PART_BYTES = 8_000_000


def text_key(text: str) -> int:
    """A number for a text: equal texts, and no others, share it."""
    digest = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Shingle hashes of each text, repeats included.

    A text of fewer words is one shingle; one without words has none.
    """
    data, offsets = column_bytes(texts)
    starts, ends = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    firsts = np.searchsorted(starts, offsets)
    for first, last in zip(firsts[:-1], firsts[1:]):
        own = hashes[first:last]
        yield runs_of(own, min(size, len(own))) if len(own) else own


def uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from hashes."""
    return ((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(elements: np.ndarray, owner: np.ndarray, n_texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """One row per text: the smallest point of each slot over the text's multiset of elements.

    ``owner`` gives each element's text. Texts without elements keep infinity.
    """
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    weight = np.diff(np.append(first, len(elements)))
    seed, owner = elements[first], owner[first]
    # Layer 0 covers multiplicities [0, 1), layer j covers [2^(j-1), 2^j).
    parts, start, width, number = [], 0, 1, 0
    while len(seed):
        layer = np.uint64(number * BASE % 2**64)
        parts.append((mix(seed ^ layer), owner, weight, np.full(len(seed), start), np.full(len(seed), width)))
        start, width, number = start + width, start + width, number + 1
        more = weight > start
        seed, owner, weight = seed[more], owner[more], weight[more]
    smallest = np.full((n_texts, slots), np.inf)
    if not parts:
        return smallest
    seed, owner, weight, start, width = map(np.concatenate, zip(*parts))
    point = np.zeros(len(seed))
    while len(seed):
        seed = mix(seed + np.uint64(BASE))
        point = point - np.log(uniform(seed)) / width
        where = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        slot = owner * slots + (where % np.uint64(slots)).astype(np.int64)
        # A layer that the multiplicity covers in part keeps the points in that part.
        inside = (width == 1) | (start + uniform(mix(where)) * width < weight)
        np.minimum.at(smallest.ravel(), slot[inside], point[inside])
        alive = point < smallest.max(axis=1)[owner]
        seed, owner, weight, start, width, point = (x[alive] for x in (seed, owner, weight, start, width, point))
    return smallest


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One number per text and band of its signature."""
    rows = smallest.view(np.uint64).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(BASE) + rows[:, :, k])
    return keys.view(np.int64)


def text_bands(texts: pa.Array) -> Iterator[list[int]]:
    """The band keys of each text; none for a text without words. Some texts are worked on at a time."""
    held: list[np.ndarray] = []

    def finish() -> Iterator[list[int]]:
        owner = np.repeat(np.arange(len(held)), [len(own) for own in held])
        keys = band_keys(signatures(np.concatenate(held), owner, len(held)))
        yield from (key if len(own) else [] for key, own in zip(keys.tolist(), held))
        held.clear()

    for own in shingles(texts):
        held.append(own)
        if len(held) == TEXTS_AT_A_TIME or len(own) > SHINGLES_AT_A_TIME:
            yield from finish()
    if held:
        yield from finish()


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, bands`` of every document; ``bands`` is empty for texts without words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands = list(text_bands(pa.array(batch["text"])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text"].map(text_key), "bands": bands})

    return id_and_text(docs).mapInPandas(sketch, "doc_id long, text_key long, bands array<long>")


def multisets(docs: DataFrame) -> DataFrame:
    """``text_key`` and the text's shingles as sorted 32-bit numbers; the nth repeat has a number of its own."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for own in shingles(pa.array(batch["text"])):
                values, counts = np.unique(own, return_counts=True)
                nth = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
                numbers = mix(np.repeat(values, counts) + nth.astype(np.uint64)) >> np.uint64(32)
                packed.append(np.sort(numbers).astype("<u4").tobytes())
            yield pd.DataFrame({"text_key": batch["text"].map(text_key), "shingles": packed})

    return docs.mapInPandas(collect, "text_key long, shingles binary").dropDuplicates(["text_key"])


def similarity(a: bytes, b: bytes) -> float:
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    shared = len(np.intersect1d(x, y))
    return shared / max(1, len(x) + len(y) - shared)


def bucket_members(sketched: DataFrame) -> DataFrame:
    """``text_key, bucket`` of every different text and band."""
    return sketched.dropDuplicates(["text_key"]).select("text_key", F.explode("bands").alias("bucket"))


def with_leaders(members: DataFrame) -> DataFrame:
    """``members`` of buckets with two texts or more, and up to four ``leaders`` of the bucket."""
    # The same few orders for all buckets: texts that share many buckets then share their leaders.
    firsts = [F.min_by("text_key", F.xxhash64("text_key", F.lit(order))) for order in range(LEADERS)]
    chosen = F.array_distinct(F.array(*firsts))
    # The leaders are dealt out anew, so that both sides of the join are
    # shuffled for it: adaptive execution can then split a very full bucket.
    leaders = members.groupBy("bucket").agg(chosen.alias("leaders"), F.count("*").alias("n_texts"))
    return members.join(leaders.filter("n_texts > 1").hint("rebalance"), "bucket")


def candidates(led: DataFrame) -> DataFrame:
    """Pairs ``text_key, leader`` of texts that share a band bucket."""
    met = led.select("text_key", F.explode("leaders").alias("leader"))
    pair = [F.greatest("text_key", "leader").alias("text_key"), F.least("text_key", "leader").alias("leader")]
    return met.filter("text_key != leader").select(*pair).distinct()


def known_shingles(docs: DataFrame, sketched: DataFrame, pairs: DataFrame) -> DataFrame:
    """The multisets of all texts in ``pairs``, each taken from one document."""
    keys = pairs.select("text_key").union(pairs.select("leader")).distinct()
    holders = sketched.join(keys, "text_key", "left_semi").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    texts = id_and_text(docs).join(holders.select("doc_id").distinct(), "doc_id", "left_semi")
    return multisets(texts.select("text"))


def verified_links(pairs: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs``, as ``a, b``, whose shingle multisets are at least ``threshold`` alike."""

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = [similarity(x, y) >= threshold for x, y in zip(batch["own"], batch["other"])]
            yield batch.loc[linked, ["text_key", "leader"]].set_axis(["a", "b"], axis=1)

    return (
        pairs.join(known.withColumnRenamed("shingles", "own"), "text_key")
        .join(known.select(F.col("text_key").alias("leader"), F.col("shingles").alias("other")), "leader")
        .select("text_key", "leader", "own", "other")
        .mapInPandas(alike, "a long, b long")
    )


def joining_links(
    seekers: list[bytes], seeker_groups: np.ndarray, others: list[bytes], other_groups: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Pairs of groups that a seeker and another text tie, without pairs that earlier ones imply."""
    sizes = np.array([len(own) // 4 for own in others])
    order = np.argsort(sizes, kind="stable")
    sizes, other_groups = sizes[order], other_groups[order]
    ends = np.append(0, np.cumsum(sizes))
    vocabulary, numbers = np.unique(np.frombuffer(b"".join(others[i] for i in order), "<u4"), return_inverse=True)
    names, labels = np.unique(np.append(seeker_groups, other_groups), return_inverse=True)
    # What each group has been joined to so far.
    joined = np.arange(len(names))
    seeker_labels, other_labels = labels[: len(seekers)], labels[len(seekers) :]
    held = np.zeros(len(vocabulary) + 1, bool)
    links = []
    for own, label in zip(seekers, seeker_labels):
        values = np.frombuffer(own, "<u4")
        # Texts of very different sizes cannot be alike enough.
        first = np.searchsorted(sizes, int(len(values) * threshold))
        last = np.searchsorted(sizes, int(len(values) / threshold) + 1, "right")
        apart = joined[other_labels[first:last]] != joined[label]
        if not apart.any():
            continue
        places = np.searchsorted(vocabulary, values)
        places = places[vocabulary[np.minimum(places, len(vocabulary) - 1)] == values]
        held[places] = True
        running = np.append(0, np.cumsum(held[numbers[ends[first] : ends[last]]], dtype=np.int64))
        held[places] = False
        shared = np.diff(running[ends[first : last + 1] - ends[first]])
        alike = shared / np.maximum(1, len(values) + sizes[first:last] - shared) >= threshold
        for other in np.unique(other_labels[first:last][alike & apart]):
            if joined[other] != joined[label]:
                links.append((int(names[label]), int(names[other])))
                joined[joined == joined[other]] = joined[label]
    return links


def links_between_groups(led: DataFrame, known: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of groups that two texts of one bucket tie, neither of them a leader.

    ``labels`` gives the group (``component``) of a text (``vertex``); a text
    without one is a group by itself.
    """
    texts = known.select("text_key", F.length("shingles").cast("long").alias("bytes")).join(
        labels.withColumnRenamed("vertex", "text_key"), "text_key", "left"
    )
    texts = texts.select("text_key", "bytes", F.coalesce("component", "text_key").alias("group"))
    unmet = led.filter("n_texts > size(leaders) + 1 AND NOT array_contains(leaders, text_key)")
    unmet = stored(unmet.select("text_key", "bucket").join(texts, "text_key"))
    groups = unmet.groupBy("bucket", "group").agg(F.sum("bytes").alias("bytes"))
    # Texts of a bucket's largest group need no comparison with each other:
    # all others seek through the whole bucket.
    buckets = groups.groupBy("bucket").agg(
        F.max_by("group", F.struct("bytes", "group")).alias("largest"),
        F.ceil(F.sum("bytes") / PART_BYTES).alias("parts"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / PART_BYTES).alias("seeker_parts"),
    )
    mixed = unmet.join(buckets.filter("seeker_parts > 0").hint("rebalance"), "bucket")

    def dealt(rows: DataFrame, seeks: bool, own: str, across: str) -> DataFrame:
        """Each text in one part of its own side, once for every part of the other side."""
        part, every = F.pmod(F.xxhash64("text_key"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(across) - 1))
        return rows.select("text_key", "group", "bucket", F.lit(seeks).alias("seeks"), part.alias(own), every.alias(across))

    seekers = dealt(mixed.filter("group != largest"), True, "seeker_parts", "parts")
    sides = seekers.unionByName(dealt(mixed, False, "parts", "seeker_parts"))

    def compare(side: pd.DataFrame) -> pd.DataFrame:
        seeks = side["seeks"].to_numpy()
        one, two = side[seeks], side[~seeks]
        links = []
        if len(one) and len(two):
            groups = one["group"].to_numpy(), two["group"].to_numpy()
            links = joining_links(list(one["shingles"]), groups[0], list(two["shingles"]), groups[1], threshold)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return sides.join(known, "text_key").groupBy("bucket", "seeker_parts", "parts").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id`` for every document: its group's smallest ``doc_id``.

    Documents with equal texts are in one group, null texts count as empty,
    and texts without words are grouped with equal ones only. A null
    ``doc_id`` comes before all others and gives a null ``group_id``. Repeated
    rows stay, other columns are left out, an empty table gives no rows.
    """
    sketched = stored(sketches(docs))
    led = stored(with_leaders(bucket_members(sketched)))
    pairs = stored(candidates(led))
    known = stored(known_shingles(docs, sketched, pairs))
    labels = stored(connected_components(verified_links(pairs, known, threshold)))
    joined = connected_components(links_between_groups(led, known, labels, threshold))
    grouped = (
        sketched.select("doc_id", "text_key")
        .join(labels.withColumnRenamed("vertex", "text_key"), "text_key", "left")
        .select("doc_id", F.coalesce("component", "text_key").alias("vertex"))
        .join(joined, "vertex", "left")
        .select("doc_id", F.coalesce("component", "vertex").alias("_group"))
    )
    grouped = stored(grouped)
    firsts = grouped.groupBy("_group").agg(F.min("doc_id").alias("group_id")).hint("rebalance")
    return with_null_ids(grouped.join(firsts, "_group").select("doc_id", "group_id")).withColumn(
        "group_id", F.nullif(F.col("group_id"), F.lit(-(2**63)))
    )
