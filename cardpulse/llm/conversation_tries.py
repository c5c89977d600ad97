"""The prefix tree of conversations: which ones begin alike, and how many tokens sharing would save.

A node stands for a distinct sequence of first turns (role and text); its
members are the conversations that begin with it. Most prefixes belong to one
conversation only. To find them without a shuffle, a count-min sketch counts
the digests of all prefixes first: its estimates are never too low, so an
estimate of one proves that a prefix, and with it everything after, belongs to
one conversation. The nodes of such tails are written down where they are; only
prefixes that may be shared are shuffled and grouped exactly.

Turns are read in order, one at a time, so a conversation of any length takes
little memory. Prefixes are told apart by 128-bit digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.frames import stored

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)
# The sketch has four rows of counters. It grows with the number of turns up to
# 64 MB, which is sent to every executor; beyond, it proves fewer tails and
# more prefixes are grouped exactly, with the same result.
SKETCH_ROWS, LARGEST_ROW, COUNTERS_PER_PREFIX = 4, 1 << 24, 4
BLOCK = 1 << 16
# Conversations that end at one node are listed in parts of at most so many ids.
IDS_PER_PART = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()
WORDS = r"[^\x20\x09-\x0D]+"


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, prefix, parent, words, is_end`` for every conversation at every depth, 0 included.

    Rows of a conversation stay together and in order.
    """
    steps = turns.select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("step"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    starts = steps.select("conv_id").union(conversations.select(F.col("conv_id").cast("long"))).distinct()
    starts = starts.selectExpr("conv_id", "0 AS step", "0L AS turn", "'' AS role", "'' AS text")
    order = ["conv_id", "step", F.col("turn").asc_nulls_first(), "role", "text"]
    # Dealt out by a hash of the id: by the id itself, Spark would trust the parts of
    # the union to be dealt out alike already, which adaptive execution can undo.
    dealt = steps.unionByName(starts).filter("conv_id IS NOT NULL").repartition(F.xxhash64("conv_id"))
    ordered = dealt.sortWithinPartitions(*order)
    ordered = ordered.select("conv_id", "step", "role", "text", F.regexp_count("text", F.lit(WORDS)).alias("words"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "depth", "prefix", "parent", "words", "is_end"]
        last = None  # written once the next row shows whether its conversation goes on
        for batch in batches:
            rows = []
            for conv_id, step, role, text, words in zip(*(batch[c].tolist() for c in batch.columns)):
                if last:
                    rows.append((*last, step == 0))
                if step == 0:
                    last = conv_id, 0, ROOT, None, 0
                else:
                    role = role.encode("utf-8", "replace")
                    turn = b"%b%d:%b%b" % (last[2], len(role), role, text.encode("utf-8", "replace"))
                    last = conv_id, last[1] + 1, hashlib.blake2b(turn, digest_size=DIGEST_BYTES).digest(), last[2], words
            yield pd.DataFrame(rows, columns=columns)
        if last:
            yield pd.DataFrame([(*last, True)], columns=columns)

    return ordered.mapInPandas(
        chain, "conv_id long, depth long, prefix binary, parent binary, words long, is_end boolean"
    )


def counters(digests: pd.Series, width: int) -> np.ndarray:
    """The counter of every digest in each row of the sketch, as places in the whole sketch."""
    parts = np.frombuffer(b"".join(digests), "<u4").reshape(-1, SKETCH_ROWS)
    return parts % np.uint32(width) + np.arange(SKETCH_ROWS, dtype=np.int64) * width


def sketch(paths: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of the prefixes; counters stop at two, as only one and more are told apart."""

    def add(cells: np.ndarray, more: np.ndarray) -> None:
        np.minimum(cells + more, 2, out=cells)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            if len(batch):
                places, times = np.unique(counters(batch["prefix"], width), return_counts=True)
                cells[places] = np.minimum(cells[places] + times, 2)
        for number, block in enumerate(np.split(cells, range(BLOCK, len(cells), BLOCK))):
            if block.any():
                yield pd.DataFrame({"block": [number], "cells": [block.tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells in zip(batch["block"], batch["cells"]):
                own = np.frombuffer(cells, np.uint8)
                add(merged.setdefault(number, np.zeros(len(own), np.uint8)), own)
        yield pd.DataFrame({"block": list(merged), "cells": [own.tobytes() for own in merged.values()]})

    schema = "block int, cells binary"
    blocks = paths.select("prefix").mapInPandas(count, schema).repartition("block").mapInPandas(merge, schema)
    whole = np.zeros(SKETCH_ROWS * width, np.uint8)
    for block in blocks.toLocalIterator():
        whole[block.block * BLOCK : block.block * BLOCK + len(block.cells)] = np.frombuffer(block.cells, np.uint8)
    return whole


def screened(paths: DataFrame) -> DataFrame:
    """``paths`` with ``tail``: 0 where a prefix may be shared, 1 at the first proven single one, 2 after it."""
    width = BLOCK // SKETCH_ROWS
    n_prefixes = paths.count()
    while width < min(LARGEST_ROW, COUNTERS_PER_PREFIX * n_prefixes):
        width *= 2
    shared = paths.sparkSession.sparkContext.broadcast(sketch(paths, width))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alone = False  # whether the current conversation has left the others
        for batch in batches:
            if len(batch):
                single = shared.value[counters(batch["prefix"], width)].min(axis=1) == 1
                tails = []
                for depth, proven in zip(batch["depth"].tolist(), single.tolist()):
                    before = alone and depth > 0
                    alone = before or (proven and depth > 0)
                    tails.append(before + alone)
                yield batch.assign(tail=tails)

    fields = "conv_id long, depth long, prefix binary, parent binary, words long, is_end boolean, tail int"
    return paths.mapInPandas(screen, fields)


def end_digests(ends: DataFrame) -> DataFrame:
    """``prefix, ends_sha256``: a checksum of the ids (ascending, joined by commas) of the conversations that end there."""
    parts = ends.groupBy("prefix", F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["prefix", "ends_sha256"]
        current, so_far = None, hashlib.sha256()
        for batch in batches:
            done = []
            for prefix, ids in zip(batch["prefix"], batch["ids"]):
                if prefix != current:
                    if current is not None:
                        done.append((current, so_far.hexdigest()))
                    current, so_far = prefix, hashlib.sha256(ids.encode())
                else:
                    so_far.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([(current, so_far.hexdigest())], columns=columns)

    ordered = parts.repartition("prefix").sortWithinPartitions("prefix", "part").select("prefix", "ids")
    return ordered.mapInPandas(digest, "prefix binary, ends_sha256 string")


def _shared_nodes(paths: DataFrame) -> DataFrame:
    """Exact groups of the prefixes that may be shared, with their children counted."""
    nodes = (
        paths.filter("tail = 0")
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("parent").alias("parent"),
            F.min("words").alias("words"),
            F.count("*").alias("n_convs"),
        )
    )
    nodes = stored(nodes)
    children = nodes.select("parent").union(paths.filter("tail = 1").select("parent")).groupBy("parent")
    children = children.agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "prefix")
    return stored(nodes.join(children, "prefix", "left").fillna(0, ["n_children"]))


def _subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``prefix, n_leaves, saved_tokens`` of every node that may be shared.

    Every node is owned by its smallest member, whose path leads through all
    nodes above. So what a conversation owns from some depth on is summed up
    along its path, and each node adds up the sums of its members.
    """
    nothing = [F.lit(0).cast("long").alias(name) for name in ("leaves", "saved")]
    members = paths.filter("tail = 0").select("conv_id", "depth", "prefix", *nothing)
    owned = nodes.select(
        "conv_id",
        "depth",
        F.lit(None).cast("binary").alias("prefix"),
        F.expr("int(n_children = 0)").cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    tails = paths.filter("tail = 1").selectExpr("conv_id", "depth", "CAST(NULL AS BINARY) AS prefix", "1L AS leaves", "0L AS saved")
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(name).over(from_here).alias(name) for name in ("leaves", "saved")]
    along = members.unionByName(owned).unionByName(tails).select("prefix", *sums).filter("prefix IS NOT NULL")
    return along.groupBy("prefix").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one at depth 0 included.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` holds the
    ``conv_id`` of conversations that may have no turn. A node is named by its
    depth and ``conv_id``, its smallest member; ``parent_conv_id`` names its
    parent. ``n_convs`` counts members and ``n_children`` the nodes one turn
    further. ``n_leaves`` counts childless nodes from the node down.
    ``saved_tokens`` are the words that need not be processed again from the
    node down if each node's last turn is processed once. ``ends_sha256`` is a
    checksum of the conversations that end at the node.

    Turns are ordered by ``turn`` (null first), equal ones by role and text, and
    repeated rows are turns of their own. A null role or text counts as empty;
    rows without ``conv_id`` are left out, as are other columns. Without
    conversations there is no row.
    """
    paths = screened(stored(prefixes(turns, conversations)))
    nodes = _shared_nodes(paths)
    ends = end_digests(paths.filter("tail = 0 AND is_end").select("prefix", "conv_id"))
    known = nodes.join(_subtree_sums(paths, nodes), "prefix").join(ends, "prefix", "left")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = known.select("conv_id", "depth", "parent", *figures, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    single = paths.filter("tail > 0").select(
        "conv_id",
        "depth",
        "parent",
        "tail",
        F.lit(1).cast("long").alias("n_convs"),
        F.expr("bigint(NOT is_end)").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("is_end"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256"),
    )
    # The many nodes right below the root need no lookup, and neither do those inside a tail.
    root = F.lit(nodes.agg(F.min("conv_id")).first()[0]).cast("long")
    known_parent = F.when(F.col("depth") == 1, root).when(F.col("tail") == 2, F.col("conv_id"))
    either = shared.withColumn("tail", F.lit(0)).unionByName(single).withColumn("parent_conv_id", known_parent)
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    settled = either.filter("parent_conv_id IS NOT NULL OR depth = 0").select(*columns)
    names = nodes.select("prefix", F.col("conv_id").alias("found")).hint("rebalance")
    open_ones = either.filter("parent_conv_id IS NULL AND depth > 0").drop("parent_conv_id")
    looked_up = open_ones.join(names, F.col("parent") == names["prefix"]).withColumnRenamed("found", "parent_conv_id")
    return settled.unionByName(looked_up.select(*columns))
