"""Nearest neighbours by inner product through multi-index hashing of binary codes.

Vectors are rotated so that the signs of their components tell most about
their direction; the signs are the code. A code is split into substrings and
each substring is indexed. Two codes within a Hamming radius differ little in
at least one substring, so probing the few similar values of each substring
finds every code within the radius. Those are then ranked by the original
vectors.

The rotations and the radius are fitted on a bounded sample; every vector is
indexed. A query that finds too few codes within the radius widens it. Vectors are indexed in blocks, and each block meets every block of
queries once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each rotation gives a bit per dimension.
ROTATIONS = 2
SUBSTRING_BITS = 8
SAMPLE = 4_000
# Share of the sample's true neighbours that the radius must hold.
WITHIN_RADIUS = 0.985
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 16_384

RESULT = "query_id long, vec_id long, score double"
# Ones in each possible XOR of two substrings.
ONES = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], np.uint8)


@dataclass
class BinaryCodes:
    """Sign codes of vectors. Inner products become angles by one more component that evens out the lengths."""

    longest: float
    centre: np.ndarray
    rotations: list[np.ndarray]
    radius: int = 0

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        lengths = np.linalg.norm(vectors, axis=1)
        if queries:
            level = np.column_stack([vectors * (self.longest / lengths)[:, None], np.zeros(len(vectors))])
        else:
            level = np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest**2 - lengths**2))])
        return np.packbits(np.hstack([(level - self.centre) @ r > 0 for r in self.rotations]), axis=1)

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, neighbours: int) -> BinaryCodes:
        """Rotations that keep the sample close to its signs, and the radius that holds its neighbours."""
        rng = np.random.default_rng(5)
        lengths = np.linalg.norm(sample, axis=1)
        level = np.column_stack([sample, np.sqrt(np.maximum(0, longest**2 - lengths**2))])
        centred = level - level.mean(0)
        rotations = []
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(rng.normal(size=(level.shape[1],) * 2))[0]
            for _ in range(20):
                left, _, right = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
                rotation = (left @ right).T
            rotations.append(rotation)
        codes = cls(longest, level.mean(0), rotations)
        asked = sample[:500]
        scores = asked @ sample.T
        scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        nearest = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
        apart = ONES[codes.of(asked, queries=True)[:, None], codes.of(sample)[nearest]].sum(axis=2)
        codes.radius = int(np.quantile(apart, WITHIN_RADIUS)) if apart.size else 8 * len(rotations)
        return codes


class MultiIndex:
    """An index of each substring of the codes of a block."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.tables: dict[int, list[np.ndarray]] = {}

    def found(self, tolerance: int) -> list[np.ndarray]:
        """For each substring ``j``, a bit for every vector by ``value``: is its substring that close to ``value``?"""
        if tolerance not in self.tables:
            near = tolerance >= ONES
            self.tables[tolerance] = [np.packbits(near[:, column], axis=1) for column in self.codes.T]
        return self.tables[tolerance]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes within the radius of ``code``."""
        tables = self.found(radius // self.codes.shape[1])
        hits = np.bitwise_or.reduce([table[value] for table, value in zip(tables, code)])
        candidates = np.flatnonzero(np.unpackbits(hits, count=len(self.codes)))
        apart = np.bitwise_count(self.codes[candidates] ^ code).sum(axis=1)
        return candidates[apart <= radius]

    def at_least(self, wanted: int, code: np.ndarray) -> np.ndarray:
        """Positions of all codes within the fitted radius, or the first wider one that holds as many as ``wanted``."""
        radius = self.radius
        near = self.within(code, radius)
        while len(near) < min(wanted, len(self.codes)):
            radius += self.codes.shape[1]
            near = self.within(code, radius)
        return near


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids, queries, codes: BinaryCodes, k: int):
    """The ``k`` best of one block for each query: (query, vector, score)."""
    index = MultiIndex(codes.of(vectors), codes.radius)
    for query_id, query, code in zip(query_ids, queries, codes.of(queries, queries=True)):
        # One more than the result needs, as the query itself may be among them.
        near = index.at_least(k + 1, code)
        near = near[ids[near] != query_id]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        yield from zip([query_id] * len(best), ids[near[best]], scores[best])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null, zero or non-finite vectors; zeros fill up shorter ones."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    missing = F.lit(longest) - F.size("embedding")
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0), missing))
    return rows.withColumn("embedding", F.when(missing == 0, F.col("embedding")).otherwise(filled))


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for every row for which ``asks`` holds.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores go by
    the smaller id. A row is no neighbour of its own. Null and zero vectors,
    those with null or non-finite components and rows without an id take no
    part; a shorter vector counts as if zeros followed; repeated ids count
    once. Other columns are left out; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id")).select("embedding").limit(SAMPLE).collect()])
    codes = BinaryCodes.fit(sample, longest, max(1, round(k * len(sample) / n)))
    shared = spark.sparkContext.broadcast(codes)

    queries = rows.filter(asks)
    n_blocks, n_query_blocks = n // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    block = rows.select("*", own(n_blocks).alias("block")).select("*", every(n_query_blocks).alias("asked"))
    asked = queries.select("*", own(n_query_blocks).alias("asked")).select("*", every(n_blocks).alias("block"))

    def arrays(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        part = part.drop_duplicates("vec_id")
        return part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy())

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = search_block(*arrays(block), *arrays(asked), shared.value, k) if len(block) and len(asked) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["block", "asked"]
    found = block.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
