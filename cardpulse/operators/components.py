"""Connected components of a large undirected graph, as Spark joins and aggregations.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is
one aggregation and one join over the edge list, so no vertex's
neighbourhood is ever gathered in one place; the rounds needed grow with the
logarithm of the component sizes. The edge list is checkpointed each round
to the shared checkpoint folder, which cuts the lineage and lets a lost
executor's work be re-read rather than recomputed from the start.

When no round changes the edges any more, every component is a star around
its smallest vertex, which becomes the component's label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ComponentsDidNotConverge(RuntimeError):
    """The rounds limit was reached before the edge list stopped changing."""


def _dealt_anew(per_key: DataFrame) -> DataFrame:
    """``per_key`` without its partitioning by key.

    An aggregate is already partitioned by its key, and a join that reuses
    this cannot be split. Dealt out anew, both sides are shuffled for the join,
    and adaptive execution spreads a key with very many rows over several tasks.
    """
    return per_key.hint("rebalance")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest vertex of its neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(_dealt_anew(smallest), "u").filter(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges).filter(F.col("v") < F.col("u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = both.join(_dealt_anew(smallest), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return neighbours.unionByName(centres).filter(F.col("a") != F.col("b")).distinct()


def _normalise(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as (larger, smaller); self-loops dropped."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal for equal edge sets."""
    hashes = [F.sum(F.xxhash64(*pair).cast("decimal(38,0)")) for pair in (("a", "b"), ("b", "a"))]
    return tuple(edges.agg(F.count(F.lit(1)), *hashes).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component label (smallest vertex id) of every vertex that has an edge.

    ``edges`` has long columns ``a`` and ``b``. Returns ``vertex, component``.
    """
    current = _normalise(edges).checkpoint()
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = _normalise(_small_star(_large_star(current))).checkpoint()
        after = _fingerprint(current)
        unchanged, before = after == before, after
        if unchanged:
            labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
            return labels.select(F.col("u").alias("vertex"), "component")
    raise ComponentsDidNotConverge(f"edges still changing after {max_rounds} rounds")


def star_edges(members: DataFrame, group: list[str], vertex: str) -> DataFrame:
    """Tie every member of a group to the group's smallest member: ``a, b`` edges.

    One edge per member instead of one per pair, so a group held by a third
    of all rows still yields a linear number of edges.
    """
    roots = members.groupBy(*group).agg(F.min(vertex).alias("_root"))
    joined = members.join(_dealt_anew(roots), group)
    return joined.select(F.col(vertex).alias("a"), F.col("_root").alias("b")).filter(F.col("a") != F.col("b"))


def group_members(labels: DataFrame) -> DataFrame:
    """Vertices of components with two or more vertices: ``vertex, component, size``."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(_dealt_anew(sizes), "component").filter(F.col("size") >= 2).select("vertex", "component", "size")
