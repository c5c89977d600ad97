"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming the first slot in its order
that is still free, until the table is full: all shards get the same number
of slots, give or take one, and when a shard is added or removed few slots
change hands. A row is placed by hashing its key to a slot.

The table depends on the shard names alone, never on the data. Its rows are
broadcast, so placing a row takes constant time and no shuffle, and a source
that holds a third of all rows is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, more than a hundred times the number of shards commonly used.
TABLE_SIZE = 65_537


def _number(name: str, purpose: str) -> int:
    return int.from_bytes(hashlib.sha256(f"{purpose}:{name}".encode()).digest()[:8], "big")


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for every slot. ``size`` must be a prime of at least ``len(shards)``."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be a non-empty list of different names")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError(f"{size} is not a prime of at least {len(shards)}")
    steps = [_number(name, "step") % (size - 1) + 1 for name in shards]
    wanted = [_number(name, "start") % size for name in shards]
    owner, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            slot = wanted[shard]
            while owner[slot] >= 0:
                slot = (slot + steps[shard]) % size
            owner[slot] = shard
            wanted[shard] = (slot + steps[shard]) % size
            free -= 1
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as ``shard_slot, shard``: ``size`` rows."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*[F.lit(name) for name in shards])
    return (
        spark.range(1)
        .select(F.posexplode(owners).alias("shard_slot", "_owner"))
        .select("shard_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("shard"))
    )


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def assign_shards(df: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``shard_slot`` and ``shard`` added (columns of these names are replaced).

    Rows with equal keys share a shard; rows with a null key share one too.
    Repeated rows stay, and an empty table stays empty.
    """
    placed = df.drop("shard_slot", "shard").withColumn("shard_slot", slot_of(df[key], size))
    table = F.broadcast(lookup_table(df.sparkSession, shards, size))
    return placed.join(table, "shard_slot").select(*[placed[c] for c in placed.columns], "shard")


def write_shards(df: DataFrame, path: str) -> None:
    """Write assigned rows as one folder per shard, in files of even size."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
