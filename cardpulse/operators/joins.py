"""Join helpers that keep large joins shuffled and small ones broadcast.

Dimension tables of a handful of rows (client apps, issuers, schemes) are
left to Spark, which broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold``. A filtered slice of a large table,
such as the tester ids, carries the size estimate of the whole table, so it
is broadcast only after a count proves it small; beyond the bound
the join falls back to a shuffle, where adaptive execution splits any
skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a key set is broadcast: tester ids are a small slice
# of the users table but grow with it. Two million long keys make a hash
# relation of a few tens of megabytes.
KEY_SET_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = KEY_SET_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it provably has at most ``max_rows`` rows.

    Tasks count their own rows and only the counts are gathered.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
