"""Join helpers for keys that are often NULL.

A left outer equi-join shuffles every left row by its key, and all rows whose
key is NULL hash to the same reducer although they can never match.  When
NULL is common (a missing inviter, a missing phone) that one task would
receive a large share of the table.  Here NULL-key rows skip the join and are
appended with NULL right-hand columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_nonnull(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key``, with NULL-key left rows kept out of the shuffle."""
    keyed = left.where(F.col(left_key).isNotNull())
    joined = keyed.join(right, F.col(left_key) == F.col(right_key), "left")
    missing = left.where(F.col(left_key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return joined.unionByName(missing)




# Largest key set that is broadcast instead of shuffled (about 16 bytes per key once hashed).
BROADCAST_KEYS_LIMIT = 2_000_000


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Mark a key set for broadcast when its counted size is within ``limit``.

    Filtering a large table by a small computed key set through a broadcast
    keeps the large table from being shuffled.  The key set is counted first,
    so what is broadcast has a checked size; a larger key set is joined
    through a shuffle as usual.
    """
    return F.broadcast(keys) if keys.count() <= limit else keys
