"""Per-key aggregates over the strictly earlier rows of an ordered table, with hot keys split.

A window partitioned by a key puts every row of a key in one task.  Here
the table is instead range-partitioned on (key, order): the boundaries fall
anywhere, so a key holding a third of all rows spreads over many ranges.
Windows partitioned by (key, range) compute the aggregates within a range,
and a carry adds what the key has in earlier ranges.  Only the first key of a
range can have rows in an earlier one, so there are fewer carries than ranges
and they are broadcast.

Aggregates over strictly earlier rows of the same key: ``sum`` and ``min``
(NULL inputs ignored, NULL when no earlier value) and ``last`` (the previous
row's value, NULL for a key's first row).  NULL keys form one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.sources.tables import checkpoint_root

AGGREGATES = ("sum", "min", "last")
_AT, _RANGE = "_at", "_range"


def _within(agg: str, column: str) -> Column:
    """The aggregate of a set of rows.  The last value is kept in a struct, which tells a NULL value from no row."""
    if agg == "last":
        return F.max_by(F.struct(F.col(column).alias("v")), _AT)
    return F.sum(column) if agg == "sum" else F.min(column)


def _across(agg: str, earlier: Column, later: Column) -> Column:
    """The aggregate of two consecutive sets of rows from theirs; either may be NULL."""
    if agg == "last":
        return F.coalesce(later, earlier)["v"]
    return F.coalesce(earlier + later, earlier, later) if agg == "sum" else F.least(earlier, later)


def prefix_aggregates(df: DataFrame, key: str, order: list[Column], specs: dict[str, tuple[str, str]],
                      partitions: int | None = None) -> DataFrame:
    """Add one column per spec ``name: (aggregate, input column)``: the aggregate of the input
    over the strictly earlier rows (by ``order``) of the same key.

    ``order`` must make the order total within a key (end it with a unique column).
    """
    for agg, _ in specs.values():
        if agg not in AGGREGATES:
            raise ValueError(f"unsupported aggregate {agg}")
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(key).asc_nulls_last(), *order]
    ranged = (df.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering)
              .withColumn(_AT, F.monotonically_increasing_id()).withColumn(_RANGE, F.spark_partition_id()).checkpoint())

    ranges = Window.partitionBy(key).orderBy(_RANGE)
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, _RANGE).agg(*[_within(agg, c).alias(name) for name, (agg, c) in specs.items()],
                                             F.max(_AT).alias(_AT))
    over_ranges = {"sum": F.sum, "min": F.min, "last": F.last}
    carries = (totals.select(F.col(key).alias("_key"), F.col(_RANGE).alias("_into"), F.row_number().over(ranges).alias("_nth"),
                             *[over_ranges[agg](name).over(before).alias(f"_carry_{name}") for name, (agg, _) in specs.items()])
               .where("_nth > 1").drop("_nth"))

    earlier = Window.partitionBy(key, _RANGE).orderBy(_AT).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[_within(agg, c).over(earlier).alias(f"_local_{name}") for name, (agg, c) in specs.items()])
    joined = local.join(F.broadcast(carries), F.col(key).eqNullSafe(F.col("_key")) & (F.col(_RANGE) == F.col("_into")), "left")
    return joined.select(*df.columns, *[
        _across(agg, F.col(f"_carry_{name}"), F.col(f"_local_{name}")).cast(df.schema[c].dataType).alias(name)
        for name, (agg, c) in specs.items()])
