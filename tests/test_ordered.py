"""Prefix aggregates with hot keys split over tasks, against plain window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeledger.operators.ordered import prefix_aggregates


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    for i in range(3000):
        # A third of the rows share one key; some keys are NULL; values are sometimes NULL.
        key = 7 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(1, 200))
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        label = None if rng.random() < 0.1 else rng.choice(["a", "b", "c"])
        out.append((i, key, value, label))
    return out


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_matches_window_functions(spark, rows, partitions):
    df = spark.createDataFrame(rows, "id bigint, k bigint, v bigint, s string")
    got = prefix_aggregates(df, "k", [F.col("id").asc()],
                            {"sum_v": ("sum", "v"), "min_v": ("min", "v"), "prev_s": ("last", "s")},
                            partitions=partitions)
    w = Window.partitionBy("k").orderBy("id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", "k", "v", "s", F.sum("v").over(earlier).alias("sum_v"),
                     F.min("v").over(earlier).alias("min_v"), F.lag("s").over(w).alias("prev_s"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()),
                                                                          key=lambda r: r[0])
