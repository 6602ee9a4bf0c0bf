"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should fill a share ``w`` of the mixture and holds a share ``s`` of the corpus is repeated ``w / s`` times on
average.  Each document draws its own number of copies from the Poisson distribution with that mean, by looking up a hash
of its id and the seed in the cumulative probabilities.  So the mixture needs no coordination between tasks, is the same in
every run and after every retry, and a larger mean never takes a copy away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lakeledger.sources.tables import checkpoint_root, read_table

BROADCAST_SOURCES = 100_000
SPREAD = 64


def poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... copies, up to where a double can't tell them from 1."""
    most = int(mean + 12 * np.sqrt(mean) + 30)
    k = np.arange(1, most + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log(mean) - np.log(k)))) - mean if mean > 0 else np.zeros(1)
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


@F.arrow_udf(ArrayType(DoubleType()))
def copy_steps(means: pa.Array) -> pa.Array:
    return pa.array([poisson_steps(mean) for mean in means.to_pylist()], pa.list_(pa.float64()))


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") / float(1 << 53)


def repetition_rates(documents: DataFrame, source: str, size: Column, weights: dict[str, float] | None,
                     flatten: float, epochs: float) -> DataFrame:
    """(source, rate) for every source.  Only one row per source and task is shuffled."""
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string, double>")
        wanted = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(0.0)))
    totals = wanted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not totals["weight"]:
        return wanted.select("source", F.lit(0.0).alias("rate"))
    share = F.col("weight") / totals["weight"]
    return wanted.select("source", F.when(F.col("size") > 0, share * epochs * totals["size"] / F.col("size")).otherwise(0.0).alias("rate"))


def mixture(documents: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
            weights: dict[str, float] | None = None, flatten: float = 0.5, epochs: float = 1.0, seed: int = 17,
            copy: str | None = None) -> DataFrame:
    """``documents`` repeated so that each source fills its target share of the characters, in random order.

    ``weights`` gives the targets by source; a source that isn't named gets none.  Without ``weights`` the target of a
    source is its size to the power ``flatten``, so large sources still lead, by less.  ``epochs`` scales the whole mixture
    relative to the corpus.  With ``copy``, a column of that name numbers the copies of a document from 0.

    A NULL source is a source of its own, named '' in ``weights``.  A source without any text gets no copies.  Rows with
    equal ids draw equal numbers of copies.
    """
    checkpoint_root(documents.sparkSession)
    columns = documents.columns
    held, steps, order, number = ("_".join([name, *columns]) for name in ("source", "steps", "order", "copy"))
    rates = (repetition_rates(documents, source, F.coalesce(F.length(text), F.lit(0)), weights, flatten, epochs)
             .select(F.col("source").alias(held), copy_steps("rate").alias(steps)).checkpoint())
    if rates.count() <= BROADCAST_SOURCES:
        joined = documents.join(F.broadcast(rates), F.col(source).eqNullSafe(F.col(held)))
    else:  # too many to broadcast: spread every source over several tasks, so that a large one doesn't fill a single one
        part = "_".join(["part", *columns])
        parts = rates.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        spread = documents.withColumn(part, F.pmod(F.xxhash64(doc_id, text), F.lit(SPREAD)).cast("int"))
        joined = spread.join(parts, spread[source].eqNullSafe(parts[held]) & (spread[part] == parts[part]))
    drawn = uniform(F.lit(seed), F.col(doc_id))
    copies = F.size(F.filter(steps, lambda step: step <= drawn))
    repeated = (joined.withColumn(number, copies).where(F.col(number) > 0)
                .withColumn(number, F.explode(F.sequence(F.lit(0), F.col(number) - 1)))
                .withColumn(order, F.xxhash64(F.lit(seed), doc_id, number)))
    shuffled = repeated.repartition(order).sortWithinPartitions(order)
    kept = [documents[c] for c in columns]
    return shuffled.select(*kept, *([F.col(number).alias(copy)] if copy else []))


def run_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that large sources are repeated less than small ones."""
    return mixture(read_table(spark, tables_dir, "documents"), copy="copy")
