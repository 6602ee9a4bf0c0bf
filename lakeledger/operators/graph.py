"""Root and depth of every node of a parent-pointer forest, by pointer jumping.

Each round joins every unresolved node with the state of the node it points
to: if that node knows its root, so does this one; otherwise the pointer
jumps twice as far.  After round *j* every node at depth <= 2^j is resolved,
so a chain of any length needs about log2(depth) rounds, each one shuffle.
While a node that leads to a root is unresolved, each round resolves at least
one more node, so a round that resolves nothing proves the rest lie on or
lead into a cycle; those keep a NULL root and depth.

The state is checkpointed to the shared checkpoint folder every round, which
cuts the lineage (no plan grows with the rounds) and lets a lost executor be
recovered from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.joins import left_join_nonnull
from lakeledger.sources.tables import checkpoint_root


def parent_pointers(nodes: DataFrame, key: str = "id", parent: str = "parent") -> DataFrame:
    """(id, parent) with the parent kept only when it is another existing node."""
    ids = nodes.select(F.col(key).alias("_known"))
    pairs = nodes.select(F.col(key).alias("id"), F.col(parent).alias("parent"))
    return (left_join_nonnull(pairs, ids, "parent", "_known")
            .select("id", F.when(F.col("_known").isNotNull() & (F.col("parent") != F.col("id")), F.col("parent"))
                    .alias("parent")))


def chain_roots(spark: SparkSession, pointers: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(id, root_id, depth) for every node of ``pointers`` (id, parent), parent NULL at a root.

    Resolved nodes are checkpointed once, in the round that resolves them;
    only the nodes still moving are rewritten each round.
    """
    checkpoint_root(spark)
    start = pointers.select(
        "id",
        F.col("parent").alias("next"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("acc"),
        F.when(F.col("parent").isNull(), F.col("id")).alias("root")).checkpoint()
    resolved = [start.where(F.col("root").isNotNull())]
    moving = start.where(F.col("root").isNull())
    remaining = moving.count()
    for _ in range(max_rounds):
        if remaining == 0:
            break
        everyone = moving
        for piece in resolved:
            everyone = everyone.unionByName(piece)
        ahead = everyone.select(F.col("id").alias("_at"), F.col("next").alias("_next"),
                                F.col("acc").alias("_acc"), F.col("root").alias("_root"))
        stepped = (moving.join(ahead, F.col("next") == F.col("_at"), "left")
                   .select("id", F.when(F.col("_root").isNull(), F.col("_next")).alias("next"),
                           (F.col("acc") + F.col("_acc")).alias("acc"), F.col("_root").alias("root"))
                   .checkpoint())
        resolved.append(stepped.where(F.col("root").isNotNull()))
        moving = stepped.where(F.col("root").isNull())
        still = moving.count()
        if still == remaining:
            break
        remaining = still
    everyone = moving
    for piece in resolved:
        everyone = everyone.unionByName(piece)
    return everyone.select("id", F.col("root").alias("root_id"),
                           F.when(F.col("root").isNotNull(), F.col("acc")).cast("int").alias("depth"))


def connected_components(edges: DataFrame, left: str, right: str, node: str = "node", component: str = "component") -> DataFrame:
    """(node, component) for every node of an undirected graph; the component is its smallest node.

    Alternates two steps until no edge moves: every node hands its larger neighbours to its smallest neighbour, then every
    node hands its smaller ones there.  The number of rounds grows with the logarithm of the longest path.  A node with
    very many edges contributes partial minimums before the shuffle, and each round is checkpointed to shared storage.
    Loops and NULL ends are ignored; a node without another neighbour isn't returned.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v")
    pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        pairs = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38, 0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias(node), F.col("v").alias(component)).distinct()
    return pairs.select(F.col("u").alias(node), F.col("v").alias(component)).unionByName(roots)
