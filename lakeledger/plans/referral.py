"""Referral chains: the original referrer of every customer and the size of each referral tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators.graph import chain_roots, parent_pointers
from lakeledger.sources.tables import Tables


def referral_roots(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Per customer: the customer at the top of its invitation chain and the links to it.

    A chain stops at a customer without an inviter, invited by itself, or
    invited by an id that is not a customer.  Customers on or leading into an
    invitation cycle get NULL root and depth.
    """
    return chain_roots(spark, parent_pointers(customers, "id", "inviter_id"))


def referral_group_sizes(roots: DataFrame) -> DataFrame:
    return (roots.where(F.col("root_id").isNotNull()).groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("members"), F.max("depth").alias("max_depth")))


def run_referral_chain_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referral_roots(spark, Tables(spark, tables_dir)["t_customer"])


def run_referral_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referral_group_sizes(run_referral_chain_root(spark, tables_dir))


# --- The same results in plain SQL (a bounded recursive walk) ---

REFERRAL_CHAIN_ROOT_SQL = """
WITH RECURSIVE parent AS (
  SELECT c.id, CASE WHEN c.inviter_id IS NOT NULL AND c.inviter_id <> c.id
                     AND EXISTS (SELECT 1 FROM t_customer p WHERE p.id = c.inviter_id) THEN c.inviter_id END AS parent
  FROM t_customer c
), walk AS (
  SELECT id AS start, id AS cur, 0 AS depth FROM parent
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1 FROM walk w JOIN parent p ON p.id = w.cur
  WHERE p.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM t_customer)
), ends AS (
  SELECT w.start, w.cur, w.depth FROM walk w JOIN parent p ON p.id = w.cur WHERE p.parent IS NULL
)
SELECT p0.id, e.cur AS root_id, CAST(e.depth AS INTEGER) AS depth
FROM parent p0 LEFT JOIN ends e ON e.start = p0.id
"""

REFERRAL_GROUP_SIZES_SQL = f"""
SELECT root_id, count(*) AS members, max(depth) AS max_depth FROM ({REFERRAL_CHAIN_ROOT_SQL})
WHERE root_id IS NOT NULL GROUP BY root_id
"""
