"""The loan mart: one wide row per loan with its milestones, repayment, place in the borrower's history and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.money import ACTIVE_STATUSES, DUE_DATE_STATUSES, MONEY, is_active, net_paid, outstanding
from lakeledger.operators.ordered import prefix_aggregates
from lakeledger.plans.reports import customer_channels
from lakeledger.sources import storage
from lakeledger.sources.tables import Tables, run_folder

MILESTONES = {"issue_time": "CURRENT", "overdue_time": "OVERDUE", "paid_off_time": "PAID_OFF"}


def loan_detail(loans: DataFrame, status_log: DataFrame, lpay: DataFrame, customers: DataFrame, install: DataFrame) -> DataFrame:
    """One row for every row of ``loans``, however many log, plan or install rows match.

    Every other table is aggregated to its key before the join.  A borrower's loans are numbered in ranges, so one with a large
    share of all loans is spread over tasks.  Without plan rows nothing is paid and an active loan owes 0.
    """
    reached = status_log.where(F.col("new_status").isin(*MILESTONES.values())).groupBy("loan_app_id").agg(
        *[F.min(F.when(F.col("new_status") == status, F.col("create_time"))).alias(name) for name, status in MILESTONES.items()])
    plans = lpay.groupBy("loan_app_id").agg(F.sum(net_paid()).alias("paid"), F.sum(outstanding()).alias("owed"), F.max("due_date").alias("due"))
    registered = customers.groupBy(F.col("id").alias("customer_id")).agg(F.min("create_time").alias("register_time"))
    numbered = prefix_aggregates(
        loans.select(F.col("id").alias("loan_app_id"), "customer_id", "loan_type", "status", "amount", F.col("create_time").alias("apply_time"),
                     F.lit(1).cast("long").alias("one")),
        "customer_id", [F.col("apply_time").asc_nulls_last(), F.col("loan_app_id").asc()], {"earlier": ("sum", "one")})
    loan_no = F.when(F.col("customer_id").isNotNull(), F.coalesce("earlier", F.lit(0)) + 1)
    zero = F.lit(0).cast(MONEY)
    return (numbered.join(reached, "loan_app_id", "left").join(plans, "loan_app_id", "left")
            .join(registered, "customer_id", "left").join(customer_channels(install), "customer_id", "left")
            .select("loan_app_id", "customer_id", "loan_type", "status", "amount", "apply_time", loan_no.alias("loan_no"), *MILESTONES,
                    F.coalesce(F.col("paid").cast(MONEY), zero).alias("net_paid"),
                    F.when(is_active("status"), F.coalesce(F.col("owed").cast(MONEY), zero)).alias("outstanding"),
                    F.when(F.col("status").isin(*DUE_DATE_STATUSES), F.col("due")).alias("due_date"), "register_time", "channel"))


def run_loan_detail(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the loan mart, replace the previous one and return what was written."""
    t = Tables(spark, tables_dir)
    mart = loan_detail(t["t_loan_app"], t["t_loan_app_status_log"], t["t_lpay"], t["t_customer"], t["t_customer_install_info"])
    path = target or run_folder(spark, "loan_detail")
    storage.overwrite(mart, path)
    return storage.read_folder(spark, path, mart.schema)


def _sum(names: str) -> str:
    return " + ".join(f"coalesce({name}, 0)" for name in names.split())


LOAN_DETAIL_SQL = f"""
WITH plans AS (
  SELECT loan_app_id, max(due_date) AS due,
    sum({_sum('principal_paid interest_paid default_paid rollover_fee_paid service_fee_paid')}
      - ({_sum('erase_amount coupon_amount')})) AS paid,
    sum({_sum('principal_accr interest_accr default_accr service_fee_accr default_fee_accr')}
      - ({_sum('principal_paid interest_paid default_paid service_fee_paid default_fee_paid')})) AS owed
  FROM t_lpay GROUP BY 1),
reached AS (
  SELECT loan_app_id, min(create_time) FILTER (new_status = 'CURRENT') AS issue_time,
    min(create_time) FILTER (new_status = 'OVERDUE') AS overdue_time, min(create_time) FILTER (new_status = 'PAID_OFF') AS paid_off_time
  FROM t_loan_app_status_log GROUP BY 1),
channels AS (
  SELECT customer_id, lower(trim(af_channel, ' ')) AS channel FROM t_customer_install_info
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY install_time NULLS LAST, id) = 1)
SELECT l.id AS loan_app_id, l.customer_id, loan_type, status, amount, l.create_time AS apply_time,
  CASE WHEN l.customer_id IS NOT NULL THEN row_number() OVER (PARTITION BY l.customer_id ORDER BY l.create_time NULLS LAST, l.id) END AS loan_no,
  issue_time, overdue_time, paid_off_time, CAST(coalesce(paid, 0) AS DECIMAL(38, 2)) AS net_paid,
  CASE WHEN status IN {ACTIVE_STATUSES} THEN CAST(coalesce(owed, 0) AS DECIMAL(38, 2)) END AS outstanding,
  CASE WHEN status IN {DUE_DATE_STATUSES} THEN due END AS due_date, c.create_time AS register_time, channel
FROM t_loan_app l LEFT JOIN reached r ON r.loan_app_id = l.id LEFT JOIN plans p ON p.loan_app_id = l.id
LEFT JOIN (SELECT id, min(create_time) AS create_time FROM t_customer GROUP BY 1) c ON c.id = l.customer_id
LEFT JOIN channels ch ON ch.customer_id = l.customer_id
"""
