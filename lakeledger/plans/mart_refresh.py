"""Refresh the customer mart after a daily merge by recomputing only the customers it touched.

The refreshable mart is stored partitioned by a customer bucket
(``customer_id`` mod ``buckets``).  After a merge, the customers touched are
those owning a loan that was inserted, deleted or changed (old and new owner
both count).  Their rows are recomputed from inputs restricted to them (a
semi-join on the customer, then on their loans; the touched set is
broadcast when its counted size allows) and written, with the untouched
rows of the same buckets, as the next version of the mart, which shares every
other bucket with the version before.  Readers change over to the whole new
version at once (``sources/releases``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.operators import cdc
from lakeledger.operators.joins import broadcast_if_small
from lakeledger.plans.mart import customer_detail
from lakeledger.plans.merge import snapshot_diff
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.functions.timeparts import daily_run_window
from lakeledger.sources import storage
from lakeledger.sources.releases import Releases, database_in
from lakeledger.sources.tables import Tables, run_folder

BUCKET, MART = "_bucket", "t_customer_detail"


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.col("customer_id"), F.lit(buckets)))


def publish_bucketed_mart(releases: Releases, mart: DataFrame, buckets: int) -> None:
    with releases.draft() as draft:
        draft.write(MART, with_bucket(mart, buckets), (BUCKET,))


def touched_customers(old_loans: DataFrame, new_loans: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Customers owning a loan that the merge inserted, deleted or changed (before or after).

    ``candidates`` (the loan ids of the merge's change window) limits the
    comparison to loans that can have changed.
    """
    changed = snapshot_diff(old_loans, new_loans, candidates=candidates).select("id")
    owners = (old_loans.select("id", "customer_id").unionByName(new_loans.select("id", "customer_id"))
              .join(changed, "id", "left_semi"))
    return owners.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def restricted_tables(t: Tables | dict, loans: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Mart inputs cut down to the given customers and their loans."""
    by_customer = lambda df, col="customer_id": df.join(
        customers.withColumnRenamed("customer_id", "_c"), F.col(col) == F.col("_c"), "left_semi")
    own_loans = by_customer(loans)
    loan_ids = own_loans.select(F.col("id").alias("_l"))
    by_loan = lambda df: df.join(loan_ids, F.col("loan_app_id") == F.col("_l"), "left_semi")
    return {
        "t_customer": by_customer(t["t_customer"], "id"),
        "t_customer_install_info": by_customer(t["t_customer_install_info"]),
        "t_whitelist_old_customer": by_customer(t["t_whitelist_old_customer"]),
        "t_loan_app": own_loans,
        "t_loan_app_status_log": by_loan(t["t_loan_app_status_log"]),
        "t_lpay": by_loan(t["t_lpay"]),
        "t_record_personal_info": by_customer(t["t_record_personal_info"]),
        "t_record_employment": by_customer(t["t_record_employment"]),
        "t_record_contact": by_customer(t["t_record_contact"]),
        "t_record_file": by_customer(t["t_record_file"]),
    }


def refresh_mart(releases: Releases, t: Tables | dict, old_loans: DataFrame, new_loans: DataFrame, staging: str,
                 buckets: int, schedule: Schedule = DEFAULT,
                 candidates: DataFrame | None = None) -> DataFrame:
    """Recompute the touched customers' rows, publish the mart with only their buckets rewritten, and return it whole."""
    spark = releases.spark
    touched = touched_customers(old_loans, new_loans, candidates)
    storage.overwrite(touched, f"{staging}/touched")
    touched = broadcast_if_small(storage.read_folder(spark, f"{staging}/touched", touched.schema))
    fresh = with_bucket(customer_detail(restricted_tables(t, new_loans, touched), schedule), buckets)
    hit = {row[0] for row in with_bucket(touched, buckets).select(BUCKET).distinct().collect()}  # no more than there are buckets
    kept = (releases.read(MART).where(F.col(BUCKET).isin(hit))
            .join(touched.withColumnRenamed("customer_id", "_t"), F.col("customer_id") == F.col("_t"), "left_anti"))
    with releases.draft() as draft:
        draft.replace_partitions(MART, kept.unionByName(fresh), {(bucket,) for bucket in hit})
    storage.remove_own_folder(spark, staging)
    return releases.read(MART).drop(BUCKET)


def run_customer_detail_incremental(spark: SparkSession, tables_dir: str, buckets: int = 64,
                                    schedule: Schedule = DEFAULT, folder: str | None = None) -> DataFrame:
    """Build the mart, merge the day's loan changes, then refresh only the customers they touched."""
    t = Tables(spark, tables_dir)
    root = folder or run_folder(spark, "mart_refresh")
    releases = database_in(spark, root)
    publish_bucketed_mart(releases, customer_detail(t, schedule), buckets)
    lower, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    old_loans = t["t_loan_app"]
    new_loans = cdc.apply_changes(old_loans, t["t_loan_app_changes"], lower, upper)
    storage.overwrite(new_loans, f"{root}/t_loan_app")
    new_loans = storage.read_folder(spark, f"{root}/t_loan_app", new_loans.schema)
    window_keys = cdc.change_window(t["t_loan_app_changes"], lower, upper).select("id")
    return refresh_mart(releases, t, old_loans, new_loans, f"{root}/staging", buckets, schedule, window_keys)
