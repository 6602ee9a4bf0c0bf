"""Approximate statistics over large tables, computed with mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``); both are
partial aggregates merged across tasks, so no group's values are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions.phone import normalize_phone
from lakeledger.functions.timeparts import local_month
from lakeledger.plans.mart import onboarding_completion
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources.tables import Tables

# Rank error of a quantile is at most n / QUANTILE_ACCURACY (0.01% of the rows).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of a distinct count; 2% error is four deviations.
DISTINCT_RSD = 0.005
TOP_CAMPAIGNS = 20


def onboarding_duration_quantiles(customers: DataFrame, completed: DataFrame,
                                  schedule: Schedule = DEFAULT) -> DataFrame:
    """Median and 90th percentile of seconds from registration to finished onboarding, per local month."""
    durations = (customers.select(F.col("id").alias("customer_id"), "create_time").join(completed, "customer_id")
                 .select(local_month("create_time", schedule.local_offset_hours).alias("registration_month"),
                         ((F.unix_micros("record_time") - F.unix_micros("create_time")) / F.lit(1_000_000.0))
                         .alias("seconds")))
    q = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (durations.groupBy("registration_month")
            .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
            .select("registration_month", "customers", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds")))


def approx_distinct_contact_phones(contacts: DataFrame) -> DataFrame:
    phone = normalize_phone("mobile")
    return (contacts.groupBy("relation")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.approx_count_distinct(F.when(phone != "", phone), DISTINCT_RSD).alias("distinct_phones")))


def loan_amount_quantiles(loans: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return (loans.where(F.col("amount").isNotNull()).groupBy("loan_type")
            .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
            .select("loan_type", "loans", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75",
                                                                                            "p99"))]))


def top_campaigns(install: DataFrame, n: int = TOP_CAMPAIGNS) -> DataFrame:
    """Campaigns with the most installs.

    Counting per campaign is a hash aggregate with map-side combining, so the
    shuffle carries one row per campaign and task, whatever the table size;
    the counts are therefore exact.  The top ``n`` are taken per partition
    and merged.
    """
    counts = (install.where(F.col("campaign").isNotNull()).groupBy("campaign")
              .agg(F.count(F.lit(1)).alias("installs")))
    return counts.orderBy(F.col("installs").desc(), F.col("campaign").asc()).limit(n)


def run_onboarding_duration_quantiles(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT):
    t = Tables(spark, tables_dir)
    done = onboarding_completion(t["t_customer"], t["t_record_personal_info"], t["t_record_employment"],
                                 t["t_record_contact"], t["t_record_file"], schedule)
    return onboarding_duration_quantiles(t["t_customer"], done, schedule)


def run_approx_distinct_contact_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_contact_phones(Tables(spark, tables_dir)["t_contact"])


def run_loan_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_amount_quantiles(Tables(spark, tables_dir)["t_loan_app"])


def run_approx_top_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_campaigns(Tables(spark, tables_dir)["t_customer_install_info"])


APPROX_TOP_CAMPAIGNS_SQL = """
SELECT campaign, count(*) AS installs FROM t_customer_install_info WHERE campaign IS NOT NULL
GROUP BY campaign ORDER BY installs DESC, campaign ASC LIMIT 20
"""
