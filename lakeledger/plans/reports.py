"""Lending reports over the warehouse snapshots.

Every report aggregates child tables per key before joining them to their
parent, so repeated status or plan rows never multiply rows in a shuffle and
hot keys (one customer with a large share of loans) are combined map-side.
Local dates are UTC+7 and computed from epoch arithmetic, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.functions.money import MONEY, is_active, net_paid, outstanding, outstanding_principal
from lakeledger.functions.phone import normalize_phone
from lakeledger.operators.joins import left_join_nonnull
from lakeledger.operators.ordered import prefix_aggregates
from lakeledger.functions.timeparts import MICROS_PER_HOUR, local_month, offset_date
from lakeledger.plans.mart import ISSUED_STATUS, ROLLOVER, onboarding_completion
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources.tables import Tables

OVERDUE = "OVERDUE"
TOP_N = 100


def first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key, the first by ``order``.  Planned with a partial
    window group limit before the shuffle, so hot keys are cut per task."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def issue_times(status_log: DataFrame) -> DataFrame:
    """Per loan, the earliest time of a 'CURRENT' status row; loans without one are not issued."""
    return (status_log.where((F.col("new_status") == ISSUED_STATUS) & F.col("create_time").isNotNull())
            .groupBy("loan_app_id").agg(F.min("create_time").alias("issue_time")))


def ever_current(status_log: DataFrame) -> DataFrame:
    """Loan ids with at least one 'CURRENT' status row."""
    return (status_log.where(F.col("new_status") == ISSUED_STATUS).select("loan_app_id")
            .where(F.col("loan_app_id").isNotNull()).distinct())


def customer_channels(install: DataFrame) -> DataFrame:
    """A customer's channel: the cleaned af_channel of its earliest install (NULL time last, then lowest id)."""
    first = first_per_key(install.where(F.col("customer_id").isNotNull()), "customer_id",
                          [F.col("install_time").asc_nulls_last(), F.col("id").asc_nulls_last()])
    return first.select("customer_id", F.lower(F.trim(F.col("af_channel"))).alias("channel"))


def local_date(c: str, schedule: Schedule) -> Column:
    return offset_date(c, schedule.local_offset_hours)


def last_loan_per_customer(loans: DataFrame) -> DataFrame:
    """Each customer's highest loan id and that loan's status, whatever it is."""
    return (loans.groupBy("customer_id")
            .agg(F.max("id").alias("last_loan_id"), F.max_by("status", "id").alias("last_loan_status")))


def issued_loans_once(loans: DataFrame, status_log: DataFrame, schedule: Schedule = DEFAULT) -> DataFrame:
    """Issued loan count and amount per customer, each loan counted once."""
    eligible = loans.where((F.col("create_time") > F.lit(schedule.loan_cutoff)) & F.col("loan_type").isNotNull()
                           & (F.col("loan_type") != ROLLOVER))
    issued = eligible.join(ever_current(status_log), F.col("id") == F.col("loan_app_id"), "left_semi")
    return (issued.groupBy("customer_id")
            .agg(F.count_distinct("id").alias("issued_loans"), F.sum("amount").cast(MONEY).alias("issued_amount")))


def active_loan_balances(loans: DataFrame, lpay: DataFrame) -> DataFrame:
    """Outstanding total and principal per active loan and plan row (0 without a plan row)."""
    plans = lpay.select(F.col("id").alias("lpay_id"), F.col("loan_app_id").alias("_plan_loan"),
                        *[c for c in lpay.columns if c.endswith(("_accr", "_paid"))])
    return (loans.where(is_active("status")).select(F.col("id").alias("loan_app_id"), "status")
            .join(plans, F.col("loan_app_id") == F.col("_plan_loan"), "left")
            .select("loan_app_id", "lpay_id", "status", outstanding().alias("outstanding"),
                    outstanding_principal().alias("outstanding_principal")))


def lpay_net_paid(lpay: DataFrame) -> DataFrame:
    return lpay.select("id", "loan_app_id", net_paid().alias("net_paid"))


def _whole_units(later: Column, earlier: Column, unit_micros: int, toward_zero: bool) -> Column:
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    q = diff / F.lit(unit_micros)
    return (q.cast("bigint") if toward_zero else F.floor(q)).cast("bigint")


def time_to_issue(loans: DataFrame, status_log: DataFrame) -> DataFrame:
    """Seconds from application to the first disbursement, rounded down."""
    return (loans.select(F.col("id").alias("loan_app_id"), "create_time")
            .join(issue_times(status_log), "loan_app_id", "inner")
            .select("loan_app_id", "issue_time",
                    _whole_units(F.col("issue_time"), F.col("create_time"), 1_000_000, False)
                    .alias("seconds_to_issue")))


def status_transitions(status_log: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs within each loan's log."""
    log = Window.partitionBy("loan_app_id").orderBy(F.col("create_time").asc_nulls_last(), F.col("id").asc_nulls_last())
    steps = status_log.where(F.col("loan_app_id").isNotNull()).select(
        F.lag("new_status").over(log).alias("from_status"), F.col("new_status").alias("to_status"), F.row_number().over(log).alias("nth"))
    return steps.where("nth > 1").groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def daily_issue_volume(loans: DataFrame, status_log: DataFrame, schedule: Schedule = DEFAULT) -> DataFrame:
    issued = loans.select(F.col("id").alias("loan_app_id"), "amount").join(issue_times(status_log), "loan_app_id")
    return (issued.groupBy(local_date("issue_time", schedule).alias("issue_date"))
            .agg(F.count(F.lit(1)).alias("loans_issued"), F.sum("amount").cast(MONEY).alias("amount_issued")))


def daily_registrations_by_channel(customers: DataFrame, install: DataFrame,
                                   schedule: Schedule = DEFAULT) -> DataFrame:
    return (customers.select(F.col("id").alias("customer_id"), "create_time")
            .join(customer_channels(install), "customer_id", "left")
            .groupBy(local_date("create_time", schedule).alias("registration_date"), "channel")
            .agg(F.count(F.lit(1)).alias("customers")))


def _customer_loan_flags(loans: DataFrame, status_log: DataFrame) -> DataFrame:
    """Per customer: loans, issued loans and overdue loans."""
    per_loan = (loans.select("id", "customer_id", "status")
                .join(issue_times(status_log), F.col("id") == F.col("loan_app_id"), "left"))
    return (per_loan.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count("issue_time").alias("issued_loans"),
                 F.count(F.when(F.col("status") == OVERDUE, F.lit(1))).alias("overdue_loans")))


def channel_funnel(t: Tables | dict, schedule: Schedule = DEFAULT) -> DataFrame:
    customers = t["t_customer"].select(F.col("id").alias("customer_id"))
    onboarded = onboarding_completion(t["t_customer"], t["t_record_personal_info"], t["t_record_employment"],
                                      t["t_record_contact"], t["t_record_file"], schedule
                                      ).select("customer_id", F.lit(1).alias("_onboarded"))
    return (customers.join(customer_channels(t["t_customer_install_info"]), "customer_id", "left")
            .join(onboarded, "customer_id", "left")
            .join(_customer_loan_flags(t["t_loan_app"], t["t_loan_app_status_log"]), "customer_id", "left")
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("customers"), F.count("_onboarded").alias("onboarded"),
                 F.count(F.when(F.col("loans") > 0, F.lit(1))).alias("borrowers"),
                 F.count(F.when(F.col("issued_loans") > 0, F.lit(1))).alias("issued_borrowers")))


def _plan_principal(lpay: DataFrame) -> DataFrame:
    return (lpay.groupBy("loan_app_id")
            .agg(F.sum(outstanding_principal()).alias("_principal_out"),
                 F.sum("principal_accr").alias("_principal_accr"), F.sum(net_paid()).alias("_net_paid")))


def portfolio_by_status(loans: DataFrame, lpay: DataFrame) -> DataFrame:
    return (loans.select("id", "status", "amount")
            .join(_plan_principal(lpay), F.col("id") == F.col("loan_app_id"), "left")
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").cast(MONEY).alias("amount"),
                 F.coalesce(F.sum("_principal_out"), F.lit(0)).cast(MONEY).alias("principal_outstanding")))


def vintage_repayment(loans: DataFrame, status_log: DataFrame, lpay: DataFrame,
                      schedule: Schedule = DEFAULT) -> DataFrame:
    issued = (loans.select(F.col("id").alias("loan_app_id")).join(issue_times(status_log), "loan_app_id")
              .join(_plan_principal(lpay), "loan_app_id", "left"))
    out = (issued.groupBy(local_month("issue_time", schedule.local_offset_hours).alias("issue_month"))
           .agg(F.count(F.lit(1)).alias("loans_issued"),
                F.sum("_principal_accr").cast(MONEY).alias("principal_accrued"),
                F.sum("_net_paid").cast(MONEY).alias("net_paid")))
    accrued = F.col("principal_accrued")
    return out.withColumn("paid_ratio", F.when(accrued.isNotNull() & (accrued != 0),
                                               F.col("net_paid").cast("double") / accrued.cast("double")))


def borrower_loan_count_histogram(customers: DataFrame, loans: DataFrame) -> DataFrame:
    per_customer = loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return (customers.select(F.col("id").alias("customer_id")).join(per_customer, "customer_id", "left")
            .groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("loans"))
            .agg(F.count(F.lit(1)).alias("customers")))


def due_calendar(loans: DataFrame, lpay: DataFrame) -> DataFrame:
    active = loans.where(is_active("status")).select(F.col("id").alias("_loan"))
    return (lpay.join(active, F.col("loan_app_id") == F.col("_loan"), "left_semi")
            .groupBy("due_date")
            .agg(F.count(F.lit(1)).alias("plan_rows"),
                 F.sum(outstanding_principal()).cast(MONEY).alias("principal_outstanding")))


def overdue_top_exposure(loans: DataFrame, lpay: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` overdue loans owing most, for the collection queue.

    The order-by-limit plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition; only the final ``n`` rows are ranked.
    """
    owed = lpay.groupBy("loan_app_id").agg(F.sum(outstanding()).alias("_owed"))
    top = (loans.where(F.col("status") == OVERDUE).select(F.col("id").alias("loan_app_id"), "customer_id")
           .join(owed, "loan_app_id", "left")
           .withColumn("outstanding", F.coalesce(F.col("_owed"), F.lit(0)).cast(MONEY))
           .orderBy(F.col("outstanding").desc(), F.col("loan_app_id").asc()).limit(n))
    w = Window.orderBy(F.col("outstanding").desc(), F.col("loan_app_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "loan_app_id", "customer_id", "outstanding")


def whitelist_performance(customers: DataFrame, whitelist: DataFrame, loans: DataFrame,
                          status_log: DataFrame) -> DataFrame:
    listed = whitelist.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_listed")).distinct()
    flagged = (customers.select(F.col("id").alias("customer_id"))
               .join(listed, F.col("customer_id") == F.col("_listed"), "left")
               .withColumn("is_whitelist", F.when((F.col("customer_id") > 0) & F.col("_listed").isNotNull(),
                                                  F.lit("Y")).otherwise(F.lit("N"))))
    return (flagged.join(_customer_loan_flags(loans, status_log), "customer_id", "left")
            .groupBy("is_whitelist")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("loans") > 0, F.lit(1))).alias("borrowers"),
                 F.coalesce(F.sum("issued_loans"), F.lit(0)).cast("bigint").alias("issued_loans"),
                 F.coalesce(F.sum("overdue_loans"), F.lit(0)).cast("bigint").alias("overdue_loans")))


def contacts_who_are_customers(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per contact owner: contacts, contacts whose phone is a customer's, and distinct such customers."""
    owners = customers.select(F.col("mobile").alias("_mobile"), F.col("id").alias("_matched"))
    c = contacts.select(F.col("id").alias("_contact"), "customer_id", normalize_phone("mobile").alias("_norm"))
    return (left_join_nonnull(c, owners, "_norm", "_mobile").groupBy("customer_id")
            .agg(F.count_distinct("_contact").alias("contacts"),
                 F.count_distinct(F.when(F.col("_matched").isNotNull(), F.col("_contact"))).alias("matched_contacts"),
                 F.count_distinct("_matched").alias("matched_customers")))


def loan_status_reconciliation(loans: DataFrame, status_log: DataFrame) -> DataFrame:
    last = first_per_key(status_log.where(F.col("loan_app_id").isNotNull()), "loan_app_id",
                         [F.col("create_time").desc_nulls_last(), F.col("id").desc_nulls_last()])
    return (loans.select(F.col("id").alias("loan_app_id"), "status")
            .join(last.select("loan_app_id", F.col("new_status").alias("last_logged_status"),
                              F.col("create_time").alias("last_logged_time")), "loan_app_id")
            .where(~F.col("status").eqNullSafe(F.col("last_logged_status"))))


def loans_with_multiple_plans(lpay: DataFrame) -> DataFrame:
    return (lpay.where(F.col("loan_app_id").isNotNull()).groupBy("loan_app_id")
            .agg(F.count(F.lit(1)).alias("plan_rows"), F.count_distinct("principal_accr").alias("principal_accr_values"))
            .where(F.col("plan_rows") >= 2))


def issued_without_plan(loans: DataFrame, status_log: DataFrame, lpay: DataFrame) -> DataFrame:
    planned = lpay.select(F.col("loan_app_id").alias("_planned")).where(F.col("_planned").isNotNull())
    return (loans.join(ever_current(status_log), F.col("id") == F.col("loan_app_id"), "left_semi")
            .join(planned, F.col("id") == F.col("_planned"), "left_anti")
            .select(F.col("id").alias("loan_app_id"), "customer_id", "status"))


def first_application_delay(customers: DataFrame, loans: DataFrame) -> DataFrame:
    first = (loans.where(F.col("create_time").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min("create_time").alias("first_apply_time")))
    return (customers.select(F.col("id").alias("customer_id"), "create_time").join(first, "customer_id")
            .select("customer_id", "first_apply_time",
                    _whole_units(F.col("first_apply_time"), F.col("create_time"), MICROS_PER_HOUR, True)
                    .alias("hours_to_apply")))


def inviter_leaderboard(customers: DataFrame, loans: DataFrame, status_log: DataFrame, n: int = TOP_N) -> DataFrame:
    """Referrers ranked by invitees who were issued a loan, then by invitees, then by id."""
    issued_customers = (loans.join(ever_current(status_log), F.col("id") == F.col("loan_app_id"), "left_semi")
                        .where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_issued"))
                        .distinct())
    invitees = customers.where(F.col("inviter_id").isNotNull() & (F.col("id") != F.col("inviter_id")))
    board = (invitees.join(issued_customers, F.col("id") == F.col("_issued"), "left")
             .groupBy("inviter_id")
             .agg(F.count(F.lit(1)).alias("invitees"), F.count("_issued").alias("issued_invitees")))
    order = [F.col("issued_invitees").desc(), F.col("invitees").desc(), F.col("inviter_id").asc()]
    top = board.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "inviter_id", "invitees",
                      "issued_invitees")


# References checked for dangling values: (table, column, target table).
REFERENCES = (
    ("t_customer", "inviter_id", "t_customer"),
    ("t_customer_install_info", "customer_id", "t_customer"),
    ("t_whitelist_old_customer", "customer_id", "t_customer"),
    ("t_loan_app", "customer_id", "t_customer"),
    ("t_record_personal_info", "customer_id", "t_customer"),
    ("t_record_employment", "customer_id", "t_customer"),
    ("t_record_contact", "customer_id", "t_customer"),
    ("t_record_file", "customer_id", "t_customer"),
    ("t_contact", "customer_id", "t_customer"),
    ("t_loan_app_status_log", "loan_app_id", "t_loan_app"),
    ("t_lpay", "loan_app_id", "t_loan_app"),
    ("t_contact", "loan_app_id", "t_loan_app"),
)


def orphan_references(spark: SparkSession, t: Tables | dict) -> DataFrame:
    """Per referencing column, rows whose non-NULL value matches no target id.

    All references to one target are stacked and checked in a single
    anti-join, so each target's ids are shuffled once.
    """
    listed = spark.createDataFrame([(a, b) for a, b, _ in REFERENCES], "table_name string, column_name string")
    counts = None
    for target in sorted({r[2] for r in REFERENCES}):
        refs = None
        for table, column, tgt in REFERENCES:
            if tgt != target:
                continue
            part = t[table].select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   F.col(column).alias("_value")).where(F.col("_value").isNotNull())
            refs = part if refs is None else refs.unionByName(part)
        ids = t[target].select(F.col("id").alias("_target")).where(F.col("_target").isNotNull())
        dangling = (refs.join(ids, F.col("_value") == F.col("_target"), "left_anti")
                    .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("dangling_rows")))
        counts = dangling if counts is None else counts.unionByName(dangling)
    return (listed.join(counts, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.coalesce("dangling_rows", F.lit(0)).alias("dangling_rows")))


PAID_OFF = "PAID_OFF"
RETENTION_DAYS = (30, 60, 90)


def repeat_borrower_retention(loans: DataFrame, status_log: DataFrame, schedule: Schedule = DEFAULT) -> DataFrame:
    """Per local month of pay-off: loans paid off, and how many were followed by a new application
    from the same customer within 30, 60 and 90 days (strictly after the pay-off).

    A loan's pay-off time is its earliest 'PAID_OFF' status row.  Pay-offs
    and applications of a customer are laid on one time line; a running
    minimum over the strictly later events gives the next application after
    each pay-off.  The time line is range-partitioned, so a customer with a
    very large share of all loans is spread over several tasks.
    """
    paid = (status_log.where((F.col("new_status") == PAID_OFF) & F.col("create_time").isNotNull())
            .groupBy("loan_app_id").agg(F.min("create_time").alias("t")))
    owners = loans.select(F.col("id").alias("loan_app_id"), "customer_id").where(F.col("customer_id").isNotNull())
    payoffs = paid.join(owners, "loan_app_id").select("customer_id", "t", F.lit(0).alias("is_app"), "loan_app_id")
    apps = (loans.where(F.col("customer_id").isNotNull() & F.col("create_time").isNotNull())
            .select("customer_id", F.col("create_time").alias("t"), F.lit(1).alias("is_app"),
                    F.col("id").alias("loan_app_id")))
    # Newest first, with a pay-off before an application at the same instant:
    # the rows ahead of a pay-off are exactly the strictly later events.
    events = prefix_aggregates(
        payoffs.unionByName(apps).withColumn("_app_us", F.when(F.col("is_app") == 1, F.unix_micros("t"))),
        "customer_id", [F.col("t").desc(), F.col("is_app").asc(), F.col("loan_app_id").asc()],
        {"_next_us": ("min", "_app_us")})
    gap_days = (F.col("_next_us") - F.unix_micros("t")) / F.lit(86_400_000_000.0)
    return (events.where(F.col("is_app") == 0)
            .groupBy(local_month("t", schedule.local_offset_hours).alias("payoff_month"))
            .agg(F.count(F.lit(1)).alias("paid_off_loans"),
                 *[F.count(F.when(gap_days <= d, F.lit(1))).alias(f"reborrowed_{d}d") for d in RETENTION_DAYS]))


# --- folder-level jobs ---

def _t(spark, d):
    return Tables(spark, d)


def run_last_loan_per_customer(spark, tables_dir):
    return last_loan_per_customer(_t(spark, tables_dir)["t_loan_app"])


def run_issued_loans_once(spark, tables_dir):
    t = _t(spark, tables_dir)
    return issued_loans_once(t["t_loan_app"], t["t_loan_app_status_log"])


def run_active_loan_balances(spark, tables_dir):
    t = _t(spark, tables_dir)
    return active_loan_balances(t["t_loan_app"], t["t_lpay"])


def run_lpay_net_paid(spark, tables_dir):
    return lpay_net_paid(_t(spark, tables_dir)["t_lpay"])


def run_time_to_issue(spark, tables_dir):
    t = _t(spark, tables_dir)
    return time_to_issue(t["t_loan_app"], t["t_loan_app_status_log"])


def run_status_transitions(spark, tables_dir):
    return status_transitions(_t(spark, tables_dir)["t_loan_app_status_log"])


def run_daily_issue_volume(spark, tables_dir):
    t = _t(spark, tables_dir)
    return daily_issue_volume(t["t_loan_app"], t["t_loan_app_status_log"])


def run_daily_registrations_by_channel(spark, tables_dir):
    t = _t(spark, tables_dir)
    return daily_registrations_by_channel(t["t_customer"], t["t_customer_install_info"])


def run_channel_funnel(spark, tables_dir):
    return channel_funnel(_t(spark, tables_dir))


def run_portfolio_by_status(spark, tables_dir):
    t = _t(spark, tables_dir)
    return portfolio_by_status(t["t_loan_app"], t["t_lpay"])


def run_vintage_repayment(spark, tables_dir):
    t = _t(spark, tables_dir)
    return vintage_repayment(t["t_loan_app"], t["t_loan_app_status_log"], t["t_lpay"])


def run_borrower_loan_count_histogram(spark, tables_dir):
    t = _t(spark, tables_dir)
    return borrower_loan_count_histogram(t["t_customer"], t["t_loan_app"])


def run_due_calendar(spark, tables_dir):
    t = _t(spark, tables_dir)
    return due_calendar(t["t_loan_app"], t["t_lpay"])


def run_overdue_top_exposure(spark, tables_dir):
    t = _t(spark, tables_dir)
    return overdue_top_exposure(t["t_loan_app"], t["t_lpay"])


def run_whitelist_performance(spark, tables_dir):
    t = _t(spark, tables_dir)
    return whitelist_performance(t["t_customer"], t["t_whitelist_old_customer"], t["t_loan_app"],
                                 t["t_loan_app_status_log"])


def run_contacts_who_are_customers(spark, tables_dir):
    t = _t(spark, tables_dir)
    return contacts_who_are_customers(t["t_contact"], t["t_customer"])


def run_loan_status_reconciliation(spark, tables_dir):
    t = _t(spark, tables_dir)
    return loan_status_reconciliation(t["t_loan_app"], t["t_loan_app_status_log"])


def run_loans_with_multiple_plans(spark, tables_dir):
    return loans_with_multiple_plans(_t(spark, tables_dir)["t_lpay"])


def run_issued_without_plan(spark, tables_dir):
    t = _t(spark, tables_dir)
    return issued_without_plan(t["t_loan_app"], t["t_loan_app_status_log"], t["t_lpay"])


def run_first_application_delay(spark, tables_dir):
    t = _t(spark, tables_dir)
    return first_application_delay(t["t_customer"], t["t_loan_app"])


def run_inviter_leaderboard(spark, tables_dir):
    t = _t(spark, tables_dir)
    return inviter_leaderboard(t["t_customer"], t["t_loan_app"], t["t_loan_app_status_log"])


def run_repeat_borrower_retention(spark, tables_dir):
    t = _t(spark, tables_dir)
    return repeat_borrower_retention(t["t_loan_app"], t["t_loan_app_status_log"])


def run_orphan_references(spark, tables_dir):
    return orphan_references(spark, _t(spark, tables_dir))


# --- The same results in plain SQL ---

_LOCAL_DATE = "CAST(timezone('UTC', {c}) + INTERVAL 7 HOUR AS DATE)"
_ISSUE = ("SELECT loan_app_id, min(create_time) AS issue_time FROM t_loan_app_status_log "
          "WHERE new_status = 'CURRENT' AND create_time IS NOT NULL GROUP BY loan_app_id")
_EVER = "SELECT DISTINCT loan_app_id FROM t_loan_app_status_log WHERE new_status = 'CURRENT'"
_CHANNEL = """
  SELECT customer_id, lower(trim(af_channel, ' ')) AS channel FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY install_time ASC NULLS LAST, id ASC NULLS LAST) rn
    FROM t_customer_install_info WHERE customer_id IS NOT NULL) WHERE rn = 1
"""
_NORM = ("CASE WHEN regexp_replace({c}, '[^0-9]', '', 'g') LIKE '62%' "
         "THEN '0' || substring(regexp_replace({c}, '[^0-9]', '', 'g'), 3) "
         "WHEN regexp_replace({c}, '[^0-9]', '', 'g') LIKE '8%' THEN '0' || regexp_replace({c}, '[^0-9]', '', 'g') "
         "ELSE regexp_replace({c}, '[^0-9]', '', 'g') END")
_Z = "coalesce({}, 0)"
_OUT = ("(" + " + ".join(_Z.format(c) for c in ("principal_accr", "interest_accr", "default_accr",
                                                 "service_fee_accr", "default_fee_accr"))
        + " - (" + " + ".join(_Z.format(c) for c in ("principal_paid", "interest_paid", "default_paid",
                                                      "service_fee_paid", "default_fee_paid")) + "))")
_NET = ("(" + " + ".join(_Z.format(c) for c in ("principal_paid", "interest_paid", "default_paid",
                                                 "rollover_fee_paid", "service_fee_paid"))
        + " - coalesce(erase_amount, 0) - coalesce(coupon_amount, 0))")
_PRIN = "(coalesce(principal_accr, 0) - coalesce(principal_paid, 0))"
_ACTIVE = "status IN ('CURRENT', 'OVERDUE', 'GRACE_PERIOD')"

LAST_LOAN_PER_CUSTOMER_SQL = """
WITH m AS (SELECT customer_id, max(id) AS last_loan_id FROM t_loan_app GROUP BY customer_id)
SELECT m.customer_id, m.last_loan_id, a.status AS last_loan_status FROM m JOIN t_loan_app a ON a.id = m.last_loan_id
"""

ISSUED_LOANS_ONCE_SQL = f"""
SELECT customer_id, count(DISTINCT id) AS issued_loans, CAST(sum(amount) AS DECIMAL(38,2)) AS issued_amount
FROM t_loan_app WHERE create_time > TIMESTAMPTZ '2019-07-31 17:00:00+00' AND loan_type IS NOT NULL
  AND loan_type <> 'ROLLOVER' AND id IN ({_EVER})
GROUP BY customer_id
"""

ACTIVE_LOAN_BALANCES_SQL = f"""
SELECT a.id AS loan_app_id, p.id AS lpay_id, a.status, CAST({_OUT.replace('coalesce(', 'coalesce(p.')} AS DECIMAL(38,2))
  AS outstanding, CAST({_PRIN.replace('coalesce(', 'coalesce(p.')} AS DECIMAL(38,2)) AS outstanding_principal
FROM t_loan_app a LEFT JOIN t_lpay p ON p.loan_app_id = a.id WHERE a.{_ACTIVE}
"""

LPAY_NET_PAID_SQL = f"SELECT id, loan_app_id, CAST({_NET} AS DECIMAL(38,2)) AS net_paid FROM t_lpay"

TIME_TO_ISSUE_SQL = f"""
SELECT a.id AS loan_app_id, i.issue_time,
  CAST(floor((epoch_us(i.issue_time) - epoch_us(a.create_time)) / 1000000.0) AS BIGINT) AS seconds_to_issue
FROM t_loan_app a JOIN ({_ISSUE}) i ON i.loan_app_id = a.id
"""

STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(new_status) OVER w AS from_status, new_status AS to_status, row_number() OVER w AS n
  FROM t_loan_app_status_log WHERE loan_app_id IS NOT NULL
  WINDOW w AS (PARTITION BY loan_app_id ORDER BY create_time ASC NULLS LAST, id ASC NULLS LAST))
WHERE n > 1 GROUP BY from_status, to_status
"""

DAILY_ISSUE_VOLUME_SQL = f"""
SELECT {_LOCAL_DATE.format(c='i.issue_time')} AS issue_date, count(*) AS loans_issued,
  CAST(sum(a.amount) AS DECIMAL(38,2)) AS amount_issued
FROM t_loan_app a JOIN ({_ISSUE}) i ON i.loan_app_id = a.id GROUP BY 1
"""

DAILY_REGISTRATIONS_BY_CHANNEL_SQL = f"""
SELECT {_LOCAL_DATE.format(c='c.create_time')} AS registration_date, ch.channel, count(*) AS customers
FROM t_customer c LEFT JOIN ({_CHANNEL}) ch ON ch.customer_id = c.id GROUP BY 1, 2
"""

_FLAGS = f"""
  SELECT a.customer_id, count(*) AS loans, count(i.issue_time) AS issued_loans,
    count(CASE WHEN a.status = 'OVERDUE' THEN 1 END) AS overdue_loans
  FROM t_loan_app a LEFT JOIN ({_ISSUE}) i ON i.loan_app_id = a.id
  WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id
"""


def _channel_funnel_sql() -> str:
    from lakeledger.plans.mart import ONBOARDING_COMPLETION_SQL
    return f"""
SELECT ch.channel, count(*) AS customers, count(o.customer_id) AS onboarded,
  count(CASE WHEN f.loans > 0 THEN 1 END) AS borrowers, count(CASE WHEN f.issued_loans > 0 THEN 1 END)
  AS issued_borrowers
FROM t_customer c LEFT JOIN ({_CHANNEL}) ch ON ch.customer_id = c.id
LEFT JOIN ({ONBOARDING_COMPLETION_SQL}) o ON o.customer_id = c.id
LEFT JOIN ({_FLAGS}) f ON f.customer_id = c.id
GROUP BY ch.channel
"""


CHANNEL_FUNNEL_SQL = _channel_funnel_sql()

PORTFOLIO_BY_STATUS_SQL = f"""
SELECT a.status, count(*) AS loans, CAST(sum(a.amount) AS DECIMAL(38,2)) AS amount,
  CAST(coalesce(sum(p.po), 0) AS DECIMAL(38,2)) AS principal_outstanding
FROM t_loan_app a LEFT JOIN (SELECT loan_app_id, sum({_PRIN}) AS po FROM t_lpay GROUP BY 1) p
  ON p.loan_app_id = a.id
GROUP BY a.status
"""

VINTAGE_REPAYMENT_SQL = f"""
SELECT issue_month, loans_issued, principal_accrued, net_paid,
  CASE WHEN principal_accrued IS NOT NULL AND principal_accrued <> 0
       THEN CAST(net_paid AS DOUBLE) / CAST(principal_accrued AS DOUBLE) END AS paid_ratio
FROM (
  SELECT strftime(timezone('UTC', i.issue_time) + INTERVAL 7 HOUR, '%Y-%m') AS issue_month, count(*) AS loans_issued,
    CAST(sum(p.pa) AS DECIMAL(38,2)) AS principal_accrued, CAST(sum(p.np) AS DECIMAL(38,2)) AS net_paid
  FROM t_loan_app a JOIN ({_ISSUE}) i ON i.loan_app_id = a.id
  LEFT JOIN (SELECT loan_app_id, sum(principal_accr) AS pa, sum({_NET}) AS np FROM t_lpay GROUP BY 1) p
    ON p.loan_app_id = a.id
  GROUP BY 1)
"""

BORROWER_LOAN_COUNT_HISTOGRAM_SQL = """
SELECT CAST(coalesce(n, 0) AS BIGINT) AS loans, count(*) AS customers
FROM t_customer c LEFT JOIN (SELECT customer_id, count(*) AS n FROM t_loan_app GROUP BY 1) l ON l.customer_id = c.id
GROUP BY 1
"""

DUE_CALENDAR_SQL = f"""
SELECT p.due_date, count(*) AS plan_rows,
  CAST(sum({_PRIN.replace('coalesce(', 'coalesce(p.')}) AS DECIMAL(38,2)) AS principal_outstanding
FROM t_lpay p WHERE p.loan_app_id IN (SELECT id FROM t_loan_app WHERE {_ACTIVE})
GROUP BY p.due_date
"""

OVERDUE_TOP_EXPOSURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY outstanding DESC, loan_app_id ASC) AS INTEGER) AS rank, loan_app_id,
  customer_id, outstanding
FROM (
  SELECT a.id AS loan_app_id, a.customer_id, CAST(coalesce(o.owed, 0) AS DECIMAL(38,2)) AS outstanding
  FROM t_loan_app a LEFT JOIN (SELECT loan_app_id, sum({_OUT}) AS owed FROM t_lpay GROUP BY 1) o
    ON o.loan_app_id = a.id
  WHERE a.status = 'OVERDUE'
  ORDER BY outstanding DESC, loan_app_id ASC LIMIT 100)
"""

WHITELIST_PERFORMANCE_SQL = f"""
SELECT CASE WHEN c.id > 0 AND c.id IN (SELECT customer_id FROM t_whitelist_old_customer) THEN 'Y' ELSE 'N' END
    AS is_whitelist,
  count(*) AS customers, count(CASE WHEN f.loans > 0 THEN 1 END) AS borrowers,
  CAST(coalesce(sum(f.issued_loans), 0) AS BIGINT) AS issued_loans,
  CAST(coalesce(sum(f.overdue_loans), 0) AS BIGINT) AS overdue_loans
FROM t_customer c LEFT JOIN ({_FLAGS}) f ON f.customer_id = c.id
GROUP BY 1
"""

CONTACTS_WHO_ARE_CUSTOMERS_SQL = f"""
SELECT ct.customer_id, count(DISTINCT ct.id) AS contacts,
  count(DISTINCT CASE WHEN cm.id IS NOT NULL THEN ct.id END) AS matched_contacts,
  count(DISTINCT cm.id) AS matched_customers
FROM t_contact ct LEFT JOIN t_customer cm ON {_NORM.format(c='ct.mobile')} = cm.mobile
GROUP BY ct.customer_id
"""

LOAN_STATUS_RECONCILIATION_SQL = """
SELECT a.id AS loan_app_id, a.status, l.new_status AS last_logged_status, l.create_time AS last_logged_time
FROM t_loan_app a JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_app_id
    ORDER BY create_time DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM t_loan_app_status_log WHERE loan_app_id IS NOT NULL) WHERE rn = 1) l ON l.loan_app_id = a.id
WHERE a.status IS DISTINCT FROM l.new_status
"""

LOANS_WITH_MULTIPLE_PLANS_SQL = """
SELECT loan_app_id, count(*) AS plan_rows, count(DISTINCT principal_accr) AS principal_accr_values
FROM t_lpay WHERE loan_app_id IS NOT NULL GROUP BY loan_app_id HAVING count(*) >= 2
"""

ISSUED_WITHOUT_PLAN_SQL = f"""
SELECT id AS loan_app_id, customer_id, status FROM t_loan_app
WHERE id IN ({_EVER}) AND NOT EXISTS (SELECT 1 FROM t_lpay p WHERE p.loan_app_id = t_loan_app.id)
"""

FIRST_APPLICATION_DELAY_SQL = """
SELECT c.id AS customer_id, f.first_apply_time,
  CAST(trunc((epoch_us(f.first_apply_time) - epoch_us(c.create_time)) / 3600000000.0) AS BIGINT) AS hours_to_apply
FROM t_customer c JOIN (SELECT customer_id, min(create_time) AS first_apply_time FROM t_loan_app
  WHERE create_time IS NOT NULL GROUP BY 1) f ON f.customer_id = c.id
"""

INVITER_LEADERBOARD_SQL = f"""
WITH issued AS (SELECT DISTINCT customer_id FROM t_loan_app WHERE id IN ({_EVER})),
board AS (
  SELECT c.inviter_id, count(*) AS invitees, count(i.customer_id) AS issued_invitees
  FROM t_customer c LEFT JOIN issued i ON i.customer_id = c.id
  WHERE c.inviter_id IS NOT NULL AND c.id <> c.inviter_id GROUP BY c.inviter_id)
SELECT CAST(row_number() OVER (ORDER BY issued_invitees DESC, invitees DESC, inviter_id ASC) AS INTEGER) AS rank,
  inviter_id, invitees, issued_invitees
FROM board ORDER BY issued_invitees DESC, invitees DESC, inviter_id ASC LIMIT 100
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"(SELECT count(*) FROM {table} r WHERE r.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {target} x WHERE x.id = r.{column})) AS dangling_rows"
    for table, column, target in REFERENCES)

REPEAT_BORROWER_RETENTION_SQL = """
WITH paid AS (
  SELECT s.loan_app_id, min(s.create_time) AS t FROM t_loan_app_status_log s
  WHERE s.new_status = 'PAID_OFF' AND s.create_time IS NOT NULL GROUP BY s.loan_app_id),
payoff AS (
  SELECT a.customer_id, p.t,
    (SELECT min(b.create_time) FROM t_loan_app b
     WHERE b.customer_id = a.customer_id AND b.create_time > p.t) AS next_app
  FROM paid p JOIN t_loan_app a ON a.id = p.loan_app_id WHERE a.customer_id IS NOT NULL)
SELECT strftime(timezone('UTC', t) + INTERVAL 7 HOUR, '%Y-%m') AS payoff_month, count(*) AS paid_off_loans,
  count(CASE WHEN (epoch_us(next_app) - epoch_us(t)) / 86400000000.0 <= 30 THEN 1 END) AS reborrowed_30d,
  count(CASE WHEN (epoch_us(next_app) - epoch_us(t)) / 86400000000.0 <= 60 THEN 1 END) AS reborrowed_60d,
  count(CASE WHEN (epoch_us(next_app) - epoch_us(t)) / 86400000000.0 <= 90 THEN 1 END) AS reborrowed_90d
FROM payoff GROUP BY 1
"""
