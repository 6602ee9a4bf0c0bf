import pytest

from lakeledger.plans import reports as r
from tests.oracle import assert_same

NAMES = ["last_loan_per_customer", "issued_loans_once", "active_loan_balances", "lpay_net_paid", "time_to_issue",
         "status_transitions", "daily_issue_volume", "daily_registrations_by_channel", "channel_funnel",
         "portfolio_by_status", "vintage_repayment", "borrower_loan_count_histogram", "due_calendar",
         "overdue_top_exposure", "whitelist_performance", "contacts_who_are_customers",
         "loan_status_reconciliation", "loans_with_multiple_plans", "issued_without_plan",
         "first_application_delay", "inviter_leaderboard", "orphan_references", "repeat_borrower_retention"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tables_dir, duck, name):
    job = getattr(r, f"run_{name}")
    assert_same(job(spark, tables_dir), duck, getattr(r, f"{name.upper()}_SQL"))


def test_retention_skips_applications_at_the_payoff_instant(spark):
    from datetime import datetime, timezone

    from pyspark.sql import Row

    t = lambda d, h=0: datetime(2024, 1, d, h, tzinfo=timezone.utc)
    loans = spark.createDataFrame([Row(id=1, customer_id=7, create_time=t(1)), Row(id=2, customer_id=7, create_time=t(5)),
                                   Row(id=3, customer_id=7, create_time=t(9))],
                                  "id bigint, customer_id bigint, create_time timestamp")
    log = spark.createDataFrame([Row(loan_app_id=1, new_status="PAID_OFF", create_time=t(5))],
                                "loan_app_id bigint, new_status string, create_time timestamp")
    row = r.repeat_borrower_retention(loans, log).collect()[0]
    assert (row.paid_off_loans, row.reborrowed_30d) == (1, 1)
