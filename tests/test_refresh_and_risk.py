import random
from datetime import datetime, timedelta
from decimal import Decimal

from lakeledger.plans import risk
from lakeledger.sources.tables import Tables
from tests.oracle import data_dir


def test_risk_scores_every_customer(spark, tables_dir):
    scored = risk.run_overdue_risk_model(spark, tables_dir)
    rows = scored.collect()
    customers = Tables(spark, tables_dir)["t_customer"].count()
    assert len(rows) == customers
    assert all(0.0 <= r.overdue_probability <= 1.0 for r in rows)


def test_backtest_separates_risky_customers(spark):
    """Made-up borrowers of five loans each.  Every third one is late with four of five loans, the others with one of ten."""
    rng = random.Random(7)
    loans, log = [], []
    for customer in range(600):
        for n in range(5):
            loan, applied = len(loans), datetime(2020, 1, 1 + customer % 28) + timedelta(days=40 * n)
            loans.append((loan, customer, applied, "PAYDAY", Decimal(100), None))
            log += [(loan, loan, "CURRENT", applied + timedelta(days=1)),
                    (loan, loan, "OVERDUE" if rng.random() < (0.1 if customer % 3 else 0.8) else "PAID_OFF", applied + timedelta(days=20))]
    people = spark.createDataFrame([(c, c, datetime(2019, 1, 1), datetime(2019, 1, 1)) for c in range(600)],
                                   "id long, customer_id long, create_time timestamp, install_time timestamp")
    tables = {"t_loan_app": spark.createDataFrame(loans, "id long, customer_id long, create_time timestamp, loan_type string, amount decimal(18,2), credential_no string"),
              "t_loan_app_status_log": spark.createDataFrame(log, "id long, loan_app_id long, new_status string, create_time timestamp"),
              "t_customer": people, "t_record_personal_info": people, "t_customer_install_info": people}
    since = datetime(2020, 4, 15)
    later = sum(applied >= since for _, _, applied, *_ in loans)
    groups = {r.score_group: r for r in risk.risk_model_backtest(tables, since).collect()}
    assert sorted(groups) == list(range(1, 11)) and sum(r.loans for r in groups.values()) == later
    assert [groups[i].loans for i in range(1, 11)] == [later // 10 + (i <= later % 10) for i in range(1, 11)]
    assert groups[1].actual_overdue > 0.6 and groups[10].actual_overdue < 0.3
    base = sum(r.loans * r.actual_overdue for r in groups.values()) / later
    error = lambda guess: sum(r.loans * (guess(r) - r.actual_overdue) ** 2 for r in groups.values())
    assert error(lambda r: r.predicted_overdue) < error(lambda r: base) / 4


def test_backtest_on_odd_tables(spark):
    rows = risk.run_risk_model_backtest(spark, data_dir("odd")).collect()
    assert all(0 <= r.predicted_overdue <= 1 for r in rows)
