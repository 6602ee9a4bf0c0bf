"""The loan book through time, and groups of customers with shared identifiers."""

import pytest

from lakeledger.plans import fraud, loan_book, loan_mart, publish
from lakeledger.sources.tables import Tables
from tests.oracle import assert_same, connect, data_dir

JOBS = [(loan_book.run_loan_history, loan_book.LOAN_HISTORY_SQL), (loan_book.run_application_features, loan_book.APPLICATION_FEATURES_SQL),
        (loan_book.run_collection_roll_rates, loan_book.COLLECTION_ROLL_RATES_SQL),
        (loan_mart.run_loan_detail, loan_mart.LOAN_DETAIL_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_equals_comparison_of_all_pairs(spark, job, sql, scale):
    assert_same(job(spark, data_dir(scale)), connect(data_dir(scale)), sql)


def test_loans_roll_and_stay(spark):
    """Loan 1 falls overdue on the second day and is paid on the fourth; loan 2 stays; loan 3 never was active."""
    log = spark.sql("""SELECT id, loan, status, timestamp'2020-01-01 10:00:00' + make_dt_interval(day) FROM VALUES
        (1, 1, 'CURRENT', 0), (2, 2, 'CURRENT', 0), (3, 1, 'OVERDUE', 1), (4, 3, 'PENDING', 2), (5, 1, 'PAID_OFF', 3)
        AS t(id, loan, status, day)""").toDF("id", "loan_app_id", "new_status", "create_time")
    rows = {(r.from_date.day, r.from_status, r.to_status): (r.loans, r.share) for r in loan_book.collection_roll_rates(log).collect()}
    assert rows == {(1, "CURRENT", "OVERDUE"): (1, 0.5), (1, "CURRENT", "CURRENT"): (1, 0.5), (2, "OVERDUE", "OVERDUE"): (1, 1.0),
                    (2, "CURRENT", "CURRENT"): (1, 1.0), (3, "OVERDUE", "PAID_OFF"): (1, 1.0), (3, "CURRENT", "CURRENT"): (1, 1.0)}


def test_clusters_join_phones_devices_and_contacts(spark):
    """Made-up numbers: 1 and 2 share a phone in two formats, 2 and 3 a device, 4 names the phone of 5, 6 and 7 only junk."""
    customers = spark.createDataFrame(
        [(1, "0812 3456 789", "a"), (2, "62812-3456789", "b"), (3, None, "b"), (4, "08111111111", None), (5, "8122222222", ""),
         (6, "0", ""), (7, "0", None)], "id long, mobile string, imei string")
    contacts = spark.createDataFrame([(4, "+62 812 2222 22"), (4, "08122222222"), (99, "08111111111"), (None, "08111111111"), (6, None)],
                                     "customer_id long, mobile string")
    rows = {tuple(r) for r in fraud.contact_graph_clusters(customers, contacts).collect()}
    assert rows == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)}


def test_partition_sizes_match_the_files(spark, tables_dir, tmp_path):
    sizes = publish.run_snapshot_partition_sizes(spark, tables_dir, f"{tmp_path}/loans").collect()
    for r in sizes[:20]:
        files = (tmp_path / "loans" / f"year={r.year}" / f"month={r.month}" / f"day={r.day}").glob("part-*")
        assert r.bytes == sum(f.stat().st_size for f in files) > 0
    assert sum(r.rows for r in sizes) == Tables(spark, tables_dir)["t_loan_app"].count()
