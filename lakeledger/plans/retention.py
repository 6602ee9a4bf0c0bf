"""Data retention: delete customers who never borrowed and have long been inactive, with all their personal data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import utc
from lakeledger.operators.joins import broadcast_if_small
from lakeledger.sources import storage
from lakeledger.sources.releases import Releases, database_in
from lakeledger.sources.tables import Tables, run_folder

#: Tables that hold data about a customer, and the column that names the customer.
PERSONAL_TABLES = {"t_customer": "id", "t_customer_install_info": "customer_id", "t_whitelist_old_customer": "customer_id",
                   "t_record_personal_info": "customer_id", "t_record_employment": "customer_id", "t_record_contact": "customer_id",
                   "t_record_file": "customer_id", "t_contact": "customer_id"}
#: 180 days before 2020-06-30.
INACTIVE_BEFORE = utc(2020, 1, 2)


def dormant_customers(tables: Tables | dict, inactive_before: datetime) -> DataFrame:
    """Ids of customers without any loan application, past ones in the change log included, whose registration and last login
    are both before ``inactive_before``.  One missing time is ignored; with both missing a customer stays."""
    borrowers = tables["t_loan_app"].select("customer_id").unionByName(tables["t_loan_app_changes"].select("customer_id")).distinct()
    idle = tables["t_customer"].where(F.greatest("create_time", "last_login_time") < F.lit(inactive_before))
    return idle.join(borrowers, idle["id"] == borrowers["customer_id"], "left_anti").select("id").distinct()


def purge_customers(releases: Releases, tables: Tables | dict, dormant: DataFrame) -> DataFrame:
    """Publish all personal tables without the rows of ``dormant`` customers, and report rows deleted and kept for each.

    The tables are published together, after a check of every written table for remaining rows.  If anything fails, readers
    keep all the tables as they were.  Rows that name no customer stay.
    """
    spark = releases.spark
    gone = broadcast_if_small(dormant.toDF("_gone"))
    report = []
    with releases.draft() as draft:
        for name, customer in PERSONAL_TABLES.items():
            before, of_dormant = tables[name], F.col(customer) == F.col("_gone")
            written = draft.write(name, before.join(gone, of_dormant, "left_anti"))
            if not written.join(gone, of_dormant, "left_semi").isEmpty():
                raise RuntimeError(f"{name} still holds dormant customers")
            kept = draft.datasets[name]["rows"]
            report.append((name, before.count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, rows_deleted long, rows_kept long")


def run_purge_dormant_customers(spark: SparkSession, tables_dir: str, inactive_before: datetime = INACTIVE_BEFORE) -> DataFrame:
    """Purge the customers of a folder of tables into a new database."""
    tables, root = Tables(spark, tables_dir), run_folder(spark, "retention")
    storage.overwrite(dormant_customers(tables, inactive_before), f"{root}/dormant")
    return purge_customers(database_in(spark, root), tables, storage.read_folder(spark, f"{root}/dormant"))


_DORMANT_SQL = """
SELECT id FROM t_customer
WHERE greatest(create_time, last_login_time) < TIMESTAMPTZ '2020-01-02 00:00:00+00'
  AND id NOT IN (SELECT customer_id FROM t_loan_app WHERE customer_id IS NOT NULL
                 UNION SELECT customer_id FROM t_loan_app_changes WHERE customer_id IS NOT NULL)
"""

PURGE_DORMANT_CUSTOMERS_SQL = f"WITH dormant AS ({_DORMANT_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (d.id IS NOT NULL) AS rows_deleted, count(*) FILTER (d.id IS NULL) AS rows_kept "
    f"FROM {name} t LEFT JOIN dormant d ON t.{customer} = d.id" for name, customer in PERSONAL_TABLES.items())
