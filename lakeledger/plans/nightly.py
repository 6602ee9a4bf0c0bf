"""The nightly run: merge the day's loan changes, then rebuild mart and guest copies from the merged loans.

All results are published as one release, so a reader never sees yesterday's mart next to today's loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import daily_run_window
from lakeledger.operators import cdc
from lakeledger.plans.mart import customer_detail
from lakeledger.plans.privacy import default_rules, guest_copy
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources.releases import Releases, database_in
from lakeledger.sources.tables import Tables, run_folder

LOANS, MART, GUEST = "t_loan_app", "t_customer_detail", "guest"


class MergedTables:
    """Warehouse tables in which the merged loans replace the old ones."""

    def __init__(self, tables: Tables | dict, loans: DataFrame):
        self.tables, self.loans = tables, loans

    def __getitem__(self, name: str) -> DataFrame:
        return self.loans if name == LOANS else self.tables[name]


def refresh_warehouse(releases: Releases, tables: Tables | dict, schedule: Schedule = DEFAULT) -> DataFrame:
    """Publish the merged loans, the customer mart and all guest copies together, and report rows and columns of each.

    The mart is stored in descending order of customers.  A guest copy with a column that must not leave the warehouse fails
    the run.  After any failure readers keep every dataset of the night before.
    """
    lower, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    with releases.draft() as draft:
        loans = draft.write(LOANS, cdc.apply_changes(tables[LOANS], tables["t_loan_app_changes"], lower, upper), cdc.PARTITIONS)
        merged = MergedTables(tables, loans)
        draft.write(MART, customer_detail(merged, schedule).orderBy(F.desc("customer_id")))
        published = {LOANS: LOANS, MART: MART}
        for name, rule in default_rules(schedule).items():
            draft.write(f"{GUEST}_{name}", guest_copy(name, rule, merged))
            published[f"{GUEST}/{name}"] = f"{GUEST}_{name}"
    datasets = releases.latest()["datasets"]
    report = [(shown, datasets[name]["rows"], len(datasets[name]["schema"]["fields"])) for shown, name in published.items()]
    return releases.spark.createDataFrame(report, "dataset string, rows_written long, columns_written int")


def run_nightly_refresh(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    """The nightly run over a folder of tables, published in a new database."""
    return refresh_warehouse(database_in(spark, run_folder(spark, "nightly")), Tables(spark, tables_dir), schedule)
