"""Daily merge of the loan change log into the loan snapshot, and its building blocks.

Each ``run_*`` function is a job over a folder of warehouse tables
(``<tables_dir>/<name>.parquet``) that returns its result as a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the test suite checks the jobs against them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import daily_run_window, utc, with_date_partitions
from lakeledger.operators import cdc
from lakeledger.operators.joins import broadcast_if_small
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources.tables import Tables

LOAN_COLUMNS = ("id", "customer_id", "create_time", "loan_type", "status", "amount", "credential_no",
                "update_time")


def next_snapshot(spark: SparkSession, tables_dir: str, lower: datetime | None, upper: datetime | None,
                  snapshot: str = "t_loan_app", log: str = "t_loan_app_changes") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cdc.apply_changes(t[snapshot], t[log], lower, upper)


def run_change_window(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    """Changes that the daily merge started at ``schedule.run_ts`` applies."""
    lower, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    return cdc.change_window(Tables(spark, tables_dir)["t_loan_app_changes"], lower, upper)


def run_latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change of every loan id over the whole log, deletes included."""
    return cdc.latest_per_key(Tables(spark, tables_dir)["t_loan_app_changes"])


def run_drop_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids still alive after the whole log, with the kind and status of their newest change."""
    newest = cdc.latest_per_key(Tables(spark, tables_dir)["t_loan_app_changes"])
    return cdc.alive(newest).select("id", "kind", "status")


def run_union_changes(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    """Candidate rows of the daily merge: snapshot rows as inserts plus the window's changes."""
    t = Tables(spark, tables_dir)
    lower, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    return cdc.union_changes(t["t_loan_app"], cdc.change_window(t["t_loan_app_changes"], lower, upper))


def run_change_date_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change with date partitions taken from its own change time instead of its arrival."""
    log = Tables(spark, tables_dir)["t_loan_app_changes"]
    return with_date_partitions(log.select("etldate", "etlindex", "kind", "id", "year", "month", "day"))


def run_apply_changes(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    """Next loan snapshot after the daily run at ``schedule.run_ts``."""
    lower, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    return next_snapshot(spark, tables_dir, lower, upper)


# Explicit bounds of a catch-up run: everything from 2020-06-25 through the
# first millisecond of 2020-07-01 (both exclusive).
BACKFILL_LOWER = utc(2020, 6, 25)
BACKFILL_UPPER = utc(2020, 7, 1, 0, 0, 0, 1000)


def run_apply_changes_backfill(spark: SparkSession, tables_dir: str, lower: datetime = BACKFILL_LOWER,
                               upper: datetime = BACKFILL_UPPER) -> DataFrame:
    """Merge with explicit window bounds, to catch up after missed days."""
    return next_snapshot(spark, tables_dir, lower, upper)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id", candidates: DataFrame | None = None) -> DataFrame:
    """Keys inserted, deleted or updated between two snapshots (NULL equals NULL).

    One full outer join on the key; the comparison covers the change time and
    every row-image column.  When only some keys can differ (after a merge,
    the keys of its change window), pass them as ``candidates`` (one column):
    both snapshots are first cut down to them, through a broadcast when their
    counted size allows, so unchanged rows are never shuffled.
    """
    if candidates is not None:
        keys = broadcast_if_small(candidates.select(F.col(candidates.columns[0]).alias("_cand")).distinct())
        old = old.join(keys, old[key].eqNullSafe(keys["_cand"]), "left_semi")
        new = new.join(keys, new[key].eqNullSafe(keys["_cand"]), "left_semi")
    cols = [c for c in old.columns if c not in (key, *cdc.PARTITIONS)]
    o = old.select(key, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_o_{c}") for c in cols])
    n = new.select(key, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    j = o.join(n, on=o[key].eqNullSafe(n[key]), how="full")
    same = None
    for c in cols:
        eq = F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_in_old").isNull(), F.lit("inserted"))
               .when(F.col("_in_new").isNull(), F.lit("deleted"))
               .when(~same, F.lit("updated")))
    return (j.select(F.coalesce(o[key], n[key]).alias(key), change.alias("change"))
             .where(F.col("change").isNotNull()))


def run_snapshot_diff(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT) -> DataFrame:
    """What the daily run changed in the loan snapshot (only keys of its window can differ)."""
    t = Tables(spark, tables_dir)
    lower, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    window_keys = cdc.change_window(t["t_loan_app_changes"], lower, upper).select("id")
    return snapshot_diff(t["t_loan_app"], run_apply_changes(spark, tables_dir, schedule), candidates=window_keys)


# A change window in SQL, kept as the literal bounds of the daily run at
# 2020-06-30 16:30 UTC.
_WINDOW_SQL = ("date_trunc('millisecond', etldate) > TIMESTAMPTZ '2020-06-29 15:00:00+00' "
               "AND date_trunc('millisecond', etldate) < TIMESTAMPTZ '2020-06-30 23:59:59.999+00'")

_LOAN_COLS_SQL = "id, customer_id, create_time, loan_type, status, amount, credential_no, update_time"

_PARTS_SQL = ("CAST(year(etldate AT TIME ZONE 'UTC') AS INTEGER) AS year, "
              "strftime(etldate AT TIME ZONE 'UTC', '%m') AS month, "
              "strftime(etldate AT TIME ZONE 'UTC', '%d') AS day")

_ORDER_SQL = ("etldate DESC NULLS LAST, coalesce(etlindex, 0) DESC, {origin}"
              "(kind IS NOT DISTINCT FROM 'delete') DESC, etldate ASC NULLS FIRST, etlindex ASC NULLS FIRST, "
              "kind ASC NULLS FIRST, id ASC NULLS FIRST, customer_id ASC NULLS FIRST, "
              "create_time ASC NULLS FIRST, loan_type ASC NULLS FIRST, status ASC NULLS FIRST, "
              "amount ASC NULLS FIRST, credential_no ASC NULLS FIRST, update_time ASC NULLS FIRST")

CHANGE_WINDOW_SQL = f"SELECT * FROM t_loan_app_changes WHERE {_WINDOW_SQL}"

LATEST_CHANGE_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL.format(origin='')},
    year ASC NULLS FIRST, month ASC NULLS FIRST, day ASC NULLS FIRST) AS rn
  FROM t_loan_app_changes) WHERE rn = 1
"""

DROP_TOMBSTONES_SQL = f"""
SELECT id, kind, status FROM ({LATEST_CHANGE_PER_KEY_SQL}) WHERE kind IS NOT NULL AND kind <> 'delete'
"""

UNION_CHANGES_SQL = f"""
SELECT etldate, CAST(0 AS BIGINT) AS etlindex, 'insert' AS kind, {_LOAN_COLS_SQL}, year, month, day
FROM t_loan_app
UNION ALL
SELECT * FROM t_loan_app_changes WHERE {_WINDOW_SQL}
"""

CHANGE_DATE_PARTITIONS_SQL = f"SELECT etldate, etlindex, kind, id, {_PARTS_SQL} FROM t_loan_app_changes"


def merge_sql(window: str) -> str:
    """The merge stated in SQL for a window condition on ``etldate``."""
    return f"""
WITH cand AS (
  SELECT etldate, CAST(0 AS BIGINT) AS etlindex, 'insert' AS kind, {_LOAN_COLS_SQL}, 0 AS origin FROM t_loan_app
  UNION ALL
  SELECT etldate, etlindex, kind, {_LOAN_COLS_SQL}, 1 AS origin FROM t_loan_app_changes WHERE {window}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ORDER_SQL.format(origin='origin DESC, ')}) AS rn
  FROM cand
)
SELECT etldate, {_LOAN_COLS_SQL}, {_PARTS_SQL}
FROM ranked WHERE rn = 1 AND kind IS NOT NULL AND kind <> 'delete'
"""


APPLY_CHANGES_SQL = merge_sql(_WINDOW_SQL)

APPLY_CHANGES_BACKFILL_SQL = merge_sql(
    "date_trunc('millisecond', etldate) > TIMESTAMPTZ '2020-06-25 00:00:00+00' "
    "AND date_trunc('millisecond', etldate) < TIMESTAMPTZ '2020-07-01 00:00:00.001+00'")

SNAPSHOT_DIFF_SQL = f"""
WITH new AS (SELECT *, true AS in_new FROM ({APPLY_CHANGES_SQL})),
     old AS (SELECT *, true AS in_old FROM t_loan_app)
SELECT coalesce(old.id, new.id) AS id,
  CASE WHEN in_old IS NULL THEN 'inserted' WHEN in_new IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM old FULL OUTER JOIN new ON old.id IS NOT DISTINCT FROM new.id
WHERE in_old IS NULL OR in_new IS NULL
   OR old.etldate IS DISTINCT FROM new.etldate OR old.customer_id IS DISTINCT FROM new.customer_id
   OR old.create_time IS DISTINCT FROM new.create_time OR old.loan_type IS DISTINCT FROM new.loan_type
   OR old.status IS DISTINCT FROM new.status OR old.amount IS DISTINCT FROM new.amount
   OR old.credential_no IS DISTINCT FROM new.credential_no OR old.update_time IS DISTINCT FROM new.update_time
"""
