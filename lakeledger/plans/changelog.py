"""Change-log monitoring: defect counts with a quarantine table, late arrivals, hourly volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import MICROS_PER_HOUR, daily_run_window, floor_to_hour, utc_midnight_micros
from lakeledger.operators.cdc import DELETE, INSERT, require_envelope
from lakeledger.plans.settings import DEFAULT, Schedule
from lakeledger.sources import storage
from lakeledger.sources.tables import Tables, run_folder

KNOWN_KINDS = (INSERT, "update", DELETE)
DEFECTS = ("null_id", "null_etldate", "null_kind", "unknown_kind", "repeated_row", "after_window")


def classify_changes(log: DataFrame, upper: datetime, key: str = "id") -> DataFrame:
    """Distinct log rows with their number of copies and the defects they carry.

    Changes later than ``upper`` are 'after_window'.  Exact repeats are found by grouping on every column, which combines the
    copies map-side: a row repeated a very large number of times never lands
    in one task as individual rows.  A row whose copies exceed one carries
    'repeated_row'; every extra copy counts once.
    """
    require_envelope(log, key)
    cols = log.columns
    grouped = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    kind = F.col("kind")
    checks = [
        ("null_id", F.col(key).isNull()),
        ("null_etldate", F.col("etldate").isNull()),
        ("null_kind", kind.isNull()),
        ("unknown_kind", kind.isNotNull() & ~kind.isin(*KNOWN_KINDS)),
        ("repeated_row", F.col("copies") > 1),
        ("after_window", F.col("etldate") > F.lit(upper)),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return grouped.withColumn("defects", flags)


def change_log_quality(log: DataFrame, upper: datetime, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(defect counts, quarantine rows) for a change log.

    Counts are log rows per defect, present defects only.  The quarantine
    holds each distinct defective row once with its defect names and number
    of copies.
    """
    quarantine = classify_changes(log, upper, key).where(F.size("defects") > 0)
    return defect_counts(quarantine), quarantine


def defect_counts(quarantine: DataFrame) -> DataFrame:
    """Log rows per defect from quarantined rows (extra copies count for 'repeated_row')."""
    return (quarantine.select(F.explode("defects").alias("defect"), "copies").groupBy("defect")
            .agg(F.sum(F.when(F.col("defect") == "repeated_row", F.col("copies") - 1)
                       .otherwise(F.col("copies"))).cast("bigint").alias("rows")))


def run_change_log_quality(spark: SparkSession, tables_dir: str, schedule: Schedule = DEFAULT,
                           quarantine_path: str | None = None) -> DataFrame:
    """Defect counts of the loan change log; defective rows go to a quarantine table."""
    _, upper = daily_run_window(schedule.run_ts, schedule.lookback_hours)
    _, quarantine = change_log_quality(Tables(spark, tables_dir)["t_loan_app_changes"], upper)
    path = quarantine_path or run_folder(spark, "change_quarantine")
    storage.overwrite(quarantine, path)
    return defect_counts(storage.read_folder(spark, path, quarantine.schema))


def late_changes(log: DataFrame, run_hour_utc: int = 16, lookback_hours: int = 25) -> DataFrame:
    """Changes at or before the lower bound of the run on their arrival day.

    The run on arrival day D starts at ``run_hour_utc`` and looks back
    ``lookback_hours`` from the start of that hour; a row at or before that
    bound can never be applied by a daily run.
    """
    bound = utc_midnight_micros(F.col("year"), F.col("month"), F.col("day")) + F.lit(
        (run_hour_utc - lookback_hours) * MICROS_PER_HOUR)
    late = log.where(F.unix_micros("etldate") <= bound)
    return (late.groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.min("etldate").alias("earliest_etldate")))


def change_volume_by_hour(log: DataFrame) -> DataFrame:
    return (log.groupBy(floor_to_hour("etldate").alias("hour"), "kind")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("distinct_ids")))


def run_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_changes(Tables(spark, tables_dir)["t_loan_app_changes"])


def run_change_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_volume_by_hour(Tables(spark, tables_dir)["t_loan_app_changes"])


# --- The same results in plain SQL ---

CHANGE_LOG_QUALITY_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM t_loan_app_changes GROUP BY ALL),
d AS (
  SELECT 'null_id' AS defect, copies FROM g WHERE id IS NULL
  UNION ALL SELECT 'null_etldate', copies FROM g WHERE etldate IS NULL
  UNION ALL SELECT 'null_kind', copies FROM g WHERE kind IS NULL
  UNION ALL SELECT 'unknown_kind', copies FROM g WHERE kind IS NOT NULL AND kind NOT IN ('insert', 'update', 'delete')
  UNION ALL SELECT 'repeated_row', copies - 1 FROM g WHERE copies > 1
  UNION ALL SELECT 'after_window', copies FROM g
    WHERE etldate > TIMESTAMPTZ '2020-06-30 23:59:59.999+00')
SELECT defect, CAST(sum(copies) AS BIGINT) AS rows FROM d GROUP BY defect
"""

LATE_CHANGES_SQL = """
SELECT year, month, day, count(*) AS late_rows, min(etldate) AS earliest_etldate
FROM t_loan_app_changes
WHERE etldate <= timezone('UTC', make_timestamp(year, CAST(month AS INTEGER), CAST(day AS INTEGER), 0, 0, 0))
  - INTERVAL 9 HOUR
GROUP BY year, month, day
"""

CHANGE_VOLUME_BY_HOUR_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', etldate))) AS hour, kind, count(*) AS changes,
  count(DISTINCT id) AS distinct_ids
FROM t_loan_app_changes GROUP BY 1, 2
"""
