"""Stream jobs over the warehouse tables: snapshot upkeep and monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.plans.merge import merge_sql
from lakeledger.sources.tables import Tables, run_folder, stream_location
from lakeledger.streaming.changes import apply_changes_stream
from lakeledger.streaming.monitors import change_monitor, disbursements_per_day, run_streaming_aggregate


def run_apply_changes_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the loan snapshot current from the change log read as a stream."""
    t = Tables(spark, tables_dir)
    folder, names = stream_location(spark, tables_dir, "t_loan_app_changes")
    return apply_changes_stream(spark, t["t_loan_app"], folder, t["t_loan_app_changes"].schema,
                                root or run_folder(spark, "changes_stream"),
                                file_filter=names)


def run_change_monitor_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder, names = stream_location(spark, tables_dir, "t_loan_app_changes")
    out = run_streaming_aggregate(spark, folder, t["t_loan_app_changes"].schema, change_monitor,
                                  root or run_folder(spark, "change_monitor"),
                                  file_filter=names)
    return out.select("year", "month", "day", "kind", "rows", "late_rows", "max_etldate")


def run_current_transitions_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    folder, names = stream_location(spark, tables_dir, "t_loan_app_status_log")
    out = run_streaming_aggregate(spark, folder, t["t_loan_app_status_log"].schema, disbursements_per_day,
                                  root or run_folder(spark, "disbursements"),
                                  file_filter=names)
    return out.select("local_date", "current_rows")


# --- The same results in plain SQL ---

APPLY_CHANGES_STREAM_SQL = merge_sql("etldate IS NOT NULL")

CHANGE_MONITOR_STREAM_SQL = """
SELECT year, month, day, kind, count(*) AS rows,
  count(CASE WHEN etldate < timezone('UTC', make_timestamp(year, CAST(month AS INTEGER), CAST(day AS INTEGER),
    0, 0, 0)) THEN 1 END) AS late_rows,
  max(etldate) AS max_etldate
FROM t_loan_app_changes GROUP BY year, month, day, kind
"""

CURRENT_TRANSITIONS_STREAM_SQL = """
SELECT CAST(timezone('UTC', create_time) + INTERVAL 7 HOUR AS DATE) AS local_date, count(*) AS current_rows
FROM t_loan_app_status_log WHERE new_status = 'CURRENT' AND create_time IS NOT NULL GROUP BY 1
"""
