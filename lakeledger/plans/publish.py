"""Publishing snapshots: the daily database merge, resumable series of merges, and the way back.

A merge reads the snapshot it replaces.  The database merge therefore writes
the dates it changes as a new version and switches the catalog to it
(``sources/releases``); no file in use is overwritten, and an earlier version
can be made current again.  A plain folder is replaced through a staging
folder unique to the run and table (:func:`publish_snapshot`).
"""

from __future__ import annotations

import json
import uuid
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lakeledger.functions.timeparts import as_utc, daily_run_window, with_date_partitions
from lakeledger.operators import cdc
from lakeledger.operators.joins import broadcast_if_small
from lakeledger.plans.merge import merge_sql
from lakeledger.sources import catalog, storage
from lakeledger.sources.releases import Draft, Releases, database_in
from lakeledger.sources.tables import Tables, run_folder

PARTITIONS = cdc.PARTITIONS


@dataclass(frozen=True)
class Published:
    rows: int
    partitions: int


def publish_snapshot(spark: SparkSession, df: DataFrame, target: str, staging: str, table: str | None = None,
                     fmt: str = storage.DEFAULT_FORMAT) -> Published:
    """Replace the partitioned snapshot at ``target`` with ``df`` through ``staging``.

    With ``table``, the catalog lists exactly the partitions that hold rows
    afterwards.  Only per-partition row counts reach the driver.
    """
    storage.overwrite(df, staging, fmt)
    staged = storage.read_folder(spark, staging, df.schema, fmt)
    per_partition = staged.groupBy(*PARTITIONS).count().collect()
    storage.overwrite_partitioned(staged, target, PARTITIONS, fmt)
    if table is not None:
        present = {tuple(r[c] for c in PARTITIONS) for r in per_partition}
        catalog.register_partitions(spark, table, present, PARTITIONS)
        spark.catalog.refreshTable(table)
    storage.remove_own_folder(spark, staging)
    return Published(sum(r["count"] for r in per_partition), len(per_partition))


def bootstrap_snapshot(raw: DataFrame, copy_started: datetime) -> DataFrame:
    """A first snapshot from a raw table copy: every row stamped with the time the copy started.

    Using the start (not the end) of the copy means a change made while the
    copy ran is newer than the copied row, so the next merge applies it.
    """
    stamped = raw.select(F.lit(as_utc(copy_started)).alias("etldate"), *raw.columns,
                         *[F.lit(None).alias(p) for p in PARTITIONS])
    return with_date_partitions(stamped)


def create_snapshot_table(spark: SparkSession, name: str, path: str, schema: StructType,
                          fmt: str = storage.DEFAULT_FORMAT) -> None:
    catalog.create_external_table(spark, name, path, schema, PARTITIONS, fmt)


REPORT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_written", LongType()),
                            StructField("partitions", LongType())])


def merge_database(spark: SparkSession, databases: dict[str, str], run_ts: datetime, staging_root: str,
                   lookback_hours: int = 25, snapshot_name: Callable[[str], str] = lambda t: t) -> DataFrame:
    """Daily job: merge every change-log table of each log database into its snapshot and publish it.

    ``databases`` maps a log database to its snapshot database; the snapshot
    of log table ``x`` is ``snapshot_name(x)``.  Payload columns are matched
    by name and a schema mismatch fails that table.  Only the dates a window
    affects are rewritten (:func:`merge_changed_partitions`).  A snapshot that
    is still a plain catalog table comes under releases first, without being
    copied.  Tables are processed one after another; the first failure stops
    the run, is raised, and leaves that table's snapshot as it was.
    """
    lower, upper = daily_run_window(run_ts, lookback_hours)
    report = []
    for log_db, snap_db in databases.items():
        for entry in sorted(spark.catalog.listTables(log_db), key=lambda t: t.name):
            if entry.tableType == "VIEW" or entry.isTemporary:
                continue
            name = snapshot_name(entry.name)
            releases = Releases(spark, snap_db)
            releases.adopt(name, PARTITIONS)
            log = spark.table(catalog.qualified(log_db, entry.name))
            staging = f"{staging_root.rstrip('/')}/{snap_db}.{name}-{uuid.uuid4().hex[:12]}"
            published = merge_changed_partitions(releases, name, log, lower, upper, staging)
            report.append((name, published.rows, published.partitions))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _in_partitions(values: set[tuple]) -> Column:
    """A predicate on the partition columns only, so the catalog prunes the listing."""
    folders = ["/".join("" if v is None else str(v) for v in date) for date in values]
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PARTITIONS]).isin(folders)


def merge_changed_partitions(releases: Releases, name: str, log: DataFrame, lower: datetime | None, upper: datetime | None,
                             staging: str, key: str = "id") -> Published:
    """Apply a change window to a released snapshot, writing only the dates it affects.

    Affected dates are the old dates of every changed key, the NULL date
    included, plus the dates of the new winners.  Their new content (untouched
    rows plus winners) is written once, as part of the next version; every
    other date is shared with the version before.  A date left without rows
    isn't in the new version.  The rest of the snapshot is neither read in full
    nor rewritten: finding the old dates scans only the key and partition
    columns.

    The keys of the snapshot must be unique; a snapshot that repeats keys
    needs one full merge (``apply_changes``) first.
    """
    spark, snapshot = releases.spark, releases.read(name)
    payload = cdc.matched_payload(snapshot, log, key)
    storage.overwrite(cdc.change_window(log, lower, upper).select("etldate", "etlindex", "kind", *payload), f"{staging}/changes")
    changes = storage.read_folder(spark, f"{staging}/changes")
    keys = broadcast_if_small(changes.select(F.col(key).alias("_k")).distinct())
    changed_old = snapshot.join(keys, snapshot[key].eqNullSafe(keys["_k"]), "left_semi")
    merged = cdc.apply_changes(changed_old, changes, None, None, key).select(*snapshot.columns)
    storage.overwrite(merged, f"{staging}/winners")
    winners = storage.read_folder(spark, f"{staging}/winners", merged.schema)
    replace_rows(releases, name, keys, winners, catalog.partition_values(changed_old, PARTITIONS), key)
    storage.remove_own_folder(spark, staging)
    published = releases.latest()["datasets"][name]
    return Published(published["rows"], len(published["partitions"]))


def replace_rows(releases: Releases, name: str, keys: DataFrame, winners: DataFrame, old_dates: set[tuple], key: str = "id",
                 draft: Draft | None = None) -> None:
    """The next version of a snapshot: ``winners`` instead of all rows whose key is in ``keys``, which lie in ``old_dates``.

    With ``draft`` it becomes part of that release, otherwise of one of its own.
    """
    snapshot = releases.read(name)
    affected = old_dates | catalog.partition_values(winners, PARTITIONS)
    kept = (snapshot.where(_in_partitions(affected))
            .join(keys.toDF("_k"), F.col(key).eqNullSafe(F.col("_k")), "left_anti").select(*snapshot.columns))
    with nullcontext(draft) if draft else releases.draft() as target:
        target.replace_partitions(name, kept.unionByName(winners), affected)


def partition_row_counts(releases: Releases, name: str) -> DataFrame:
    """Partitions that catalog readers of a released snapshot see, with the number of rows in each."""
    schema = StructType([StructField("year", IntegerType()), StructField("month", StringType()),
                         StructField("day", StringType())])
    parts = releases.spark.createDataFrame(list(releases.partitions(name)), schema)
    counts = releases.spark.table(catalog.qualified(releases.database, name)).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    same = reduce(and_, [parts[c].eqNullSafe(counts[c]) for c in PARTITIONS])
    return parts.join(counts, same, "left").select(
        *[parts[c] for c in PARTITIONS], F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))


def run_daily_merges(spark: SparkSession, initial: DataFrame, log: DataFrame, run_times: list[datetime],
                     target: str, state: str, lookback_hours: int = 25,
                     fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
    """Apply daily merges in order, publishing after each and recording progress.

    Each run writes its snapshot as a new version folder under ``target``
    (partitioned by date), then publishes it with a new progress record in
    ``state`` naming the run and its version.  Records are written whole
    under a temporary name and renamed into place, so a reader or a restart
    sees the previous record or the new one, never a partial one.  A run
    never overwrites what it reads, so no staging copy is needed.  A restart
    skips every run up to the newest record and continues from its version;
    rerunning a completed day changes nothing.

    The version a reader may still be scanning (the previous one) is kept;
    versions two or more behind that this call made are removed.  Versions
    left by earlier calls are retained for readers and rollback.
    """
    saved = storage.latest_record(spark, state, RUN_RECORD_PREFIX)
    record = json.loads(saved) if saved else None
    done = datetime.fromisoformat(record["run_ts"]) if record else None
    current_path = record.get("snapshot", target) if record else None
    schema = cdc.apply_changes(initial, log, None, None).schema
    made_here: list[str] = []
    for run_ts in sorted(as_utc(r) for r in run_times):
        if done is not None and run_ts <= done:
            continue
        current = initial if current_path is None else storage.read_folder(spark, current_path, schema, fmt)
        lower, upper = daily_run_window(run_ts, lookback_hours)
        merged = cdc.apply_changes(current, log, lower, upper).select(*schema.names)
        stamp = run_ts.strftime("%Y%m%dT%H%M%S")
        version = f"{target.rstrip('/')}/v-{stamp}"
        storage.overwrite_partitioned(merged, version, PARTITIONS, fmt)
        storage.write_text_file(spark, f"{state.rstrip('/')}/{RUN_RECORD_PREFIX}{stamp}.json",
                                json.dumps({"run_ts": run_ts.isoformat(), "snapshot": version}))
        made_here.append(version)
        while len(made_here) > 2:
            storage.remove_own_folder(spark, made_here.pop(0))
        done, current_path = run_ts, version
    if current_path is None:
        return initial.select(*schema.names)
    return storage.read_folder(spark, current_path, schema, fmt)


RUN_RECORD_PREFIX = "run-"


# Daily runs at 16:30 UTC from 2020-06-26 to 2020-06-30.
SERIES_FIRST_RUN = datetime.fromisoformat("2020-06-26T16:30:00+00:00")
SERIES_RUNS = 5


def run_apply_changes_daily_series(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Five consecutive daily merges of the loan log, resumable, returning the final snapshot."""
    t = Tables(spark, tables_dir)
    root = folder or run_folder(spark, "daily_series")
    runs = [SERIES_FIRST_RUN + timedelta(days=i) for i in range(SERIES_RUNS)]
    return run_daily_merges(spark, t["t_loan_app"], t["t_loan_app_changes"], runs, f"{root}/snapshot",
                            f"{root}/state")


# Runs after this one turned out faulty.
LAST_GOOD_RUN = datetime.fromisoformat("2020-06-28T16:30:00+00:00")


def run_rollback_snapshot(spark: SparkSession, tables_dir: str, last_good: datetime = LAST_GOOD_RUN) -> DataFrame:
    """Publish five daily merges of the loans, return to the version of ``last_good`` and list what readers then see."""
    t, root = Tables(spark, tables_dir), run_folder(spark, "rollback")
    releases = database_in(spark, root)
    with releases.draft() as draft:
        draft.write("t_loan_app", t["t_loan_app"], PARTITIONS)
    versions = {}
    for run_ts in [SERIES_FIRST_RUN + timedelta(days=i) for i in range(SERIES_RUNS)]:
        lower, upper = daily_run_window(run_ts)
        merge_changed_partitions(releases, "t_loan_app", t["t_loan_app_changes"], lower, upper, f"{root}/staging-{run_ts:%Y%m%d}")
        versions[run_ts] = releases.latest()["number"]
    releases.return_to(versions[last_good])
    return partition_row_counts(releases, "t_loan_app")


# The raw copy of the loans started at this instant.
BOOTSTRAP_COPY_STARTED = datetime.fromisoformat("2020-06-26T00:00:00+00:00")
LOAN_COLUMNS = ("id", "customer_id", "create_time", "loan_type", "status", "amount", "credential_no", "update_time")


def run_snapshot_bootstrap(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Turn a raw copy of the loans into the first snapshot and register it in the catalog."""
    raw = Tables(spark, tables_dir)["t_loan_app"].select(*LOAN_COLUMNS)
    snapshot = bootstrap_snapshot(raw, BOOTSTRAP_COPY_STARTED)
    root = folder or run_folder(spark, "bootstrap")
    database = "lakeledger_" + root.rstrip("/").rsplit("-", 1)[-1]
    catalog.ensure_database(spark, database, f"{root}/catalog")
    table = catalog.qualified(database, "t_loan_app")
    create_snapshot_table(spark, table, f"{root}/t_loan_app", snapshot.schema)
    publish_snapshot(spark, snapshot, f"{root}/t_loan_app", f"{root}/staging", table)
    return spark.table(table)


def partition_sizes(spark: SparkSession, path: str, schema: StructType, fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
    """Rows and stored bytes of every date partition of a published snapshot.  Each scan task counts its own files' rows."""
    stored = storage.read_folder(spark, path, schema, fmt)
    files = stored.groupBy(*PARTITIONS, "_metadata.file_path").agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy(*PARTITIONS).agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))


def run_snapshot_partition_sizes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the loans by date and size up the partitions."""
    loans = Tables(spark, tables_dir)["t_loan_app"]
    path = folder or run_folder(spark, "partition-sizes")
    storage.overwrite_partitioned(loans, path, PARTITIONS)
    return partition_sizes(spark, path, loans.schema)


# --- The same results in plain SQL ---

# Consecutive daily windows overlap, so running them in order equals one merge
# over their union: from 2020-06-25 15:00 to 2020-06-30 23:59:59.999.
APPLY_CHANGES_DAILY_SERIES_SQL = merge_sql(
    "date_trunc('millisecond', etldate) > TIMESTAMPTZ '2020-06-25 15:00:00+00' "
    "AND date_trunc('millisecond', etldate) < TIMESTAMPTZ '2020-06-30 23:59:59.999+00'")

ROLLBACK_SNAPSHOT_SQL = "SELECT year, month, day, count(*) AS rows FROM (" + merge_sql(
    "date_trunc('millisecond', etldate) > TIMESTAMPTZ '2020-06-25 15:00:00+00' "
    "AND date_trunc('millisecond', etldate) < TIMESTAMPTZ '2020-06-28 23:59:59.999+00'") + ") GROUP BY year, month, day"

SNAPSHOT_BOOTSTRAP_SQL = """
SELECT TIMESTAMPTZ '2020-06-26 00:00:00+00' AS etldate, id, customer_id, create_time, loan_type, status, amount,
  credential_no, update_time, 2020 AS year, '06' AS month, '26' AS day
FROM t_loan_app
"""
