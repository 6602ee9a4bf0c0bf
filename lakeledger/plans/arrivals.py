"""Merges by arrival: every change is applied once, on the run after it arrived, however old it is.

A merge by change time loses changes that arrive after their window has closed.  Here each run takes the changes of one
arrival day.  An old change must not undo a newer one, nor revive a deleted key, so the time, sequence and kind of each key's
winning change are kept between runs.  Every run appends only its own winners to this history, in a partition of its own.
Snapshot, history and the list of applied days are published as one release: a restarted run finds either all three or none.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import MICROS_PER_HOUR, utc_midnight_micros
from lakeledger.operators import cdc
from lakeledger.operators.joins import broadcast_if_small
from lakeledger.plans.publish import replace_rows
from lakeledger.sources import catalog, storage
from lakeledger.sources.releases import Releases, database_in
from lakeledger.sources.tables import Tables, run_folder

DAY = "arrival"
#: A change counts as late if it is no newer than this many hours into the day before its arrival: where the window of a
#: daily merge on the arrival day begins.
LATE_HOURS = 15
REPORT = "arrival_date date, inserted long, updated long, deleted long, from_late long, loans long"


def start(releases: Releases, name: str, snapshot: DataFrame, log: DataFrame, key: str = "id") -> None:
    """Publish the first version of a snapshot and an empty history; does nothing if that was done before."""
    if name in releases.latest()["datasets"]:
        return
    columns = ["etldate", "etlindex", "kind", *cdc.matched_payload(snapshot, log, key)]
    with releases.draft() as draft:
        draft.write(name, snapshot, cdc.PARTITIONS)
        draft.write(f"{name}_history", log.select(*columns).withColumn(DAY, F.lit("")).limit(0), (DAY,))
        draft.notes[name] = []


def apply_arrivals(releases: Releases, name: str, log: DataFrame, staging: str, key: str = "id") -> None:
    """Apply each arrival day of ``log`` that hasn't been applied yet, in order, and publish after each.

    The newest change of a key wins, then the highest sequence, then a change over the snapshot's row, then a removal.  A NULL
    kind removes the key as ``delete`` does.  Changes without a time are left out.  All NULL keys are one key.
    """
    arrived = sorted(tuple(row) for row in log.select(*cdc.PARTITIONS).distinct().collect())
    applied = {row[0] for row in releases.latest()["notes"][name]}
    for year, month, day in arrived:
        arrival = date(int(year), int(month), int(day))
        if arrival.isoformat() not in applied:
            today = log.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
            _apply_day(releases, name, today, arrival, f"{staging}/{arrival}", key)


def _apply_day(releases: Releases, name: str, changes: DataFrame, arrival: date, staging: str, key: str) -> None:
    spark, snapshot, history = releases.spark, releases.read(name), releases.read(f"{name}_history").drop(DAY)
    columns = history.columns
    known = changes.where(F.col("etldate").isNotNull()).withColumn("kind", F.coalesce("kind", F.lit(cdc.DELETE))).select(*columns)
    storage.overwrite(cdc.latest_per_key(known, key), f"{staging}/newest")
    newest = storage.read_folder(spark, f"{staging}/newest", known.schema)
    keys = broadcast_if_small(newest.select(F.col(key).alias("_k")))
    touched = lambda rows, how="left_semi": rows.join(keys, F.col(key).eqNullSafe(F.col("_k")), how)

    # The winner so far is in the history, or else it is the snapshot's own row.
    remembered = cdc.latest_per_key(touched(history), key)
    stored = touched(snapshot)
    unchanged = stored.join(remembered.select(F.col(key).alias("_r")), F.col(key).eqNullSafe(F.col("_r")), "left_anti")
    origin = lambda rows, value: rows.withColumn(cdc.ORIGIN, F.lit(value))
    before = origin(remembered, cdc.CHANGE_ORIGIN).unionByName(origin(cdc.snapshot_as_changes(unchanged, columns), cdc.SNAPSHOT_ORIGIN))
    both = before.withColumn("_new", F.lit(False)).unionByName(origin(newest, cdc.CHANGE_ORIGIN).withColumn("_new", F.lit(True)))
    after = cdc.latest_per_key(both, key, cdc.ORIGIN).where("_new").drop("_new", cdc.ORIGIN)
    storage.overwrite(after, f"{staging}/winners")
    after = storage.read_folder(spark, f"{staging}/winners", after.schema)

    was, now = before.select(F.col(key).alias("_b"), *(F.col(c).alias(f"_{c}") for c in cdc.ENVELOPE)), F.col("kind") != cdc.DELETE
    compared = after.join(was, F.col(key).eqNullSafe(F.col("_b")), "left")
    existed, index = F.coalesce(F.col("_kind") != cdc.DELETE, F.lit(False)), lambda c: F.coalesce(F.col(c), F.lit(0))
    newer = (F.col("etldate") > F.col("_etldate")) | ((F.col("etldate") == F.col("_etldate")) & (index("etlindex") > index("_etlindex")))
    what = F.when(now & ~existed, "inserted").when(~now & existed, "deleted").when(now & existed & newer, "updated")
    midnight = utc_midnight_micros(F.lit(arrival.year), F.lit(arrival.month), F.lit(arrival.day))
    late = F.unix_micros("etldate") <= midnight - (24 - LATE_HOURS) * MICROS_PER_HOUR
    counts = compared.select(what.alias("what"), late.alias("late")).agg(
        *(F.count_if(F.col("what") == kind) for kind in ("inserted", "updated", "deleted")), F.count_if(F.col("what").isNotNull() & F.col("late"))).first()

    alive = cdc.with_date_partitions(cdc.alive(after).select("etldate", *columns[3:], *[F.lit(None).alias(p) for p in cdc.PARTITIONS]))
    changed = after.select(key)
    old_dates = catalog.partition_values(stored.join(changed.toDF("_c"), F.col(key).eqNullSafe(F.col("_c")), "left_semi"), cdc.PARTITIONS)
    with releases.draft() as draft:
        replace_rows(releases, name, changed, alive.select(*snapshot.columns), old_dates, key, draft)
        draft.replace_partitions(f"{name}_history", after.select(*columns).withColumn(DAY, F.lit(arrival.isoformat())), {(arrival.isoformat(),)})
        draft.notes[name] = [*draft.notes[name], [arrival.isoformat(), *counts, draft.datasets[name]["rows"]]]
    storage.remove_own_folder(spark, staging)


def arrival_report(releases: Releases, name: str) -> DataFrame:
    """For each applied arrival day the keys it inserted, updated and deleted, how many by late changes, and the keys after it."""
    rows = [(date.fromisoformat(day), *counts) for day, *counts in releases.latest()["notes"][name]]
    return releases.spark.createDataFrame(rows, REPORT)


def run_apply_arrived_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the loan change log day by day as it arrived."""
    t, root = Tables(spark, tables_dir), run_folder(spark, "arrivals")
    releases = database_in(spark, root)
    start(releases, "t_loan_app", t["t_loan_app"], t["t_loan_app_changes"])
    apply_arrivals(releases, "t_loan_app", t["t_loan_app_changes"], f"{root}/staging")
    return arrival_report(releases, "t_loan_app")
