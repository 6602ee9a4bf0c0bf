"""Change-data-capture operators: window, rank, tombstones, merge into a snapshot.

A change log row is an envelope (``etldate`` change time, ``etlindex`` log
sequence, ``kind``), a full row image, and the date partition columns of its
arrival.  A snapshot row is ``etldate``, the row image and the date partition
columns of its last change.

The winner per key is picked with ``row_number() == 1`` over a window on the
key, over only the snapshot rows of keys the window changed when their
number is small enough to broadcast.  Catalyst plans this as a partial ``WindowGroupLimit`` before the shuffle
and a final one after it, so a key that holds a large share of all changes is
cut down to one row per input partition before it is shuffled.  The order is
total (a content hash breaks the last ties), so a retried task picks the same
winner.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from lakeledger.functions.timeparts import millis_window_predicate, text_to_instant, with_date_partitions

ENVELOPE = ("etldate", "etlindex", "kind")
PARTITIONS = ("year", "month", "day")
INSERT = "insert"
DELETE = "delete"
ORIGIN = "_origin"
SNAPSHOT_ORIGIN = 0
CHANGE_ORIGIN = 1


class SchemaMismatch(ValueError):
    """The change log and the snapshot disagree on the row image."""


def payload_columns(columns: list[str], envelope=ENVELOPE, partitions=PARTITIONS) -> list[str]:
    """Row-image columns of a log or snapshot, chosen by name, in stored order."""
    skip = set(envelope) | set(partitions)
    return [c for c in columns if c not in skip]


def require_envelope(log: DataFrame, key: str = "id", envelope=ENVELOPE) -> None:
    missing = [c for c in (*envelope, key) if c not in log.columns]
    if missing:
        raise SchemaMismatch(f"change log lacks envelope columns {missing}")


def matched_payload(snapshot: DataFrame, log: DataFrame, key: str = "id") -> list[str]:
    """Payload columns shared by log and snapshot, checked by name and type."""
    require_envelope(log, key)
    snap = {f.name: f.dataType for f in snapshot.schema.fields if f.name not in (*ENVELOPE, *PARTITIONS)}
    logp = {f.name: f.dataType for f in log.schema.fields if f.name not in (*ENVELOPE, *PARTITIONS)}
    only_log = sorted(set(logp) - set(snap))
    only_snap = sorted(set(snap) - set(logp))
    retyped = sorted(c for c in set(snap) & set(logp) if snap[c] != logp[c])
    if only_log or only_snap or retyped:
        raise SchemaMismatch(f"payload differs: only in log {only_log}, only in snapshot {only_snap}, "
                             f"different types {retyped}")
    return payload_columns(snapshot.columns)


def normalize_change_time(df: DataFrame, ts: str = "etldate") -> DataFrame:
    """Accept a change time stored as text by parsing it to an instant (no-op for timestamps)."""
    if isinstance(df.schema[ts].dataType, StringType):
        return df.withColumn(ts, text_to_instant(ts))
    return df


def change_window(log: DataFrame, lower: datetime | None, upper: datetime | None,
                  ts: str = "etldate") -> DataFrame:
    """Changes whose time, cut to whole milliseconds, lies strictly between the bounds.

    The test runs on the bare column so it is pushed into the scan (when the
    time is stored as a timestamp; text times are parsed first).
    """
    return normalize_change_time(log, ts).where(millis_window_predicate(ts, lower, upper))


def snapshot_as_changes(snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot rows presented as inserts with sequence 0, in the log's column order."""
    return (snapshot.withColumns({"etlindex": F.lit(0).cast("bigint"), "kind": F.lit(INSERT)})
            .select(*columns))


def union_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Candidates of a merge: snapshot rows as inserts, then the changes; repeats kept."""
    return snapshot_as_changes(snapshot, changes.columns).unionByName(changes)


def _orderable(dt: DataType) -> bool:
    return not isinstance(dt, (MapType, StructType, ArrayType, BinaryType))


def winner_order(df: DataFrame, origin: str | None = None) -> list[Column]:
    """Newest change time (NULL last), highest sequence (NULL as 0); then a
    change before a snapshot row, a delete before other kinds; remaining ties
    are broken by the row content itself (plain columns in order, then a hash
    of the whole row), so the choice is repeatable across task retries."""
    columns = df.columns
    orderable = {f.name for f in df.schema.fields if _orderable(f.dataType)}
    order = [F.col("etldate").desc_nulls_last(), F.coalesce(F.col("etlindex"), F.lit(0)).desc()]
    if origin is not None:
        order.append(F.col(origin).desc())
    order.append(F.col("kind").eqNullSafe(DELETE).desc())
    order.extend(F.col(c).asc_nulls_first() for c in columns if c != origin and c in orderable)
    order.append(F.xxhash64(*[F.col(c) for c in columns if c != origin]).desc())
    return order


def latest_per_key(df: DataFrame, key: str = "id", origin: str | None = None) -> DataFrame:
    """The newest row of each key (all NULL keys form one key)."""
    df = normalize_change_time(df)
    w = Window.partitionBy(key).orderBy(*winner_order(df, origin))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def alive(df: DataFrame) -> DataFrame:
    """Rows whose kind keeps the key: not NULL and not exactly 'delete' (case-sensitive)."""
    return df.where(F.col("kind").isNotNull() & (F.col("kind") != F.lit(DELETE)))


def merge_candidates(snapshot: DataFrame, changes: DataFrame, payload: list[str]) -> DataFrame:
    """Snapshot rows and changes tagged with their origin, in one frame."""
    cols = ["etldate", "etlindex", "kind", *payload]
    snap = (snapshot.select("etldate", *payload)
            .withColumns({"etlindex": F.lit(0).cast("bigint"), "kind": F.lit(INSERT)})
            .select(*cols).withColumn(ORIGIN, F.lit(SNAPSHOT_ORIGIN)))
    chg = changes.select(*cols).withColumn(ORIGIN, F.lit(CHANGE_ORIGIN))
    return snap.unionByName(chg)




def apply_changes(snapshot: DataFrame, log: DataFrame, lower: datetime | None, upper: datetime | None,
                  key: str = "id", unique_keys: bool = False) -> DataFrame:
    """The next snapshot: per key the winning candidate replaces the whole row.

    An update of an unknown key inserts it; a winning delete (or NULL kind)
    removes the key.  The date partition columns are derived from the winner's
    change time, so an updated row moves to the day of its change.  Column
    order follows the snapshot.

    The rule holds for every key, also for snapshot rows that repeat one.  A
    caller who knows that the snapshot's keys are unique can say so with
    ``unique_keys``: rows of keys without a change then skip the comparison.
    """
    payload = matched_payload(snapshot, log, key)
    snapshot = normalize_change_time(snapshot)
    changes = change_window(log, lower, upper)
    shape = lambda df: with_date_partitions(
        df.select("etldate", *payload, *[F.lit(None).alias(p) for p in PARTITIONS]))
    if unique_keys:
        keys = changes.select(F.col(key).alias("_changed")).distinct()
        same = snapshot[key].eqNullSafe(keys["_changed"])
        touched, untouched = snapshot.join(keys, same, "left_semi"), snapshot.join(keys, same, "left_anti")
        winners = alive(latest_per_key(merge_candidates(touched, changes, payload), key, ORIGIN))
        return shape(untouched).unionByName(shape(winners))
    winners = alive(latest_per_key(merge_candidates(snapshot, changes, payload), key, ORIGIN))
    return shape(winners)
