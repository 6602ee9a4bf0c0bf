"""Hand-worked merge cases: window bounds, ties, deletes, kinds and emptied partitions.

Run at 2024-01-20 16:30 UTC the window is (01-19 15:00:00, 01-20 23:59:59.999), both ends excluded.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import daily_run_window, utc
from lakeledger.operators import cdc

RUN = utc(2024, 1, 20, 16, 30)
SNAP_SCHEMA = "etldate timestamp, id bigint, v string, year int, month string, day string"
LOG_SCHEMA = ("etldate timestamp, etlindex bigint, kind string, id bigint, v string, year int, month string, "
              "day string")


def at(day, hour=9, minute=0, second=0, micro=0):
    return utc(2024, 1, day, hour, minute, second, micro)


def snap_row(i, v="a", ts=None):
    ts = ts or at(10)
    return (ts, i, v, ts.year, f"{ts.month:02d}", f"{ts.day:02d}")


def change(i, kind, v, ts=None, seq=1):
    ts = ts or at(20)
    return (ts, seq, kind, i, v, 2024, "01", "20")


SNAPSHOT = [snap_row(i) for i in range(1, 14)] + [snap_row(14, ts=at(5)), snap_row(15, ts=at(19, 16))]
CHANGES = [
    change(2, "update", "b"),
    change(3, "delete", None),
    change(4, "update", "b"),
    change(5, "delete", None, at(20, 9)), change(5, "insert", "c", at(20, 10)),
    change(6, "update", "c", seq=2), change(6, "update", "b", seq=1),
    change(7, "delete", None, seq=None), change(7, "update", "b", seq=1),
    change(8, None, "b"),
    change(9, "DELETE", "b"),
    change(10, "update", None),
    change(11, "update", "b", utc(2024, 1, 19, 15, 0, 0, 500)),
    change(12, "update", "b", utc(2024, 1, 19, 15, 0, 0, 1000)),
    change(13, "update", "b", utc(2024, 1, 20, 23, 59, 59, 999000)),
    change(14, "delete", None),
    change(15, "update", "b", at(19, 16), seq=0),
]
EXPECTED = {1: "a", 2: "b", 4: "b", 5: "c", 6: "c", 7: "b", 9: "b", 10: None, 11: "a", 12: "b", 13: "a",
            15: "b"}


@pytest.fixture(scope="module")
def merged(spark):
    snap = spark.createDataFrame(SNAPSHOT, SNAP_SCHEMA)
    log = spark.createDataFrame(CHANGES, LOG_SCHEMA)
    lower, upper = daily_run_window(RUN)
    return {r.id: r for r in cdc.apply_changes(snap, log, lower, upper).collect()}


def test_window_bounds():
    lower, upper = daily_run_window(RUN)
    assert lower == utc(2024, 1, 19, 15) and upper == utc(2024, 1, 20, 23, 59, 59, 999000)
    lower, _ = daily_run_window(utc(2024, 1, 20, 0, 30))
    assert lower == utc(2024, 1, 18, 23)


def test_values(merged):
    assert {k: r.v for k, r in merged.items()} == EXPECTED


def test_partitions_follow_last_change(merged):
    assert (merged[1].year, merged[1].month, merged[1].day) == (2024, "01", "10")
    assert (merged[2].year, merged[2].month, merged[2].day) == (2024, "01", "20")
    assert not any((r.month, r.day) == ("01", "05") for r in merged.values())


def test_null_keys_form_one_key(spark):
    snap = spark.createDataFrame([], SNAP_SCHEMA)
    log = spark.createDataFrame([change(None, "update", "x", at(20, 9)), change(None, "update", "y", at(20, 10))],
                                LOG_SCHEMA)
    out = cdc.apply_changes(snap, log, None, None).collect()
    assert [(r.id, r.v) for r in out] == [(None, "y")]


def test_order_and_batching_do_not_matter(spark):
    snap = spark.createDataFrame(SNAPSHOT, SNAP_SCHEMA)
    log = spark.createDataFrame(CHANGES, LOG_SCHEMA)
    once = sorted(cdc.apply_changes(snap, log, None, None).collect())
    shuffled = sorted(cdc.apply_changes(snap, log.orderBy(F.rand(7)).repartition(5), None, None).collect())
    assert once == shuffled
    first = cdc.apply_changes(snap, log.where(F.col("etldate") < at(20, 9, 30)), None, None)
    second = cdc.apply_changes(first, log.where(F.col("etldate") >= at(20, 9, 30)), None, None)
    assert sorted(second.collect()) == once
    again = cdc.apply_changes(cdc.apply_changes(snap, log, None, None), log, None, None)
    assert sorted(again.collect()) == once


def test_schema_mismatch_is_rejected(spark):
    snap = spark.createDataFrame(SNAPSHOT, SNAP_SCHEMA).withColumn("extra", F.lit(1))
    log = spark.createDataFrame(CHANGES, LOG_SCHEMA)
    with pytest.raises(cdc.SchemaMismatch):
        cdc.apply_changes(snap, log, None, None)


def test_change_time_stored_as_text(spark):
    snap = spark.createDataFrame(SNAPSHOT, SNAP_SCHEMA)
    log = spark.createDataFrame(CHANGES, LOG_SCHEMA)
    text_log = log.withColumn("etldate", F.date_format(F.col("etldate"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    lower, upper = daily_run_window(RUN)
    expected = sorted(cdc.apply_changes(snap, log, lower, upper).collect(), key=repr)
    assert sorted(cdc.apply_changes(snap, text_log, lower, upper).collect(), key=repr) == expected
    junk = log.withColumn("etldate", F.lit("not a time"))
    assert cdc.change_window(junk, lower, upper).count() == 0


def test_text_times_in_many_shapes(spark):
    from lakeledger.functions.timeparts import text_to_instant

    texts = ["2024-01-01", "2024-01-01 10:00:00", "2024-01-01T10:00:00Z", "2024-01-01 10:00:00+07",
             "2024-01-01 10:00:00+07:00", "2024-01-01 10:00:00.5", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(text_to_instant("t"))).collect()]
    base = 1704067200 * 10 ** 6
    hour = 3600 * 10 ** 6
    assert got == [base, base + 10 * hour, base + 10 * hour, base + 3 * hour, base + 3 * hour,
                   base + 10 * hour + 500000, None, None]


def test_impossible_arrival_days_do_not_fail(spark):
    from lakeledger.plans.changelog import late_changes
    from lakeledger.streaming.monitors import change_monitor

    rows = [(at(1), 1, "update", 1, "x", 2024, "02", "30"), (at(1), 1, "update", 1, "x", 2024, "xx", "01"),
            (at(1), 1, "update", 1, "x", 2024, "01", "20")]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    assert late_changes(log).collect()[0].late_rows == 1
    got = {(r.month, r.day): r.late_rows for r in change_monitor(log).collect()}
    assert got == {("02", "30"): 0, ("xx", "01"): 0, ("01", "20"): 1}


def test_repeated_snapshot_keys_are_merged_without_a_change(spark):
    """A bootstrapped snapshot may repeat an id; a merge leaves one row for it whatever the window holds."""
    from datetime import datetime

    from lakeledger.operators import cdc

    shape = "id long, amount int, etldate timestamp, year int, month string, day string"
    old = [(1, amount, datetime(2020, 1, amount), 2020, "01", f"0{amount}") for amount in (1, 2)]
    log = spark.createDataFrame([], "etldate timestamp, etlindex long, kind string, id long, amount int, year int, month string, day string")
    merged = cdc.apply_changes(spark.createDataFrame(old, shape), log, None, None).collect()
    assert [(r.id, r.amount) for r in merged] == [(1, 2)]
