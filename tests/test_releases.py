"""Releases and the jobs that publish through them: all datasets change together or not at all.  Rows are made up for the tests."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import utc
from lakeledger.plans import arrivals, retention
from lakeledger.plans.merge import APPLY_CHANGES_SQL
from lakeledger.sources import catalog, storage
from lakeledger.sources.releases import Releases, database_in
from lakeledger.sources.tables import run_folder
from tests.oracle import assert_same, connect, data_dir


@pytest.fixture()
def releases(spark):
    return database_in(spark, run_folder(spark, "releases-test"))


def shown(releases, name):
    return sorted(tuple(row) for row in releases.spark.table(f"{releases.database}.{name}").collect())


def numbers(spark, *values):
    return spark.createDataFrame([(v, v % 2) for v in values], "id long, part long")


def test_partitions_are_shared_and_versions_return(spark, releases):
    with releases.draft() as draft:
        draft.write("a", numbers(spark, 1, 2), ("part",))
        draft.write("b", numbers(spark, 5))
    with releases.draft() as draft:
        draft.replace_partitions("a", numbers(spark, 4), {(0,)})
    assert shown(releases, "a") == [(1, 1), (4, 0)] and shown(releases, "b") == [(5, 1)]
    assert sorted(row.id for row in releases.read("a", 1).collect()) == [1, 2]
    assert releases.return_to(1) == 3
    assert shown(releases, "a") == [(1, 1), (2, 0)] and releases.partitions("a") == {(0,), (1,)}


@pytest.mark.parametrize("step", ["write", "record", "view"])
def test_failure_leaves_the_release_before(spark, releases, step, monkeypatch):
    with releases.draft() as draft:
        draft.write("a", numbers(spark, 1))
        draft.write("b", numbers(spark, 1))
    show = Releases._show

    def fails_at_b(self, name, dataset):
        if name == "b" and dataset["rows"] == 2:
            raise OSError("no catalog")
        show(self, name, dataset)

    if step == "view":
        monkeypatch.setattr(Releases, "_show", fails_at_b)
    if step == "record":
        monkeypatch.setattr(storage, "write_text_file", lambda *args: (_ for _ in ()).throw(OSError("no space")))
    with pytest.raises(Exception):
        with releases.draft() as draft:
            draft.write("a", numbers(spark, 2, 3))
            draft.write("b", numbers(spark, 2, 3).withColumn("id", F.raise_error("broken").cast("long")) if step == "write" else numbers(spark, 2, 3))
    monkeypatch.undo()
    assert shown(releases, "a") == shown(releases, "b") == [(1, 1)] and releases.latest()["number"] == 1


def test_next_job_finishes_a_switch(spark, releases):
    with releases.draft() as draft:
        draft.write("a", numbers(spark, 1))
    with releases.draft() as draft:
        draft.write("a", numbers(spark, 2))
    releases._show("a", releases.release(1)["datasets"]["a"])  # as if the job had died after its record
    releases.settle()
    assert shown(releases, "a") == [(2, 0)]


def test_lost_catalog_is_rebuilt_from_the_record(spark, releases):
    with releases.draft() as draft:
        draft.write("a", numbers(spark, 1, 2), ("part",))
    again = f"{releases.database}_again"
    catalog.ensure_database(spark, again)
    assert sorted(row.id for row in Releases(spark, again, releases.folder).read("a").collect()) == [1, 2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purge_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(retention.run_purge_dormant_customers(spark, folder), connect(folder), retention.PURGE_DORMANT_CUSTOMERS_SQL)


def test_purge_twice_and_after_a_failure(spark, releases):
    old, new = utc(2019, 1, 1), utc(2020, 3, 1)
    people = spark.createDataFrame([(1, old, old), (2, old, None), (3, None, new), (4, None, None), (5, old, old), (6, old, old)],
                                   "id long, create_time timestamp, last_login_time timestamp")
    of = lambda *ids: spark.createDataFrame([(i,) for i in ids], "customer_id long")
    tables = {name: of(1, 1, 2, 3, None, 99) for name in retention.PERSONAL_TABLES} | {
        "t_customer": people, "t_loan_app": of(5, None), "t_loan_app_changes": of(6, None)}
    dormant = retention.dormant_customers(tables, retention.INACTIVE_BEFORE)
    assert sorted(row.id for row in dormant.collect()) == [1, 2]
    report = {row.table_name: tuple(row)[1:] for row in retention.purge_customers(releases, tables, dormant).collect()}
    assert report == {name: (3, 3) for name in retention.PERSONAL_TABLES} | {"t_customer": (2, 4)}
    published = {name: releases.read(name) for name in retention.PERSONAL_TABLES} | {name: tables[name] for name in ("t_loan_app", "t_loan_app_changes")}
    again = retention.purge_customers(releases, published, retention.dormant_customers(published, retention.INACTIVE_BEFORE))
    assert {row.rows_deleted for row in again.collect()} == {0}
    broken = published | {"t_contact": of(1).withColumn("customer_id", F.raise_error("broken").cast("long"))}
    with pytest.raises(Exception):
        retention.purge_customers(releases, broken, of(3))
    left = releases.spark.table(f"{releases.database}.t_record_file").collect()
    assert releases.latest()["number"] == 2 and {row.customer_id for row in left} == {3, 99, None}


def report_by_dictionary(snapshot, changes):
    """The same merges, change by change.  Rows are (id, time) and (id, time, sequence, kind, arrival day)."""
    best = {key: (time, 0, 0, False) for key, time in snapshot}
    by_day, rows = defaultdict(list), []
    for key, time, sequence, kind, day in changes:
        if time is not None:
            by_day[day].append((key, (time, sequence or 0, 1, kind in (None, "delete"))))
    for day in sorted({change[4] for change in changes}):
        before = dict(best)
        for key, change in by_day[day]:
            best[key] = max(best.get(key, change), change)
        alive = lambda of, key: key in of and not of[key][3]
        late_from = datetime(day.year, day.month, day.day) - timedelta(hours=9)
        counts = {"inserted": 0, "updated": 0, "deleted": 0, "late": 0}
        for key in {key for key, _ in by_day[day]}:
            was, now = alive(before, key), alive(best, key)
            what = {(False, True): "inserted", (True, False): "deleted"}.get((was, now)) or (
                "updated" if was and now and best[key][:2] > before[key][:2] else None)
            if what:
                counts[what] += 1
                counts["late"] += best[key][0] <= late_from
        rows.append((day, *counts.values(), sum(alive(best, key) for key in best)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_arrived_changes_match_a_dictionary(spark, scale):
    folder = data_dir(scale)
    con = connect(folder)
    snapshot = con.execute("SELECT id, etldate AT TIME ZONE 'UTC' FROM t_loan_app").fetchall()
    changes = con.execute("SELECT id, etldate AT TIME ZONE 'UTC', etlindex, kind, make_date(year, month::int, day::int) FROM t_loan_app_changes").fetchall()
    assert [tuple(row) for row in arrivals.run_apply_arrived_changes(spark, folder).collect()] == report_by_dictionary(snapshot, changes)


def test_old_change_revives_nothing_and_days_apply_once(spark, releases):
    day = lambda d, h=0: utc(2024, 1, d, h)
    shape = "etldate timestamp, id long, v string, year int, month string, day string"
    snapshot = spark.createDataFrame([(day(1), 1, "a", 2024, "01", "01"), (day(1), 2, "a", 2024, "01", "01")], shape)
    log = spark.createDataFrame(
        [(day(10), 5, "delete", 1, None, 2024, "01", "10"), (day(9), 4, "update", 1, "old", 2024, "01", "11"),
         (day(9), 4, "update", 2, "late", 2024, "01", "11"), (day(8), 3, "update", 2, "older", 2024, "01", "12")],
        "etldate timestamp, etlindex long, kind string, id long, v string, year int, month string, day string")
    arrivals.start(releases, "t", snapshot, log)
    arrivals.apply_arrivals(releases, "t", log.where("day < '12'"), f"{run_folder(spark, 'arrivals-test')}/staging")
    assert [(row.id, row.v) for row in releases.read("t").collect()] == [(2, "late")]
    number = releases.latest()["number"]
    arrivals.start(releases, "t", snapshot, log)
    arrivals.apply_arrivals(releases, "t", log, f"{run_folder(spark, 'arrivals-test')}/staging")
    assert releases.latest()["number"] == number + 1 and [row.v for row in releases.read("t").collect()] == ["late"]
    assert [tuple(row) for row in arrivals.arrival_report(releases, "t").collect()] == [
        (date(2024, 1, 10), 0, 0, 1, 0, 1), (date(2024, 1, 11), 0, 1, 0, 1, 1), (date(2024, 1, 12), 0, 0, 0, 0, 1)]
