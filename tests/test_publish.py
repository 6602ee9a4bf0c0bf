from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakeledger.functions.timeparts import utc
from lakeledger.operators import cdc
from lakeledger.plans import publish
from lakeledger.sources import catalog, storage
from lakeledger.sources.releases import Releases
from lakeledger.sources.tables import Tables, run_folder
from tests.oracle import assert_same, connect, data_dir


def test_snapshot_bootstrap(spark, tables_dir, duck):
    assert_same(publish.run_snapshot_bootstrap(spark, tables_dir), duck, publish.SNAPSHOT_BOOTSTRAP_SQL)


def test_daily_series_matches_sql(spark, tables_dir, duck):
    assert_same(publish.run_apply_changes_daily_series(spark, tables_dir), duck,
                publish.APPLY_CHANGES_DAILY_SERIES_SQL)


def test_daily_series_resumes_after_stop(spark, tables_dir):
    t = Tables(spark, tables_dir)
    runs = [publish.SERIES_FIRST_RUN + timedelta(days=i) for i in range(5)]
    root = run_folder(spark, "series-test")
    first = publish.run_daily_merges(spark, t["t_loan_app"], t["t_loan_app_changes"], runs[:2],
                                     f"{root}/snap", f"{root}/state")
    assert first.count() > 0
    resumed = publish.run_daily_merges(spark, t["t_loan_app"], t["t_loan_app_changes"], runs,
                                       f"{root}/snap", f"{root}/state")
    straight = publish.run_apply_changes_daily_series(spark, tables_dir)
    assert sorted(resumed.collect()) == sorted(straight.collect())
    again = publish.run_daily_merges(spark, t["t_loan_app"], t["t_loan_app_changes"], runs,
                                     f"{root}/snap", f"{root}/state")
    assert sorted(again.collect()) == sorted(straight.collect())


def test_publish_drops_emptied_partitions(spark, tmp_path):
    root = str(tmp_path)
    day = lambda d: utc(2024, 1, d, 9)
    snap = spark.createDataFrame([(day(5), 14, "a"), (day(10), 1, "a")], "etldate timestamp, id bigint, v string")
    from lakeledger.functions.timeparts import with_date_partitions
    snap = with_date_partitions(spark.createDataFrame([(day(5), 14, "a"), (day(10), 1, "a")],
                                                      "etldate timestamp, id bigint, v string")
                                .withColumns({"year": F.lit(0), "month": F.lit(""), "day": F.lit("")}))
    catalog.ensure_database(spark, "publish_test", f"{root}/db")
    table = "publish_test.snap"
    publish.create_snapshot_table(spark, table, f"{root}/snap", snap.schema)
    publish.publish_snapshot(spark, snap, f"{root}/snap", f"{root}/staging1", table)
    assert catalog.listed_partitions(spark, table, cdc.PARTITIONS) == {(2024, "01", "05"), (2024, "01", "10")}
    log = spark.createDataFrame([(day(20), 1, "delete", 14, None, 2024, "01", "20")],
                                "etldate timestamp, etlindex bigint, kind string, id bigint, v string, "
                                "year int, month string, day string")
    merged = cdc.apply_changes(spark.table(table), log, utc(2024, 1, 19, 15), utc(2024, 1, 20, 23, 59, 59, 999000))
    publish.publish_snapshot(spark, merged.select(*spark.table(table).columns), f"{root}/snap", f"{root}/staging2",
                             table)
    assert catalog.listed_partitions(spark, table, cdc.PARTITIONS) == {(2024, "01", "10")}
    assert [r.id for r in spark.table(table).collect()] == [1]
    assert not storage.path_exists(spark, f"{root}/staging2")


def test_staged_overwrite_keeps_target_when_query_fails(spark, tmp_path):
    target = str(tmp_path / "t")
    storage.overwrite(spark.range(10), target)
    rows = storage.read_folder(spark, target, spark.range(1).schema)
    failing = rows.withColumn("id", F.when(F.col("id") < 100, F.raise_error("boom")).cast("bigint"))
    with pytest.raises(Exception):
        storage.staged_overwrite(spark, failing, target, str(tmp_path / "staging"))
    assert storage.read_folder(spark, target, rows.schema).count() == 10


def test_partition_scoped_merge(spark, tmp_path):
    """Only affected dates are written; an emptied date disappears from the catalog, and the version before stays readable."""
    from lakeledger.functions.timeparts import with_date_partitions

    root = str(tmp_path)
    day = lambda d, h=9: utc(2024, 1, d, h)
    rows = [(day(5), 14, "a"), (day(10), 1, "a"), (day(10), 2, "a"), (day(12), 3, "a")]
    snap = with_date_partitions(spark.createDataFrame(rows, "etldate timestamp, id bigint, v string")
                                .withColumns({"year": F.lit(0), "month": F.lit(""), "day": F.lit("")}))
    catalog.ensure_database(spark, "scoped_test", f"{root}/db")
    table = "scoped_test.snap"
    path = f"{root}/snap"
    publish.create_snapshot_table(spark, table, path, snap.schema)
    publish.publish_snapshot(spark, snap, path, f"{root}/staging0", table)
    untouched_files = sorted(storage.list_files(spark, f"{path}/year=2024/month=01/day=12"))
    log = spark.createDataFrame(
        [(day(20), 1, "delete", 14, None, 2024, "01", "20"), (day(20), 2, "update", 2, "b", 2024, "01", "20"),
         (day(20), 3, "insert", 99, "n", 2024, "01", "20")],
        "etldate timestamp, etlindex bigint, kind string, id bigint, v string, year int, month string, day string")
    releases = Releases(spark, "scoped_test")
    releases.adopt("snap", cdc.PARTITIONS)
    out = publish.merge_changed_partitions(releases, "snap", log, utc(2024, 1, 19, 15),
                                           utc(2024, 1, 20, 23, 59, 59, 999000), f"{root}/staging1")
    got = sorted((r.id, r.v, r.day) for r in spark.table(table).collect())
    assert got == [(1, "a", "10"), (2, "b", "20"), (3, "a", "12"), (99, "n", "20")]
    assert (out.rows, out.partitions) == (4, 3)
    assert releases.partitions("snap") == {(2024, "01", "10"), (2024, "01", "12"), (2024, "01", "20")}
    assert releases.read("snap", 1).exceptAll(snap).isEmpty() and releases.read("snap", 1).count() == 4
    assert sorted(storage.list_files(spark, f"{path}/year=2024/month=01/day=12")) == untouched_files


def test_merge_moves_a_row_out_of_the_null_date(spark, tmp_path):
    root = str(tmp_path)
    schema = "etldate timestamp, id bigint, v string, year int, month string, day string"
    snap = spark.createDataFrame([(None, 1, "old", None, None, None), (utc(2024, 1, 5), 2, "kept", 2024, "01", "05")], schema)
    catalog.ensure_database(spark, "null_date_test", f"{root}/db")
    table = "null_date_test.snap"
    publish.create_snapshot_table(spark, table, f"{root}/snap", snap.schema)
    publish.publish_snapshot(spark, snap, f"{root}/snap", f"{root}/staging0", table)
    assert spark.table(table).count() == 2
    log = spark.createDataFrame([(utc(2024, 1, 20), 1, "update", 1, "new", 2024, "01", "20")],
                                "etldate timestamp, etlindex bigint, kind string, id bigint, v string, year int, month string, day string")
    releases = Releases(spark, "null_date_test")
    releases.adopt("snap", cdc.PARTITIONS)
    publish.merge_changed_partitions(releases, "snap", log, None, None, f"{root}/staging1")
    assert sorted((r.id, r.v) for r in spark.table(table).collect()) == [(1, "new"), (2, "kept")]
    assert releases.partitions("snap") == {(2024, "01", "05"), (2024, "01", "20")}


def test_database_merge_matches_sql(spark, tables_dir, duck):
    from lakeledger.plans.merge import APPLY_CHANGES_SQL
    from lakeledger.plans.settings import DEFAULT
    from lakeledger.functions.timeparts import daily_run_window

    t = Tables(spark, tables_dir)
    root = run_folder(spark, "merge-paths")
    order = ["etldate", "id", "customer_id", "create_time", "loan_type", "status", "amount", "credential_no",
             "update_time", "year", "month", "day"]
    loans = t["t_loan_app"].select(*order)
    db = "merge_paths_" + root.rsplit("-", 1)[-1]
    catalog.ensure_database(spark, db, f"{root}/db")
    table = f"{db}.t_loan_app"
    publish.create_snapshot_table(spark, table, f"{root}/snap", loans.schema)
    publish.publish_snapshot(spark, loans, f"{root}/snap", f"{root}/staging0", table)
    lower, upper = daily_run_window(DEFAULT.run_ts)
    releases = Releases(spark, db)
    releases.adopt("t_loan_app", cdc.PARTITIONS)
    publish.merge_changed_partitions(releases, "t_loan_app", t["t_loan_app_changes"], lower, upper, f"{root}/staging1")
    assert_same(spark.table(table), duck, APPLY_CHANGES_SQL)


def test_records_are_written_once_and_whole(spark, tmp_path):
    folder = str(tmp_path / "state")
    storage.write_text_file(spark, f"{folder}/run-20240101.json", '{"a": 1}')
    storage.write_text_file(spark, f"{folder}/run-20240102.json", '{"a": 2}')
    with pytest.raises(FileExistsError):
        storage.write_text_file(spark, f"{folder}/run-20240102.json", '{"a": 3}')
    assert storage.latest_record(spark, folder, "run-") == '{"a": 2}'
    assert not [n for n in storage.list_files(spark, folder) if n.startswith("_")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rollback_returns_to_an_earlier_version(spark, scale):
    folder = data_dir(scale)
    assert_same(publish.run_rollback_snapshot(spark, folder), connect(folder), publish.ROLLBACK_SNAPSHOT_SQL)
