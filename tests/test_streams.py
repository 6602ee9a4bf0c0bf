import os

import pytest
from pyspark.sql import functions as F

from lakeledger.operators import cdc
from lakeledger.plans import streams
from lakeledger.plans.merge import merge_sql
from lakeledger.sources import storage
from lakeledger.sources.tables import Tables, run_folder
from lakeledger.streaming.changes import apply_changes_stream
from tests.oracle import assert_same, connect, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["apply_changes_stream", "change_monitor_stream", "current_transitions_stream"])
def test_matches_sql(spark, scale, name):
    d = data_dir(scale)
    assert_same(getattr(streams, f"run_{name}")(spark, d), connect(d), getattr(streams, f"{name.upper()}_SQL"))


def test_many_batches_any_order_and_restart(spark, tables_dir, duck, tmp_path):
    """The log split into shuffled files, consumed one then two files per batch, stopped and resumed."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    t = Tables(spark, tables_dir)
    log = t["t_loan_app_changes"]
    table = pq.read_table(os.path.join(tables_dir, "t_loan_app_changes.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    files = tmp_path / "input"
    files.mkdir()
    chunks = [order[i::6] for i in range(6)]
    root = run_folder(spark, "stream-test")
    for k in (5, 2, 0):
        pq.write_table(table.take(pa.array(chunks[k])), str(files / f"p{k}.parquet"))
    apply_changes_stream(spark, t["t_loan_app"], str(files), log.schema, f"{root}/merge", files_per_batch=1,
                         file_filter="*.parquet")
    for k in (1, 4, 3):
        pq.write_table(table.take(pa.array(chunks[k])), str(files / f"p{k}.parquet"))
    out = apply_changes_stream(spark, t["t_loan_app"], str(files), log.schema, f"{root}/merge",
                               files_per_batch=2, file_filter="*.parquet")
    assert_same(out, duck, merge_sql("etldate IS NOT NULL"))


def test_batch_writes_only_its_key_ranges_and_old_changes_revive_nothing(spark, tmp_path):
    """Made-up changes: a delete, then in a later batch an older update of the same key and a change of another."""
    from lakeledger.functions.timeparts import utc
    from lakeledger.sources.releases import database_in

    shape = "etldate timestamp, id long, v string, year int, month string, day string"
    snapshot = spark.createDataFrame([(utc(2024, 1, d), d, "a", 2024, "01", f"{d:02d}") for d in (1, 2, 3, 20)], shape)
    log = "etldate timestamp, etlindex long, kind string, id long, v string"
    batch = lambda *rows: spark.createDataFrame(rows, log).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    root = run_folder(spark, "stream-dates")
    merged = lambda: apply_changes_stream(spark, snapshot, f"{tmp_path}/in", spark.createDataFrame([], log).schema, root, range_width=2, file_filter="*.parquet")
    batch((utc(2024, 1, 10), 5, "delete", 1, None), (utc(2024, 1, 10), 6, "update", 20, "too old"))
    assert sorted((row.id, row.v) for row in merged().collect()) == [(2, "a"), (3, "a"), (20, "a")]
    batch((utc(2024, 1, 9), 4, "update", 1, "late"), (utc(2024, 1, 11), 7, "update", 2, "b"), (None, 8, "update", 3, "no time"))
    assert sorted((row.id, row.v) for row in merged().collect()) == [(2, "b"), (3, "a"), (20, "a")]
    releases = database_in(spark, root)
    folders = lambda number: {tuple(p["values"]): p["folder"] for p in releases.release(number)["datasets"]["snapshot"]["partitions"]}
    first, last = folders(1), folders(releases.latest()["number"])
    assert last[(10,)] == first[(10,)] and last[(1,)] != first[(1,)] and (0,) not in last
    assert spark.table(f"{releases.database}.snapshot").count() == 3


def test_range_emptied_by_deletes_and_empty_snapshot(spark, tmp_path):
    """A batch deleting every key of a range leaves no stale row; an empty snapshot reads back empty."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from datetime import datetime, timezone

    snap = spark.createDataFrame([(datetime(2024, 1, 1, tzinfo=timezone.utc), 5, "a", 2024, "01", "01")],
                                 "etldate timestamp, id bigint, v string, year int, month string, day string")
    log_schema = ("etldate timestamp, etlindex bigint, kind string, id bigint, v string, year int, month string, "
                  "day string")
    files = tmp_path / "in"
    files.mkdir()
    table = pa.table({"etldate": pa.array([datetime(2024, 1, 2)], pa.timestamp("us", tz="UTC")),
                      "etlindex": pa.array([1], pa.int64()), "kind": ["delete"], "id": pa.array([5], pa.int64()),
                      "v": pa.array([None], pa.string()), "year": pa.array([2024], pa.int32()),
                      "month": ["01"], "day": ["02"]})
    pq.write_table(table, str(files / "c.parquet"))
    from pyspark.sql.types import _parse_datatype_string
    out = apply_changes_stream(spark, snap, str(files), _parse_datatype_string(log_schema),
                               run_folder(spark, "stream-empty"), file_filter="*.parquet")
    assert out.count() == 0
    empty = spark.createDataFrame([], snap.schema)
    (tmp_path / "none").mkdir()
    assert apply_changes_stream(spark, empty, str(tmp_path / "none"), _parse_datatype_string(log_schema),
                                run_folder(spark, "stream-none"), file_filter="*.parquet").count() == 0


def test_monitor_on_empty_input(spark, tmp_path):
    from lakeledger.streaming.monitors import change_monitor, run_streaming_aggregate

    (tmp_path / "in").mkdir()
    t = Tables(spark, data_dir("sf0.01"))
    out = run_streaming_aggregate(spark, str(tmp_path / "in"), t["t_loan_app_changes"].schema, change_monitor,
                                  run_folder(spark, "empty-monitor"), file_filter="*.parquet")
    assert out.count() == 0 and "late_rows" in out.columns


def test_tables_of_several_files(spark, tables_dir, tmp_path):
    """A table stored as a folder of part files streams in full."""
    from lakeledger.plans import streams
    from lakeledger.sources.tables import read_table

    for name in ("t_loan_app", "t_loan_app_changes", "t_loan_app_status_log"):
        read_table(spark, tables_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.run_change_monitor_stream, streams.run_current_transitions_stream, streams.run_apply_changes_stream):
        whole, parts = job(spark, tables_dir), job(spark, str(tmp_path))
        assert whole.count() == parts.count() > 0
        assert whole.exceptAll(parts).isEmpty()


@pytest.mark.parametrize("name, table", [("apply_changes_stream", "t_loan_app_changes"), ("change_monitor_stream", "t_loan_app_changes"),
                                         ("current_transitions_stream", "t_loan_app_status_log")])
def test_small_files_share_a_batch(spark, tables_dir, tmp_path, name, table):
    """A table of many small files is consumed in one batch, as one of a single file is."""
    from lakeledger.sources.tables import read_table

    read_table(spark, tables_dir, "t_loan_app").write.parquet(f"{tmp_path}/t_loan_app.parquet")
    read_table(spark, tables_dir, table).repartition(12).write.parquet(f"{tmp_path}/{table}.parquet")
    root = run_folder(spark, "small-files")
    assert getattr(streams, f"run_{name}")(spark, str(tmp_path), root).count() > 0
    assert storage.list_files(spark, f"{root}/_checkpoint/commits") == ["0"]


@pytest.mark.parametrize("name, most", [("apply_changes_stream", 64), ("change_monitor_stream", 16), ("current_transitions_stream", 16)])
def test_state_stays_in_few_partitions(spark, tables_dir, name, most):
    """Sessions that shuffle large tables into many partitions don't spread the running state over all of them."""
    root, setting = run_folder(spark, "few-partitions"), "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 100)
    try:
        assert getattr(streams, f"run_{name}")(spark, tables_dir, root).count() > 0
        assert spark.conf.get(setting) == "100"
    finally:
        spark.conf.set(setting, usual)
    assert len([part for part in storage.list_files(spark, f"{root}/_checkpoint/state/0") if part.isdigit()]) == most
