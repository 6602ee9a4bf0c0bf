import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeledger.plans import ingest
from lakeledger.sources import ranged, storage
from lakeledger.sources.ranged import FrameSource, key_range_predicates, ranged_read, split_count
from tests.oracle import assert_same

CASES = ["key_bounds", "key_bounds_profile", "ingest_table", "ingest_manifest"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, tables_dir, duck, name):
    assert_same(getattr(ingest, f"run_{name}")(spark, tables_dir), duck, getattr(ingest, f"{name.upper()}_SQL"))


def _ids(spark, ids):
    return spark.createDataFrame([Row(id=i, v=str(i)) for i in ids], "id bigint, v string")


SHAPES = {
    "dense": list(range(1, 200)),
    "sparse": [1, 5, 1000, 10 ** 9, 10 ** 12],
    "single": [42],
    "with_null": [None, 1, 2, 3, None],
    "negative": [-50, -1, 0, 7],
}


@pytest.mark.parametrize("shape", sorted(SHAPES))
@pytest.mark.parametrize("splits", [1, 3, 64])
def test_every_row_once(spark, shape, splits):
    df = _ids(spark, SHAPES[shape])
    frame, lo, hi, n = ranged_read(spark, FrameSource("t", df), max_splits=splits)
    assert sorted(map(tuple, frame.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert n <= splits


def test_bounds_narrower_than_data(spark):
    df = _ids(spark, list(range(100)))
    preds = key_range_predicates("id", 40, 60, 5)
    from functools import reduce
    parts = [df.where(p) for p in preds]
    assert reduce(lambda a, b: a.unionByName(b), parts).count() == 100


def test_empty_and_keyless_tables_read_unsplit(spark, tmp_path):
    empty = spark.createDataFrame([], "id bigint, v string")
    frame, lo, hi, n = ranged_read(spark, FrameSource("e", empty))
    assert (frame.count(), lo, hi, n) == (0, None, None, 1)
    keyless = spark.createDataFrame([Row(customer_id=1)])
    frame, lo, hi, n = ranged_read(spark, FrameSource("k", keyless))
    assert (frame.count(), lo, hi, n) == (1, None, None, 1)
    name, rows, lo, hi = ingest.ingest_table(spark, FrameSource("e", empty), str(tmp_path / "e"))
    assert rows == 0 and storage.read_folder(spark, str(tmp_path / "e"), empty.schema).count() == 0


def test_split_count_caps_and_spans():
    assert split_count(1, 4, 1000) == 4
    assert split_count(1, 10 ** 9, 1000) == 1000
    assert split_count(5, 5, 1000) == 1
    assert split_count(1, 1000, 1000, min_keys_per_split=100) == 10


def test_ranges_stay_even_when_keys_crowd(spark):
    """90 % of the rows in 1 % of the key span."""
    crowded = [*range(1_000_000, 1_009_000), *range(0, 1_000_000, 1000)]
    frame, _, _, n = ranged_read(spark, FrameSource("t", _ids(spark, crowded)), max_splits=8)
    sizes = [row["count"] for row in frame.groupBy(F.spark_partition_id()).count().collect()]
    assert n == 8 and max(sizes) <= 2 * len(crowded) / 8


def test_number_of_ranges_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(ranged, "ROWS_PER_RANGE", 50)
    assert ranged_read(spark, FrameSource("t", _ids(spark, range(1000))), max_splits=None)[3] == 20
    assert ranged_read(spark, FrameSource("t", _ids(spark, range(2000))), max_splits=None)[3] == 40


def _check_ranges(rows, keys, ranges):
    share = -(-len(keys) // ranges)
    assert len(rows) <= ranges and [row.range_no for row in rows] == list(range(1, len(rows) + 1))
    assert sum(row.rows for row in rows) == len(keys) and max(row.rows for row in rows) <= 2 * share
    for row, after in zip(rows, [*rows[1:], None]):
        assert row.rows == sum(row.lower_id <= key <= row.upper_id for key in keys)
        assert after is None or row.upper_id < after.lower_id


def test_even_key_ranges(spark):
    tables = {"crowded": [*range(10 ** 15, 10 ** 15 + 2700), *range(0, 10 ** 15, 10 ** 13)], "few": [5, -7, 2 ** 62], "empty": []}
    found = ingest.even_key_ranges({name: _ids(spark, keys) for name, keys in tables.items()}, ranges=40).orderBy("range_no").collect()
    for name in ("crowded", "few"):
        _check_ranges([row for row in found if row.table_name == name], tables[name], 40)
    assert {row.table_name for row in found} == {"crowded", "few"}


def test_even_key_ranges_of_all_tables(spark, tables_dir, duck):
    found = ingest.run_even_key_ranges(spark, tables_dir).orderBy("range_no").collect()
    for name in ingest.KEYED_TABLES:
        keys = [key for key, in duck.execute(f"SELECT id FROM {name}").fetchall()]
        rows = [row for row in found if row.table_name == name]
        assert len(rows) <= 1000 and sum(row.rows for row in rows) == len(keys) and max(row.rows for row in rows) <= 2 * -(-len(keys) // 1000)


def test_one_failing_table_leaves_finished_ones_recorded(spark, tmp_path):
    good = [FrameSource(name, _ids(spark, range(10))) for name in ("a", "b", "c")]
    broken = FrameSource("x", _ids(spark, range(10)).withColumn("v", F.raise_error("broken")))
    folders = f"{tmp_path}/tables", f"{tmp_path}/progress"
    with pytest.raises(Exception, match="broken"):
        ingest.ingest_manifest(spark, [*good, broken], *folders)
    recorded = {name for name in storage.list_files(spark, folders[1]) if name.endswith(".json")}
    assert "x.json" not in recorded
    report = ingest.ingest_manifest(spark, [*good, FrameSource("x", _ids(spark, [7]))], *folders).collect()
    assert [tuple(row) for row in report] == [("a", 10, 0, 9), ("b", 10, 0, 9), ("c", 10, 0, 9), ("x", 1, 7, 7)]
