import pytest

from lakeledger.plans import merge
from tests.oracle import assert_same

CASES = [
    (merge.run_change_window, merge.CHANGE_WINDOW_SQL),
    (merge.run_latest_change_per_key, merge.LATEST_CHANGE_PER_KEY_SQL),
    (merge.run_drop_tombstones, merge.DROP_TOMBSTONES_SQL),
    (merge.run_union_changes, merge.UNION_CHANGES_SQL),
    (merge.run_change_date_partitions, merge.CHANGE_DATE_PARTITIONS_SQL),
    (merge.run_apply_changes, merge.APPLY_CHANGES_SQL),
    (merge.run_apply_changes_backfill, merge.APPLY_CHANGES_BACKFILL_SQL),
    (merge.run_snapshot_diff, merge.SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)
