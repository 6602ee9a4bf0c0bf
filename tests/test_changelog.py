import pytest

from lakeledger.operators.cdc import SchemaMismatch
from lakeledger.plans import changelog
from lakeledger.functions.timeparts import utc
from tests.oracle import assert_same, connect, data_dir

NAMES = ["change_log_quality", "late_changes", "change_volume_by_hour"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    d = data_dir(scale)
    job = getattr(changelog, f"run_{name}")
    assert_same(job(spark, d), connect(d), getattr(changelog, f"{name.upper()}_SQL"))


def test_quality_rejects_log_without_envelope(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, status string")
    with pytest.raises(SchemaMismatch):
        changelog.change_log_quality(df, utc(2020, 6, 30))
