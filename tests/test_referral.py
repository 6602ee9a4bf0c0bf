import pytest
from pyspark.sql import Row

from lakeledger.plans import referral
from tests.oracle import assert_same, connect, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["referral_chain_root", "referral_group_sizes"])
def test_matches_sql(spark, scale, name):
    d = data_dir(scale)
    assert_same(getattr(referral, f"run_{name}")(spark, d), connect(d), getattr(referral, f"{name.upper()}_SQL"))


def test_long_chain_cycle_and_dangling(spark):
    chain = [Row(id=i, inviter_id=i - 1 if i > 0 else None) for i in range(300)]
    odd = [Row(id=1000, inviter_id=1001), Row(id=1001, inviter_id=1000), Row(id=1002, inviter_id=1000),
           Row(id=2000, inviter_id=2000), Row(id=3000, inviter_id=99999), Row(id=3001, inviter_id=3000)]
    df = spark.createDataFrame(chain + odd, "id bigint, inviter_id bigint")
    got = {r.id: (r.root_id, r.depth) for r in referral.referral_roots(spark, df).collect()}
    assert got[299] == (0, 299) and got[0] == (0, 0)
    assert got[1000] == (None, None) and got[1002] == (None, None)
    assert got[2000] == (2000, 0) and got[3000] == (3000, 0) and got[3001] == (3000, 1)
