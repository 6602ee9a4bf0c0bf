"""Results do not depend on the session time zone."""

import pytest

from lakeledger.plans import changelog, merge, reports


@pytest.mark.parametrize("job", [merge.run_apply_changes,
                                 reports.run_daily_issue_volume, reports.run_vintage_repayment,
                                 changelog.run_change_volume_by_hour, changelog.run_late_changes])
def test_same_result_in_other_zones(spark, tables_dir, job):
    base = sorted(job(spark, tables_dir).collect(), key=repr)
    try:
        for zone in ("Asia/Jakarta", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert sorted(job(spark, tables_dir).collect(), key=repr) == base, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
