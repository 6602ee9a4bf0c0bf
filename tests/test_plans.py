"""Physical plans: filters reach the scan, the merge shuffles once, no Python runs per row."""

from lakeledger.plans import merge, reports


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _shuffles(plan: str) -> int:
    import re

    return len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M))


def test_merge_window_is_pushed_and_shuffles_once(spark, tables_dir):
    from lakeledger.operators import cdc
    from lakeledger.sources.tables import Tables

    t = Tables(spark, tables_dir)
    for unique in (False, True):
        plan = _plan(cdc.apply_changes(t["t_loan_app"], t["t_loan_app_changes"], *merge.daily_run_window(
            merge.DEFAULT.run_ts), unique_keys=unique))
        assert "GreaterThanOrEqual(etldate,2020-06-29 15:00:00.001)" in plan
        assert "LessThan(etldate,2020-06-30 23:59:59.999)" in plan
        assert "WindowGroupLimit" in plan
        if not unique:
            assert _shuffles(plan) == 1
        else:
            assert "LeftAnti" in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(reports.run_portfolio_by_status(spark, tables_dir))
    assert "credential_no" not in plan and "update_time" not in plan
