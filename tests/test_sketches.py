"""Approximate statistics checked against exact brute-force values within their promised error."""

import math

import pytest

from lakeledger.plans import sketches
from tests.oracle import assert_same, connect, data_dir


def _rank_ok(values, got, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) <= 1e-6 * max(1.0, abs(v))]
    return ranks and min(abs(r - exact) for r in ranks) <= max(1, tolerance * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loan_amount_quantiles(spark, scale):
    d = data_dir(scale)
    con = connect(d)
    got = sketches.run_loan_amount_quantiles(spark, d).collect()
    assert got
    for r in got:
        where = "loan_type IS NULL" if r.loan_type is None else f"loan_type = '{r.loan_type}'"
        vals = [float(x[0]) for x in con.execute(f"SELECT amount FROM t_loan_app WHERE amount IS NOT NULL AND {where}")
                .fetchall()]
        assert r.loans == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_contact_phones(spark, scale):
    from lakeledger.plans.privacy import _NORM
    d = data_dir(scale)
    con = connect(d)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(f"""
      SELECT relation, count(*), count(DISTINCT CASE WHEN {_NORM.format(c='mobile')} <> ''
        THEN {_NORM.format(c='mobile')} END) FROM t_contact GROUP BY relation""").fetchall()}
    got = {r.relation: (r.contacts, r.distinct_phones)
           for r in sketches.run_approx_distinct_contact_phones(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (n, distinct) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - distinct) <= 0.02 * distinct


def test_top_campaigns(spark, tables_dir, duck):
    assert_same(sketches.run_approx_top_campaigns(spark, tables_dir), duck, sketches.APPROX_TOP_CAMPAIGNS_SQL)
