"""Loan money formulas over repayment plan rows, NULL amounts counting as zero."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"

# Loan statuses in which money is still owed, and those for which a due date
# is meaningful.
ACTIVE_STATUSES = ("CURRENT", "OVERDUE", "GRACE_PERIOD")
DUE_DATE_STATUSES = ("CURRENT", "OVERDUE", "PAID_OFF", "GRACE_PERIOD")

# Plan components.  The outstanding balance compares the five accrued
# components with the same five paid ones; net repayment counts the paid
# components plus the rollover fee, less write-offs and coupons, and leaves
# out default_fee_paid.
ACCRUED = ("principal_accr", "interest_accr", "default_accr", "service_fee_accr", "default_fee_accr")
PAID = ("principal_paid", "interest_paid", "default_paid", "service_fee_paid", "default_fee_paid")
NET_PAID_PLUS = ("principal_paid", "interest_paid", "default_paid", "rollover_fee_paid", "service_fee_paid")
NET_PAID_MINUS = ("erase_amount", "coupon_amount")


def null_safe_total(plus: tuple[str, ...], minus: tuple[str, ...] = (), prefix: str = "") -> Column:
    """Sum of ``plus`` minus sum of ``minus`` with every NULL counted as 0."""
    z = lambda name: F.coalesce(F.col(prefix + name), F.lit(0))
    total = reduce(lambda a, b: a + b, [z(n) for n in plus])
    for n in minus:
        total = total - z(n)
    return total.cast(MONEY)


def net_paid(prefix: str = "") -> Column:
    return null_safe_total(NET_PAID_PLUS, NET_PAID_MINUS, prefix)


def outstanding(prefix: str = "") -> Column:
    """Accrued minus paid over the five balance components; not floored at 0."""
    return null_safe_total(ACCRUED, PAID, prefix)


def outstanding_principal(prefix: str = "") -> Column:
    return null_safe_total(("principal_accr",), ("principal_paid",), prefix)


def is_active(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*ACTIVE_STATUSES)


def presence_flag(key: Column | str) -> Column:
    """'Y' when a joined key is present and positive, otherwise 'N'; never NULL."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k > 0, F.lit("Y")).otherwise(F.lit("N"))
