"""Calendar arithmetic on timestamps that does not depend on the session time zone.

All warehouse timestamps are instants stored in UTC.  Business dates are taken
at a fixed offset from UTC (the lending business runs on UTC+7), so dates are
computed from epoch microseconds instead of the session's time zone.  Every
expression here is a native Catalyst expression and stays inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
ONE_MILLI = timedelta(milliseconds=1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_date(ts: Column | str, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at a fixed offset from UTC (0 gives the UTC date)."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


# A bare date, and a time ending in a zone (Z, +07, +07:00, +0700 or a zone name).
_DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"
_ZONED_TEXT = r"[0-9](Z|[+-][0-9]{2}(:?[0-9]{2})?|\s*[A-Za-z]{2,}[A-Za-z/_+-]*[0-9]*)\s*$"


def text_to_instant(c: Column | str) -> Column:
    """Parse a timestamp stored as text; text without a zone is read as UTC.

    A bare date is midnight UTC of that date.  Unparseable text becomes NULL
    instead of failing the job.
    """
    t = _col(c)
    return (F.when(t.rlike(_DATE_TEXT), F.concat(F.trim(t), F.lit("T00:00:00Z")).try_cast("timestamp"))
             .when(t.rlike(_ZONED_TEXT), t.try_cast("timestamp"))
             .otherwise(F.concat(F.trim(t), F.lit("Z")).try_cast("timestamp")))


def utc_midnight_micros(year: Column, month: Column, day: Column) -> Column:
    """Epoch microseconds of UTC midnight of a calendar day given as parts (text or numbers);
    NULL for an impossible or unreadable day."""
    start = F.try_make_timestamp(year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
                                 F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.unix_micros(start)


def floor_to_hour(ts: Column | str) -> Column:
    """Truncate an instant to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def two_digits(c: Column) -> Column:
    """Zero-padded two-digit text of a small integer ('06'); NULL stays NULL."""
    return F.lpad(c.cast("string"), 2, "0")


def date_partition_values(ts: Column | str) -> dict[str, Column]:
    """year (int), month and day (two-digit strings) of an instant's UTC date."""
    d = offset_date(ts, 0)
    return {"year": F.year(d), "month": two_digits(F.month(d)), "day": two_digits(F.dayofmonth(d))}


def with_date_partitions(df, ts_col: str = "etldate", by: tuple[str, ...] = ("year", "month", "day")):
    """Replace the date partition columns of ``df`` by those of ``ts_col``, keeping column order."""
    values = date_partition_values(ts_col)
    return df.withColumns({name: values[name] for name in by})


def local_month(ts: Column | str, offset_hours: int) -> Column:
    """'yyyy-MM' of the local date of an instant."""
    d = offset_date(ts, offset_hours)
    return F.concat(F.year(d).cast("string"), F.lit("-"), two_digits(F.month(d)))


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0,
        micro: int = 0) -> datetime:
    """A timezone-aware UTC instant, safe to use as a Spark literal under any session zone."""
    return datetime(year, month, day, hour, minute, second, micro, tzinfo=timezone.utc)


def as_utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def floor_millis(ts: datetime) -> datetime:
    return ts.replace(microsecond=ts.microsecond - ts.microsecond % 1000)


def ceil_millis(ts: datetime) -> datetime:
    floored = floor_millis(ts)
    return floored if floored == ts else floored + ONE_MILLI


def millis_window_predicate(ts: Column | str, lower: datetime | None, upper: datetime | None) -> Column:
    """``lower < trunc_ms(ts) < upper`` rewritten on the bare column so that it reaches the scan.

    Cutting ``ts`` to whole milliseconds inside the filter would hide it from
    predicate pushdown.  For a millisecond-aligned value ``x``, ``x > L`` holds
    exactly when ``x >= floor_ms(L) + 1 ms`` and ``x < U`` exactly when
    ``x < ceil_ms(U)``; and ``trunc_ms(ts) >= B`` iff ``ts >= B`` for aligned
    ``B``.  NULL timestamps never pass.
    """
    c = _col(ts)
    cond = c.isNotNull()
    if lower is not None:
        cond = cond & (c >= F.lit(floor_millis(as_utc(lower)) + ONE_MILLI))
    if upper is not None:
        cond = cond & (c < F.lit(ceil_millis(as_utc(upper))))
    return cond


def daily_run_window(run_ts: datetime, lookback_hours: int = 25) -> tuple[datetime, datetime]:
    """Exclusive bounds of the change window of a daily merge started at ``run_ts``.

    Lower: the start of the run's UTC hour minus ``lookback_hours``, so that
    consecutive daily runs overlap.  Upper: the last millisecond of the run's
    UTC day.  The same rule holds at every hour of the day, including runs
    started shortly after midnight.
    """
    run = as_utc(run_ts)
    hour_start = run.replace(minute=0, second=0, microsecond=0)
    lower = hour_start - timedelta(hours=lookback_hours)
    day_start = run.replace(hour=0, minute=0, second=0, microsecond=0)
    upper = day_start + timedelta(days=1) - ONE_MILLI
    return lower, upper
