"""Business clock and run parameters of the daily jobs.

The business runs on local time UTC+7.  Every job takes these values as
arguments; the ``DEFAULT`` instance is the schedule the folder-level job
entry points use.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from lakeledger.functions.timeparts import utc


@dataclass(frozen=True)
class Schedule:
    # Fixed offset of the local business clock from UTC, in hours.
    local_offset_hours: int = 7
    # Loans count for the mart when created strictly after this instant:
    # local midnight at the start of 2019-08-01.
    loan_cutoff: datetime = field(default_factory=lambda: utc(2019, 7, 31, 17))
    # Customers count as onboarded only when their local registration date is
    # after this date (so from local 2019-08-02).
    registration_after: date = date(2019, 8, 1)
    # Start of the daily merge run (UTC) and its look-back in hours.
    run_ts: datetime = field(default_factory=lambda: utc(2020, 6, 30, 16, 30))
    lookback_hours: int = 25
    # Year that ages are computed for.
    as_of_year: int = 2020


DEFAULT = Schedule()
