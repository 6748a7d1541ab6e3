"""Reporting periods derived from the run date. Jobs never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Start of each period, in months before the run month.
REPORT_LAG_MONTHS = 1
PRICE_LAG_MONTHS = 2
LOOKBACK_MONTHS = 3

HISTORY_START = date(2023, 1, 1)


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd date key."""
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class RunPeriods:
    """The run date and the start date for recomputing registration counts."""

    run_date: date
    start: date = HISTORY_START

    @property
    def last_closed_day(self) -> date:
        """The last day of the month before the run date. The current month is always excluded."""
        return month_start(self.run_date) - timedelta(days=1)

    @property
    def report_month(self) -> date:
        """The first day of this run's reporting month."""
        return month_start(self.run_date, REPORT_LAG_MONTHS)

    def closed(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the closed months."""
        return (
            f"{date_expr} BETWEEN DATE '{self.start}' AND DATE '{self.last_closed_day}'"
        )
