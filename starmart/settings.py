"""Date and threshold parameters for jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from starmart.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def months(self) -> set[str]:
        """The first day of each month that overlaps the range, as ISO date strings."""
        return {
            (self.first + timedelta(days=offset)).replace(day=1).isoformat()
            for offset in range(self.days)
        }

    def contains(self, date_col: ColumnOrName) -> Column:
        return as_column(date_col).between(self.first, self.last)


@dataclass(frozen=True)
class Settings:
    """Calendar bounds, as-of date, comparison periods and thresholds for a run.

    Attributes:
        calendar_start: First day of the date dimension.
        calendar_end: Last day of the date dimension. Out-of-range dates map to the unknown member.
        trading_start: Day 0 of revenue trends.
        prior_start: First day of the period that recent activity is compared with.
        recent_start: First day of the recent period. Models train on data before this date.
        as_of: Reference date for tenure, and the last day of the recent two-week window.
        incident_day: Date of the payment incident under investigation.
        min_attempts: Payment rates based on fewer attempts are flagged as small samples.
        alert_decline_rate: Decline rate at or above which a payment method triggers an alert.
    """

    calendar_start: date = date(2026, 3, 1)
    calendar_end: date = date(2026, 9, 30)
    trading_start: date = date(2026, 4, 1)
    prior_start: date = date(2026, 6, 2)
    recent_start: date = date(2026, 6, 16)
    as_of: date = date(2026, 6, 29)
    incident_day: date = date(2026, 6, 10)
    min_attempts: int = 30
    alert_decline_rate: float = 0.25

    def __post_init__(self) -> None:
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start lies after calendar_end")
        if self.prior_start >= self.recent_start:
            raise ValueError("prior_start must lie before recent_start")

    @property
    def calendar(self) -> DateRange:
        return DateRange(self.calendar_start, self.calendar_end)

    @property
    def prior(self) -> DateRange:
        return DateRange(self.prior_start, self.recent_start - timedelta(days=1))

    @property
    def recent(self) -> DateRange:
        """The range from ``recent_start`` to the end of the calendar."""
        return DateRange(self.recent_start, self.calendar_end)

    @property
    def compared(self) -> DateRange:
        """The prior and recent periods combined, clipped to the calendar bounds."""
        return DateRange(max(self.prior_start, self.calendar_start), self.calendar_end)

    @property
    def recent_to_date(self) -> DateRange:
        """The recent period through ``as_of``, for like-for-like comparisons."""
        return DateRange(self.recent_start, self.as_of)

    @property
    def baseline(self) -> DateRange:
        """All trading days before the recent period."""
        return DateRange(self.trading_start, self.prior.last)


DEFAULTS = Settings()
