"""Date and ``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN_DATE
from starmart.functions.columns import ColumnOrName, as_column
from starmart.settings import DateRange


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Return the first date that starts at or after ``timestamp``."""
    return F.date_add(
        as_date(as_column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")), 1
    )


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def calendar_date_or_unknown(date_col: ColumnOrName, calendar: DateRange) -> Column:
    """Return ``date_col``, or ``UNKNOWN_DATE`` if it is null or outside the calendar."""
    return F.when(calendar.contains(date_col), as_column(date_col)).otherwise(
        UNKNOWN_DATE
    )


def minutes_between(
    start: ColumnOrName, end: ColumnOrName, whole_seconds: bool = False
) -> Column:
    """Return elapsed minutes to one decimal place. ``whole_seconds`` first truncates both timestamps to seconds."""
    seconds = [_epoch_seconds(timestamp) for timestamp in (start, end)]
    if whole_seconds:
        seconds = [F.floor(value) for value in seconds]
    return ((seconds[1] - seconds[0]) / 60).cast("decimal(18,1)")


def _epoch_seconds(timestamp: ColumnOrName) -> Column:
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return elapsed.cast("decimal(18,6)")
