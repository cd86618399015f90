"""Calendar arithmetic on dates and wall-clock timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilbook.functions import ColumnOrName, as_column


def list_month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from ``start``'s month through ``end``'s month."""
    if start.replace(day=1) > end:
        raise ValueError(
            f"the first month, {start:%Y-%m}, is after the last, {end:%Y-%m}"
        )
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def start_of_day(day: date) -> Column:
    """Return 00:00 on the given day, which is the report cutoff time."""
    return F.lit(day).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def previous_daily_cutoff(timestamp: ColumnOrName) -> Column:
    """Return the latest date whose 00:00 is strictly before the timestamp."""
    return truncate_to_day(
        as_column(timestamp).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    )


def next_monthly_cutoff(timestamp: ColumnOrName) -> Column:
    """Return the earliest month start whose 00:00 is at or after the date or timestamp."""
    return F.date_add(F.last_day(previous_daily_cutoff(timestamp)), 1)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month starts from ``start``'s month through ``end``'s, or null if none."""
    month_diff = calendar_months_between(start, end)
    offsets = F.when(month_diff >= 0, F.sequence(F.lit(0), month_diff))
    return F.transform(
        offsets, lambda offset: F.add_months(truncate_to_month(start), offset)
    )
