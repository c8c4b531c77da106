"""Date helpers. Timestamps are timezone-naive, and nothing here depends on the session time zone.

Period filters are half-open ranges on the untransformed column, which allows predicate pushdown.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, trunc

from bankspark.functions.columns import ColumnOrName, to_column

# Default as-of date. Jobs never read the system clock, so reruns are deterministic.
BUSINESS_DATE = date(2025, 6, 30)


def add_months(day: date, months: int) -> date:
    """Shift a date by a number of months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def date_range(start_date: date, end_date: date, step: int = 1) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date`` inclusive, ``step`` days apart."""
    _validate_date_range(start_date, end_date)
    return [
        start_date + timedelta(offset)
        for offset in range(0, (end_date - start_date).days + 1, step)
    ]


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month, from the month of ``start_date`` through the month of ``end_date``."""
    _validate_date_range(start_date.replace(day=1), end_date)
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [
        add_months(start_date.replace(day=1), offset) for offset in range(num_months)
    ]


def _validate_date_range(start_date: date, end_date: date) -> None:
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )


def truncate_to_day(time_col: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return to_column(time_col).cast("date")


def truncate_to_month(time_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(truncate_to_day(time_col), "month")


def in_period(time_col: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a date or timestamp falls between ``start_date`` and ``end_date``, including both days in full."""
    time_col = to_column(time_col)
    return (time_col >= start_date) & (time_col < end_date + timedelta(1))


def in_year(time_col: ColumnOrName, year: int) -> Column:
    """Check whether a date or timestamp falls in the given calendar year."""
    return in_period(time_col, date(year, 1, 1), date(year, 12, 31))


def in_month(time_col: ColumnOrName, day: date) -> Column:
    """Check whether a date or timestamp falls in the same calendar month as ``day``."""
    month_start = day.replace(day=1)
    return in_period(time_col, month_start, add_months(month_start, 1) - timedelta(1))


def newest_first(time_col: str) -> list[Column]:
    """Return ascending sort keys that order timestamps newest first, with nulls last."""
    return [
        isnull(time_col),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - col(time_col),
    ]
