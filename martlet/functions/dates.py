"""Purchase-day parsing and calendar-month arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = "yyyy-MM-dd"


def parse_day(text: Column | str) -> Column:
    """The purchase day as a date when the text reads as ``yyyy-MM-dd``; null otherwise."""
    return F.try_to_date(F.col(text) if isinstance(text, str) else text, DAY_PATTERN)


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def month_index(day: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), so consecutive months differ by one."""
    c = F.col(day) if isinstance(day, str) else day
    return F.year(c) * 12 + F.month(c) - 1


def month_label(day: Column | str) -> Column:
    """``yyyy-MM`` label of a date column."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "yyyy-MM")


def month_first_of_index(index: Column) -> Column:
    """First day of the month with the given month index."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def month_end_of_index(index: Column) -> Column:
    """Last day of the month with the given month index."""
    return F.last_day(month_first_of_index(index))


def as_date(value: dt.date | str) -> dt.date:
    """Accept ``datetime.date``/``datetime`` or ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(str(value), "%Y-%m-%d").date()


def to_index(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def from_index(index: int) -> dt.date:
    """First day of the month with this index."""
    return dt.date(index // 12, index % 12 + 1, 1)


def month_end(index: int) -> dt.date:
    first = from_index(index)
    return dt.date(first.year, first.month, calendar.monthrange(first.year, first.month)[1])


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open ``[first day, first day of next month)`` of ``day``'s month."""
    index = to_index(day)
    return from_index(index), from_index(index + 1)


def day_range_filter(text_col: str, first: dt.date, stop: dt.date) -> Column:
    """Rows whose day text parses to a date in ``[first, stop)``.

    The plain text range is a superset that Parquet can prune with (every valid ``yyyy-MM-dd``
    text of those days sorts inside it); the parsed-date range makes the test exact.
    """
    parsed = parse_day(text_col)
    return (
        (F.col(text_col) >= F.lit(first.isoformat()))
        & (F.col(text_col) < F.lit(stop.isoformat()))
        & (parsed >= F.lit(first))
        & (parsed < F.lit(stop))
    )
