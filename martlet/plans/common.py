"""Parameters and table access shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.dates import as_date
from martlet.functions import dates
from martlet.operators.purchases import day_bounds, last_month_end
from martlet.sources import tables

# Defaults of the runnable jobs: report in euros, every buyer of a month being loyal.
DEFAULT_CURRENCY = "EUR"
DEFAULT_LOYALTY_LEVEL = 1


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [tables.read_table(spark, tables_dir, n) for n in names]


def resolve_part_date(purchases: DataFrame, part_date: dt.date | str | None) -> dt.date:
    """The given date, or else the last day of the latest month holding a readable purchase day."""
    if part_date is not None:
        return as_date(part_date)
    found = last_month_end(purchases)
    if found is None:
        raise ValueError("purchases hold no readable day; pass part_date explicitly")
    return found


def resolve_part_date_and_first_month(
    purchases: DataFrame, part_date: dt.date | str | None
) -> tuple[dt.date, int | None]:
    """The report date (as :func:`resolve_part_date`) and the month index of the earliest
    readable purchase day, from a single scan of the day column."""
    first, last = day_bounds(purchases)
    first_index = None if first is None else dates.to_index(first)
    if part_date is not None:
        return as_date(part_date), first_index
    if last is None:
        raise ValueError("purchases hold no readable day; pass part_date explicitly")
    return dates.month_end(dates.to_index(last)), first_index
