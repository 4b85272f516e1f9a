"""Purchase streaks and loyalty state.

A customer "buys in" a month when any of their rows has a readable day in it. Loyalty over a
window of L months ending at M is the closed form of the month-by-month chain: the streak is the
number of consecutive buying months ending at M, capped at L, and the customer is loyal when the
streak reaches L. Everything is computed from distinct (customer, month) pairs, so a customer
with a huge number of rows weighs no more than one with a row per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.operators.purchases import in_months


def effective_level(loyalty_level: int, target_index: int, first_index: int | None) -> int:
    """``max(1, min(loyalty_level, M - M0 + 1))``; the window never starts before the data."""
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    if first_index is None:
        return 1
    return max(1, min(loyalty_level, target_index - first_index + 1))


def buying_months(purchases: DataFrame, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Distinct ``(customer_id, m)`` with ``m`` the month index of a readable day (null customer kept)."""
    day = dates.parse_day("t_dat")
    return (
        purchases.where(in_months(months))
        .select("customer_id", dates.month_index(day).alias("m"))
        .distinct()
    )


def capped_streaks(purchases: DataFrame, target: dt.date, level: int) -> DataFrame:
    """Buyers of ``target``'s month with ``loyal_months_nr`` (streak capped at ``level``),
    ``customer_loyalty`` and ``effective_level`` (= ``level``, already made effective).

    The months of each customer inside the window are gathered with a partial + final
    ``collect_set``: at most ``level`` values per customer, whatever their number of rows.
    """
    m = dates.to_index(target)
    window_months = [dates.from_index(i) for i in range(m - level + 1, m + 1)]
    per_customer = buying_months(purchases, window_months).groupBy("customer_id").agg(
        F.collect_set("m").alias("ms")
    )
    run = F.size(
        F.filter(F.sort_array("ms", asc=False), lambda x, i: x == F.lit(m) - i)
    )
    streak = F.when(F.col("customer_id").isNull(), F.lit(1)).otherwise(run).cast("int")
    return (
        per_customer.where(F.array_contains("ms", m))
        .select("customer_id", streak.alias("loyal_months_nr"))
        .select(
            "customer_id",
            "loyal_months_nr",
            (F.col("loyal_months_nr") == level).cast("int").alias("customer_loyalty"),
            F.lit(level).cast("int").alias("effective_level"),
        )
    )


def with_streaks(active: DataFrame) -> DataFrame:
    """Add ``streak``, the uncapped run of consecutive months up to each row, to rows that hold one
    month index ``m`` per ``customer_id`` and buying month. An unknown customer's streak is 1.

    Gaps-and-islands: within a customer, ``m - row_number`` is constant along a run of
    consecutive months. Both windows partition by customer, who has at most one row per month.
    """
    by_month = Window.partitionBy("customer_id").orderBy("m")
    islands = active.withColumn("island", F.col("m") - F.row_number().over(by_month))
    run = F.row_number().over(Window.partitionBy("customer_id", "island").orderBy("m"))
    streak = F.when(F.col("customer_id").isNull(), F.lit(1)).otherwise(run).cast("int")
    return islands.withColumn("streak", streak).drop("island")


def streak_history(purchases: DataFrame) -> DataFrame:
    """Every (customer_id, month) with a purchase and its uncapped run of consecutive months."""
    active = buying_months(purchases).where(F.col("customer_id").isNotNull())
    return with_streaks(active).select(
        "customer_id", dates.month_first_of_index(F.col("m")).alias("month"), "m", "streak"
    )


def loyalty_from_streaks(streaks: DataFrame, loyalty_level: int, first_index: int | None) -> DataFrame:
    """Cap uncapped streaks per month: ``L_M = max(1, min(level, M - M0 + 1))``."""
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    first = F.lit(first_index if first_index is not None else 0)
    level = F.greatest(F.lit(1), F.least(F.lit(loyalty_level), F.col("m") - first + 1))
    return streaks.select(
        "*",
        F.least(F.col("streak"), level).cast("int").alias("loyal_months_nr"),
        (F.col("streak") >= level).cast("int").alias("customer_loyalty"),
        level.cast("int").alias("effective_level"),
    )


def step_loyalty(buyers: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Carry loyalty one month forward.

    ``buyers`` holds one row per buyer of the month (``customer_id``). Without ``previous`` the
    month seeds the chain (1 and 1). Otherwise a buyer found in ``previous`` keeps its
    ``customer_loyalty`` and adds one to ``loyal_months_nr``; others get 0 and 1. State rows of
    customers who did not buy drop out.
    """
    if previous is None:
        return buyers.select(
            "customer_id",
            F.lit(1).cast("int").alias("customer_loyalty"),
            F.lit(1).cast("int").alias("loyal_months_nr"),
        )
    state = previous.select(
        "customer_id",
        F.col("customer_loyalty").cast("int").alias("prev_loyalty"),
        F.col("loyal_months_nr").cast("int").alias("prev_months"),
    ).where(F.col("customer_id").isNotNull()).dropDuplicates(["customer_id"])
    return buyers.join(state, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("prev_loyalty"), F.lit(0)).cast("int").alias("customer_loyalty"),
        F.coalesce(F.col("prev_months") + 1, F.lit(1)).cast("int").alias("loyal_months_nr"),
    )
