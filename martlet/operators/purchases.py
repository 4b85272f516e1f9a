"""Purchase preparation: month selection, re-sent copy removal, currency conversion, id repair
and the article lookup that every mart starts from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import currency as cur
from martlet.functions import dates
from martlet.functions.customers import age_value
from martlet.functions.ids import pack_id, repair_article_id
from martlet.operators.ordering import running_aggregates


def month_ranges(months: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Merge calendar months into half-open day ranges, adjacent months fused."""
    indexes = sorted({dates.to_index(m) for m in months})
    ranges: list[list[int]] = []
    for i in indexes:
        if ranges and ranges[-1][1] == i:
            ranges[-1][1] = i + 1
        else:
            ranges.append([i, i + 1])
    return [(dates.from_index(a), dates.from_index(b)) for a, b in ranges]


def in_months(months: Iterable[dt.date] | None, day_text: str = "t_dat") -> Column:
    """Predicate: the day text reads as a date inside one of ``months`` (any readable day when None)."""
    if months is None:
        return dates.parse_day(day_text).isNotNull()
    ranges = month_ranges(months)
    if not ranges:
        return F.lit(False)
    cond = None
    for first, stop in ranges:
        part = dates.day_range_filter(day_text, first, stop)
        cond = part if cond is None else (cond | part)
    return cond


def distinct_purchases(purchases: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``row_num``: rows sharing a row_num are exact copies, so a distinct over a
    projection that keeps ``row_num`` removes them. It hashes on every projected column, which
    spreads a hot customer or article evenly, and pre-aggregates map-side."""
    if "row_num" not in columns:
        raise ValueError("row_num must be kept to identify purchases")
    return purchases.select(*columns).distinct()


def prepare_purchases(
    purchases: DataFrame,
    articles: DataFrame | None,
    months: Iterable[dt.date] | None = None,
    dm_currency: str | None = None,
    repair_ids: bool = True,
) -> DataFrame:
    """Purchases of ``months`` (all readable days when None), ready for the marts.

    Returns ``row_num, t_dat (date), month (first day), customer_id, article_id, price
    (decimal(38,20)), product_group_name``. With ``dm_currency`` the price is converted with the
    row's own rate text; without it the price is used as given. Article ids are repaired unless
    ``repair_ids`` is False; the product group is looked up with the resulting id (null for
    every row when ``articles`` is None).
    """
    price = F.col("price").cast("double")
    if dm_currency is not None:
        price = price * cur.rate_in_text(F.col("current_exchange_rate"), dm_currency)
    article = repair_article_id(F.col("article_id")) if repair_ids else F.col("article_id")
    day = dates.parse_day("t_dat")
    # Converted before rows are shuffled, which then carry a number instead of the rate text.
    rows = purchases.where(in_months(months)).select(
        "row_num", day.alias("t_dat"), dates.month_start(day).alias("month"), "customer_id", article.alias("article_id"), price.alias("price")
    )
    if articles is None:
        rows = rows.withColumn("product_group_name", F.lit(None).cast("string"))
    else:
        rows = rows.join(articles.select("article_id", "product_group_name"), "article_id", "left")
    # Copies share month and customer too, so what is grouped by both afterwards needs no further shuffle. A customer who
    # owns a large share of all rows is still spread over the months.
    typed = distinct_purchases(rows.repartition("month", "customer_id"), rows.columns)
    return typed.select(
        "row_num", "t_dat", "month", "customer_id", "article_id", cur.to_amount(F.col("price")).alias("price"), "product_group_name"
    )


def with_packed_customers(rows: DataFrame) -> DataFrame:
    """Rows whose ``customer_id`` is packed (see :func:`martlet.functions.ids.pack_id`). It is the longest value of a purchase,
    which is shuffled for its article and for its buyer."""
    return rows.withColumn("customer_id", pack_id(F.col("customer_id")))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer: typed age plus the attributes the marts read, copies collapsed."""
    return customers.select(
        "customer_id",
        age_value(F.col("age")).alias("age"),
        "club_member_status",
        "fashion_news_frequency",
        "postal_code",
    ).dropDuplicates(["customer_id"])


def first_readable_day(purchases: DataFrame) -> DataFrame:
    """One row: ``min_date``, the earliest readable purchase day, and ``first_month``."""
    day = dates.parse_day("t_dat")
    return purchases.select(day.alias("d")).agg(F.min("d").alias("min_date")).select(
        "min_date", dates.month_start("min_date").alias("first_month")
    )


def first_month_index(purchases: DataFrame) -> int | None:
    """Month index of the earliest readable purchase day (one small aggregate job)."""
    row = first_readable_day(purchases).first()
    return None if row is None or row["min_date"] is None else dates.to_index(row["min_date"])


def day_bounds(purchases: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest readable purchase day, from one aggregate over the day column."""
    day = dates.parse_day("t_dat")
    row = purchases.select(day.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def last_month_end(purchases: DataFrame) -> dt.date | None:
    """Last day of the latest month holding a readable purchase day."""
    row = purchases.select(F.max(dates.parse_day("t_dat")).alias("d")).first()
    if row is None or row["d"] is None:
        return None
    return dates.month_end(dates.to_index(row["d"]))


def prepare_purchases_in_currencies(
    purchases: DataFrame,
    articles: DataFrame,
    months: Iterable[dt.date] | None,
    currencies: Iterable[str],
) -> DataFrame:
    """As :func:`prepare_purchases` with repaired ids, once per currency in one scan.

    Adds ``dm_currency``; each purchase is read, de-duplicated and joined once, then fanned out
    to one row per currency (a fixed, small factor) with the price converted by that currency's
    rate.
    """
    currencies = [cur.normalize_currency(c) for c in currencies]
    rows = distinct_purchases(
        purchases.where(in_months(months)),
        ["row_num", "t_dat", "customer_id", "article_id", "price", "current_exchange_rate"],
    )
    day = dates.parse_day("t_dat")
    typed = rows.select(
        "row_num",
        day.alias("t_dat"),
        dates.month_start(day).alias("month"),
        "customer_id",
        repair_article_id(F.col("article_id")).alias("article_id"),
        F.col("price").cast("double").alias("raw_price"),
        cur.rate_map(F.col("current_exchange_rate")).alias("rates"),
    )
    groups = articles.select("article_id", "product_group_name")
    return typed.join(groups, "article_id", "left").select(
        "*",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("dm_currency"),
                        cur.to_amount(F.col("raw_price") * cur.rate_for(F.col("rates"), c)).alias("price"),
                    )
                    for c in currencies
                ]
            )
        ).alias("conv"),
    ).select(
        "row_num", "t_dat", "month", "customer_id", "article_id",
        F.col("conv")["price"].alias("price"), "product_group_name", F.col("conv")["dm_currency"].alias("dm_currency"),
    )


def late_row_nums(purchases: DataFrame, partitions: int | None = None) -> DataFrame:
    """The ``row_num`` of every late purchase: its day is earlier than the day of some row with a smaller ``row_num``.

    The running maximum of earlier days is computed over ``row_num`` order without a global window
    (see :mod:`martlet.operators.ordering`), from the row numbers and days alone.
    """
    # Copies share their day, so that neither makes the other late.
    running = running_aggregates(
        purchases.select("row_num", dates.parse_day("t_dat").alias("day")), ["row_num"], {"earlier_max": ("day", "max")},
        inclusive=False, partitions=partitions,
    )
    return running.where(F.col("day") < F.col("earlier_max")).select("row_num").distinct()


def flag_late_rows(purchases: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct purchase rows with ``copies`` (how often each was sent), the parsed ``day`` and ``late`` (see :func:`late_row_nums`)."""
    late = late_row_nums(purchases, partitions).withColumn("late", F.lit(True))
    rows = purchases.groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("day", dates.parse_day("t_dat"))
    return rows.join(late, "row_num", "left").select(*purchases.columns, "copies", "day", F.coalesce("late", F.lit(False)).alias("late"))
