"""Building-block queries of the marts, each usable on its own: streaks, loyalty steps and
changes, month calendars, prepared purchases, per-buyer pieces, customer attributes, price
conversion, id repair and rate-text parsing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.functions import currency as cur
from martlet.functions.customers import age_band, age_value, offer_eligible
from martlet.functions.ids import repair_article_id
from martlet.operators import loyalty as loy
from martlet.operators.mart import buyer_metrics, group_counts
from martlet.operators.purchases import (
    distinct_purchases,
    first_month_index,
    first_readable_day,
    prepare_purchases,
)
from martlet.plans.common import DEFAULT_CURRENCY, DEFAULT_LOYALTY_LEVEL, load, resolve_part_date

# ---------------------------------------------------------------------------------------------
# Streaks and loyalty


def loyalty_streaks(
    purchases: DataFrame, part_date: dt.date | str, loyalty_level: int = 1, first_index: int | None = None
) -> DataFrame:
    """Buyers of the month with capped streak, loyalty flag and the effective level used."""
    day = dates.as_date(part_date)
    if first_index is None:
        first_index = first_month_index(purchases)
    level = loy.effective_level(loyalty_level, dates.to_index(day), first_index)
    return loy.capped_streaks(purchases, day, level)


def loyalty_changes(
    purchases: DataFrame, part_date: dt.date | str, loyalty_level: int = 1, first_index: int | None = None
) -> DataFrame:
    """Customers whose loyalty flag differs between the month before ``part_date`` and its month."""
    day = dates.as_date(part_date)
    if first_index is None:
        first_index = first_month_index(purchases)
    now = loyalty_streaks(purchases, day, loyalty_level, first_index)
    before_day = dates.month_end(dates.to_index(day) - 1)
    if first_index is not None and dates.to_index(before_day) >= first_index:
        before = loyalty_streaks(purchases, before_day, loyalty_level, first_index)
    else:
        before = now.limit(0)
    flags = now.select("customer_id", F.col("customer_loyalty").alias("now")).join(
        before.select("customer_id", F.col("customer_loyalty").alias("before")), "customer_id", "full"
    ).where(F.col("customer_id").isNotNull())
    now_flag, before_flag = F.coalesce("now", F.lit(0)), F.coalesce("before", F.lit(0))
    return flags.where(now_flag != before_flag).select(
        "customer_id",
        F.when((before_flag == 0) & (now_flag == 1), "gained").otherwise("lost").alias("change"),
    )


def streak_history(purchases: DataFrame) -> DataFrame:
    return loy.streak_history(purchases).select("customer_id", "month", "streak")


def previous_month_ends(purchases: DataFrame, part_date: dt.date | str) -> DataFrame:
    """``k``, ``prev_date``: last days of the 1st and 2nd month before, not before the data's first month."""
    day = dates.as_date(part_date)
    first = first_readable_day(purchases)
    target = F.lit(dates.month_bounds(day)[0])
    prev = first.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("k"), "first_month").select(
        F.col("k").cast("int").alias("k"),
        F.last_day(F.add_months(target, -F.col("k"))).alias("prev_date"),
        "first_month",
    )
    return prev.where(F.trunc("prev_date", "month") >= F.col("first_month")).select("k", "prev_date")


def first_purchase_month(purchases: DataFrame) -> DataFrame:
    return first_readable_day(purchases)


# ---------------------------------------------------------------------------------------------
# Prepared purchases and per-buyer pieces


def prepared_purchases(
    purchases: DataFrame, articles: DataFrame, months: Iterable[dt.date], dm_currency: str = "USD"
) -> DataFrame:
    return prepare_purchases(purchases, articles, list(months), cur.normalize_currency(dm_currency)).select(
        "row_num", "t_dat", "customer_id", "article_id", "price", "product_group_name"
    )


def customer_month_spend(purchases: DataFrame, dm_currency: str = "USD") -> DataFrame:
    """Spend, priced items and rows per (month, customer) over the whole history."""
    prepared = prepare_purchases(purchases, None, None, cur.normalize_currency(dm_currency))
    return prepared.groupBy("month", "customer_id").agg(
        F.sum("price").alias("transaction_amount"),
        F.count("price").alias("number_of_articles"),
        F.count(F.lit(1)).alias("rows"),
    )


def product_group_counts(purchases: DataFrame, articles: DataFrame, part_date: dt.date | str) -> DataFrame:
    """Rows per (customer, product group) of the month, sorted for presentation."""
    day = dates.as_date(part_date)
    prepared = prepare_purchases(purchases, articles, [day], None)
    return group_counts(prepared, ["customer_id"]).orderBy(
        F.col("customer_id").asc(), F.col("product_count").desc(), F.col("product_group_name").asc_nulls_last()
    )


def favourite_product_group(purchases: DataFrame, articles: DataFrame, part_date: dt.date | str) -> DataFrame:
    day = dates.as_date(part_date)
    prepared = prepare_purchases(purchases, articles, [day], None)
    return buyer_metrics(prepared, ["month", "customer_id"]).select(
        "customer_id", "most_freq_product_group_name", "number_of_product_groups"
    )


def dearest_article(purchases: DataFrame, part_date: dt.date | str, dm_currency: str = "USD") -> DataFrame:
    day = dates.as_date(part_date)
    prepared = prepare_purchases(purchases, None, [day], cur.normalize_currency(dm_currency))
    return buyer_metrics(prepared, ["month", "customer_id"]).select("customer_id", "most_exp_article_id", "max_price")


# ---------------------------------------------------------------------------------------------
# Customers


def age_bands(customers: DataFrame) -> DataFrame:
    typed = customers.select("customer_id", age_value(F.col("age")).alias("age")).dropDuplicates(["customer_id"])
    return typed.select("customer_id", "age", age_band(F.col("age")).alias("customer_group_by_age"))


def offer_eligibility(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", offer_eligible(F.col("club_member_status"), F.col("fashion_news_frequency")).alias("eligible")
    ).dropDuplicates(["customer_id"])


# ---------------------------------------------------------------------------------------------
# Prices, ids and rate texts


def converted_prices(purchases: DataFrame, dm_currency: str = "USD") -> DataFrame:
    currency = cur.normalize_currency(dm_currency)
    rows = distinct_purchases(purchases, ["row_num", "price", "current_exchange_rate"])
    rate = cur.rate_in_text(F.col("current_exchange_rate"), currency)
    return rows.select(
        "row_num",
        rate.alias("rate"),
        cur.to_amount(F.col("price") * rate).alias("price_converted"),
    )


def repaired_article_ids(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    rows = distinct_purchases(purchases, ["row_num", "article_id"]).withColumn(
        "article_id_fixed", repair_article_id(F.col("article_id"))
    )
    known = articles.select(F.col("article_id").alias("article_id_fixed"), F.lit(True).alias("known"))
    return rows.join(known, "article_id_fixed", "left").select(
        "row_num", "article_id", "article_id_fixed", F.coalesce("known", F.lit(False)).alias("known")
    )


def rate_text_normalize(purchases: DataFrame) -> DataFrame:
    """Each distinct rate text with its normalised form, parsed map and number of rows."""
    counted = (
        purchases.where(F.col("current_exchange_rate").isNotNull())
        .groupBy("current_exchange_rate")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        "current_exchange_rate",
        cur.normalized_rate_text(F.col("current_exchange_rate")).alias("normalized"),
        cur.rate_map(F.col("current_exchange_rate")).alias("rates"),
        "rows",
    )


# ---------------------------------------------------------------------------------------------
# Runnable jobs


def run_loyalty_streaks(spark: SparkSession, tables_dir: str, part_date=None, loyalty_level: int = DEFAULT_LOYALTY_LEVEL):
    (purchases,) = load(spark, tables_dir, "purchases")
    return loyalty_streaks(purchases, resolve_part_date(purchases, part_date), loyalty_level)


def run_loyalty_changes(spark: SparkSession, tables_dir: str, part_date=None, loyalty_level: int = DEFAULT_LOYALTY_LEVEL):
    (purchases,) = load(spark, tables_dir, "purchases")
    return loyalty_changes(purchases, resolve_part_date(purchases, part_date), loyalty_level)


def run_streak_history(spark: SparkSession, tables_dir: str):
    (purchases,) = load(spark, tables_dir, "purchases")
    return streak_history(purchases)


def run_previous_month_ends(spark: SparkSession, tables_dir: str, part_date=None):
    (purchases,) = load(spark, tables_dir, "purchases")
    return previous_month_ends(purchases, resolve_part_date(purchases, part_date))


def run_first_purchase_month(spark: SparkSession, tables_dir: str):
    (purchases,) = load(spark, tables_dir, "purchases")
    return first_purchase_month(purchases)


def run_prepared_purchases(spark: SparkSession, tables_dir: str, months=None, dm_currency: str = DEFAULT_CURRENCY):
    """Default months: the latest month with purchases and the two before it."""
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    if months is None:
        last = dates.to_index(resolve_part_date(purchases, None))
        months = [dates.from_index(i) for i in range(last - 2, last + 1)]
    return prepared_purchases(purchases, articles, [dates.as_date(m) for m in months], dm_currency)


def run_customer_month_spend(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY):
    (purchases,) = load(spark, tables_dir, "purchases")
    return customer_month_spend(purchases, dm_currency)


def run_product_group_counts(spark: SparkSession, tables_dir: str, part_date=None):
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    return product_group_counts(purchases, articles, resolve_part_date(purchases, part_date))


def run_favourite_product_group(spark: SparkSession, tables_dir: str, part_date=None):
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    return favourite_product_group(purchases, articles, resolve_part_date(purchases, part_date))


def run_dearest_article(spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY):
    (purchases,) = load(spark, tables_dir, "purchases")
    return dearest_article(purchases, resolve_part_date(purchases, part_date), dm_currency)


def run_age_bands(spark: SparkSession, tables_dir: str):
    (customers,) = load(spark, tables_dir, "customers")
    return age_bands(customers)


def run_offer_eligibility(spark: SparkSession, tables_dir: str):
    (customers,) = load(spark, tables_dir, "customers")
    return offer_eligibility(customers)


def run_converted_prices(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY):
    (purchases,) = load(spark, tables_dir, "purchases")
    return converted_prices(purchases, dm_currency)


def run_repaired_article_ids(spark: SparkSession, tables_dir: str):
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    return repaired_article_ids(purchases, articles)


def run_rate_text_normalize(spark: SparkSession, tables_dir: str):
    (purchases,) = load(spark, tables_dir, "purchases")
    return rate_text_normalize(purchases)
