"""Monthly customer marts: plain, in a chosen currency, with loyalty, over many months at once.

Every mart is one row per buyer (and month): spend, item count, distinct product groups, dearest
article and age band. The plan is always the same shape: prepare purchases (month filter pushed
to the scan, price converted, ids repaired, re-sent copies removed), metrics per buyer, for which
product groups are looked up, then a join with the de-duplicated customer dimension. Prepared
purchases lie by month and customer, so only that lookup shuffles them again, without the customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import dates
from martlet.functions.currency import MART_CURRENCIES, normalize_currency
from martlet.functions.customers import age_band, offer_eligible
from martlet.functions.ids import unpack_id
from martlet.operators import loyalty as loy
from martlet.operators.mart import buyer_metrics
from martlet.operators.purchases import (
    customer_dimension,
    first_month_index,
    prepare_purchases,
    prepare_purchases_in_currencies,
    with_packed_customers,
)
from martlet.plans.common import (
    DEFAULT_CURRENCY,
    DEFAULT_LOYALTY_LEVEL,
    load,
    resolve_part_date,
    resolve_part_date_and_first_month,
)
from martlet.sources.csv import read_csv, write_csv
from martlet.sources.store import MartStore
from martlet.sources.workspace import new_run_dir

AMOUNT = T.DecimalType(38, 20)

MONTHLY_MART_SCHEMA = T.StructType(
    [
        T.StructField("part_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_group_by_age", T.StringType()),
        T.StructField("transaction_amount", AMOUNT),
        T.StructField("most_exp_article_id", T.StringType()),
        T.StructField("number_of_articles", T.LongType()),
        T.StructField("number_of_product_groups", T.LongType()),
    ]
)

CURRENCY_MART_SCHEMA = T.StructType(
    list(MONTHLY_MART_SCHEMA.fields) + [T.StructField("dm_currency", T.StringType())]
)

LOYALTY_MART_SCHEMA = T.StructType(
    [
        T.StructField("part_date", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_group_by_age", T.StringType()),
        T.StructField("transaction_amount", AMOUNT),
        T.StructField("dm_currency", T.StringType()),
        T.StructField("most_exp_article_id", T.StringType()),
        T.StructField("number_of_articles", T.LongType()),
        T.StructField("number_of_product_groups", T.LongType()),
        T.StructField("most_freq_product_group_name", T.StringType()),
        T.StructField("loyal_months_nr", T.IntegerType()),
        T.StructField("customer_loyalty", T.IntegerType()),
        T.StructField("offer", T.IntegerType()),
    ]
)

CURRENCY_STORE_KEYS = ["mart_month", "mart_currency"]
LOYALTY_STORE_KEYS = ["mart_date", "mart_currency", "mart_level"]


def _with_customers(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach age band and offer attributes to metrics of packed customers; buyers unknown to the dimension stay (band 'A')."""
    dim = customer_dimension(with_packed_customers(customers))
    return metrics.join(dim, "customer_id", "left").withColumn(
        "customer_group_by_age", age_band(F.col("age"))
    )


def _monthly_columns(df: DataFrame, part_date: F.Column, *extra: str) -> DataFrame:
    return df.select(
        part_date.alias("part_date"),
        unpack_id(F.col("customer_id")).alias("customer_id"),
        "customer_group_by_age",
        "transaction_amount",
        "most_exp_article_id",
        "number_of_articles",
        "number_of_product_groups",
        *extra,
    )


def monthly_mart(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame, part_date: dt.date | str
) -> DataFrame:
    """Buyers of ``part_date``'s month with prices and article ids as given (no conversion, no
    id repair). ``part_date`` of the output is the month as ``yyyy-MM``."""
    day = dates.as_date(part_date)
    prepared = prepare_purchases(with_packed_customers(purchases), None, [day], dm_currency=None, repair_ids=False)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    return _monthly_columns(_with_customers(metrics, customers), F.lit(day.strftime("%Y-%m")))


def currency_marts(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    months: Iterable[dt.date] | None,
    dm_currency: str = "USD",
) -> DataFrame:
    """Currency marts of several months in one job (all readable months when ``months`` is None),
    keyed by (part_date ``yyyy-MM``, customer_id)."""
    currency = normalize_currency(dm_currency)
    prepared = prepare_purchases(with_packed_customers(purchases), None, months, dm_currency=currency)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    rows = _with_customers(metrics, customers)
    return _monthly_columns(rows, dates.month_label("month")).withColumn("dm_currency", F.lit(currency))


def currency_mart(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    part_date: dt.date | str,
    dm_currency: str = "USD",
) -> DataFrame:
    """Monthly mart with prices converted to ``dm_currency`` and article ids repaired."""
    day = dates.as_date(part_date)
    currency = normalize_currency(dm_currency)
    prepared = prepare_purchases(with_packed_customers(purchases), None, [day], dm_currency=currency)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    rows = _with_customers(metrics, customers)
    return _monthly_columns(rows, F.lit(day.strftime("%Y-%m"))).withColumn("dm_currency", F.lit(currency))


def mart_all_currencies(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame, part_date: dt.date | str
) -> DataFrame:
    """The currency mart of one month in every mart currency, from a single scan."""
    day = dates.as_date(part_date)
    prepared = prepare_purchases_in_currencies(with_packed_customers(purchases), articles, [day], MART_CURRENCIES)
    metrics = buyer_metrics(prepared, ["dm_currency", "customer_id"])
    rows = _with_customers(metrics, customers)
    return _monthly_columns(rows, F.lit(day.strftime("%Y-%m")), "dm_currency")


def _loyalty_columns(rows: DataFrame, part_date: F.Column, currency: str, *extra: str) -> DataFrame:
    offer = F.when(
        (F.col("customer_loyalty") == 1)
        & offer_eligible(F.col("club_member_status"), F.col("fashion_news_frequency")),
        1,
    ).otherwise(0)
    return rows.select(
        part_date.alias("part_date"),
        unpack_id(F.col("customer_id")).alias("customer_id"),
        "customer_group_by_age",
        "transaction_amount",
        F.lit(currency).alias("dm_currency"),
        "most_exp_article_id",
        "number_of_articles",
        "number_of_product_groups",
        "most_freq_product_group_name",
        F.col("loyal_months_nr").cast("int").alias("loyal_months_nr"),
        F.col("customer_loyalty").cast("int").alias("customer_loyalty"),
        offer.cast("int").alias("offer"),
        *extra,
    )


def loyalty_mart(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    part_date: dt.date | str,
    dm_currency: str = "USD",
    loyalty_level: int = 1,
    first_index: int | None = None,
) -> DataFrame:
    """The twelve-column loyalty mart for ``part_date``'s month.

    ``first_index`` is the month index of the earliest readable purchase day; it is computed
    (one small aggregate) when not given. The streak comes from distinct buying months in the
    effective window, never from a month-by-month chain.
    """
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    day = dates.as_date(part_date)
    currency = normalize_currency(dm_currency)
    if first_index is None:
        first_index = first_month_index(purchases)
    level = loy.effective_level(loyalty_level, dates.to_index(day), first_index)
    prepared = prepare_purchases(with_packed_customers(purchases), None, [day], dm_currency=currency)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    streaks = loy.capped_streaks(with_packed_customers(purchases), day, level).drop("effective_level")
    with_streaks = metrics.join(streaks, "customer_id", "left").select(
        *[c for c in metrics.columns],
        F.coalesce("loyal_months_nr", F.lit(1)).alias("loyal_months_nr"),
        F.coalesce("customer_loyalty", F.lit(1 if level == 1 else 0)).alias("customer_loyalty"),
    )
    rows = _with_customers(with_streaks, customers)
    return _loyalty_columns(rows, F.lit(day.isoformat()), currency)


def loyalty_mart_levels(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    part_date: dt.date | str,
    dm_currency: str = "USD",
    levels: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
    first_index: int | None = None,
) -> DataFrame:
    """The loyalty mart of one month at several loyalty levels from one scan, with a
    ``loyalty_level`` column: metrics are computed once and the streak once, capped at the
    largest effective level, then fanned out per level (a fixed, small factor)."""
    if not levels or min(levels) < 1:
        raise ValueError("loyalty levels must be at least 1")
    day = dates.as_date(part_date)
    currency = normalize_currency(dm_currency)
    if first_index is None:
        first_index = first_month_index(purchases)
    target = dates.to_index(day)
    effective = {lvl: loy.effective_level(lvl, target, first_index) for lvl in levels}
    prepared = prepare_purchases(with_packed_customers(purchases), None, [day], dm_currency=currency)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    streaks = loy.capped_streaks(with_packed_customers(purchases), day, max(effective.values())).select(
        "customer_id", F.col("loyal_months_nr").alias("streak")
    )
    per_level = F.explode(
        F.array(*[F.struct(F.lit(lvl).alias("level"), F.lit(eff).alias("eff")) for lvl, eff in sorted(effective.items())])
    )
    fanned = (
        metrics.join(streaks, "customer_id", "left")
        .withColumn("streak", F.coalesce("streak", F.lit(1)))
        .select("*", per_level.alias("lv"))
        .select(
            *metrics.columns,
            F.col("lv")["level"].alias("loyalty_level"),
            F.least("streak", F.col("lv")["eff"]).alias("loyal_months_nr"),
            (F.col("streak") >= F.col("lv")["eff"]).cast("int").alias("customer_loyalty"),
        )
    )
    rows = _with_customers(fanned, customers)
    return _loyalty_columns(rows, F.lit(day.isoformat()), currency, "loyalty_level")


def loyalty_history(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    dm_currency: str = "USD",
    loyalty_level: int = 1,
    first_index: int | None = None,
) -> DataFrame:
    """The loyalty mart of every month with purchases, in one job, ``part_date`` = month end.

    Uncapped streaks come from the metrics, which hold one row per month and customer, so the
    purchases are read once; each month's cap is its own effective level.
    """
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    currency = normalize_currency(dm_currency)
    if first_index is None:
        first_index = first_month_index(purchases)
    prepared = prepare_purchases(with_packed_customers(purchases), None, None, dm_currency=currency)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    streaks = loy.with_streaks(metrics.withColumn("m", dates.month_index("month")))
    rows = _with_customers(loy.loyalty_from_streaks(streaks, loyalty_level, first_index), customers)
    return _loyalty_columns(rows, F.date_format(F.last_day("month"), "yyyy-MM-dd"), currency)


def offer_list(loyalty_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers whose loyalty mart row carries an offer, with their postal code."""
    postal = customers.select("customer_id", "postal_code").dropDuplicates(["customer_id"])
    return (
        loyalty_rows.where(F.col("offer") == 1)
        .join(postal, "customer_id", "left")
        .select(
            "customer_id",
            "transaction_amount",
            "most_freq_product_group_name",
            "loyal_months_nr",
            "postal_code",
        )
    )


# ---------------------------------------------------------------------------------------------
# Stores


def currency_store(spark: SparkSession, root: str, fmt: str = "parquet") -> MartStore:
    """Store of currency marts partitioned by month (``yyyy-MM``) and currency."""
    return MartStore(spark, root, CURRENCY_MART_SCHEMA, CURRENCY_STORE_KEYS, fmt)


def loyalty_store(spark: SparkSession, root: str, fmt: str = "parquet") -> MartStore:
    """Store of loyalty marts partitioned by date (``yyyy-MM-dd``), currency and chain level."""
    return MartStore(spark, root, LOYALTY_MART_SCHEMA, LOYALTY_STORE_KEYS, fmt)


def write_currency_marts(
    store: MartStore, marts: DataFrame, months: Iterable[str] | None = (), currency: str | None = None
) -> None:
    """Store the marts under their month and currency. The named ``months`` (None: all stored ones) of
    ``currency`` are replaced even where the new marts hold no rows for them."""
    replaced = store.stored_keys(mart_currency=currency) if months is None else [(m, currency) for m in months]
    store.write(
        marts.withColumn("mart_month", F.col("part_date")).withColumn("mart_currency", F.col("dm_currency")),
        replaced=replaced,
    )


def read_currency_marts(store: MartStore, months: Iterable[str] | None, currency: str) -> DataFrame:
    rows = store.read().where(F.col("mart_currency") == currency)
    if months is not None:
        rows = rows.where(F.col("mart_month").isin(list(months)))
    return rows.select(*CURRENCY_MART_SCHEMA.fieldNames())


def write_loyalty_mart(
    store: MartStore, mart: DataFrame, mart_date: dt.date, level: int, currency: str | None = None
) -> None:
    """Store a mart under its date, currency and level; with ``currency`` given, an empty one too replaces the stored rows."""
    store.write(
        mart.withColumn("mart_date", F.lit(mart_date.isoformat()))
        .withColumn("mart_currency", F.col("dm_currency"))
        .withColumn("mart_level", F.lit(str(level))),
        replaced=[(mart_date.isoformat(), currency, str(level))] if currency else (),
    )


def read_loyalty_mart(store: MartStore, mart_date: dt.date, currency: str, level: int) -> DataFrame:
    return (
        store.read()
        .where(
            (F.col("mart_date") == mart_date.isoformat())
            & (F.col("mart_currency") == currency)
            & (F.col("mart_level") == str(level))
        )
        .select(*LOYALTY_MART_SCHEMA.fieldNames())
    )


# ---------------------------------------------------------------------------------------------
# Runnable jobs over a folder of raw tables


def run_monthly_mart(spark: SparkSession, tables_dir: str, part_date=None, output_dir: str | None = None) -> DataFrame:
    """Build the plain monthly mart, write it as a headed CSV folder (replacing it) and return it."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day = resolve_part_date(purchases, part_date)
    out = output_dir or f"{new_run_dir(spark, 'monthly_mart')}/{day:%Y-%m}"
    write_csv(monthly_mart(purchases, articles, customers, day), out)
    return read_csv(spark, out, MONTHLY_MART_SCHEMA)


def run_currency_mart(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    store_dir: str | None = None,
) -> DataFrame:
    """Build one month's currency mart, store it under its month and currency, return it."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day = resolve_part_date(purchases, part_date)
    currency = normalize_currency(dm_currency)
    store = currency_store(spark, store_dir or new_run_dir(spark, "currency_marts"))
    write_currency_marts(
        store, currency_mart(purchases, articles, customers, day, currency), [day.strftime("%Y-%m")], currency
    )
    return read_currency_marts(store, [day.strftime("%Y-%m")], currency)


def run_currency_mart_history(
    spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY, store_dir: str | None = None
) -> DataFrame:
    """Currency marts of every month in one job, written to a store partitioned by month and currency."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    currency = normalize_currency(dm_currency)
    store = currency_store(spark, store_dir or new_run_dir(spark, "currency_marts"))
    write_currency_marts(store, currency_marts(purchases, articles, customers, None, currency), None, currency)
    return read_currency_marts(store, None, currency)


def run_mart_all_currencies(spark: SparkSession, tables_dir: str, part_date=None) -> DataFrame:
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day = resolve_part_date(purchases, part_date)
    return mart_all_currencies(purchases, articles, customers, day)


def run_loyalty_mart(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL, store_dir: str | None = None,
) -> DataFrame:
    """Build the loyalty mart, store it under its date, currency and level, and return it."""
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day, first_index = resolve_part_date_and_first_month(purchases, part_date)
    currency = normalize_currency(dm_currency)
    store = loyalty_store(spark, store_dir or new_run_dir(spark, "loyalty_marts"))
    mart = loyalty_mart(purchases, articles, customers, day, currency, loyalty_level, first_index)
    write_loyalty_mart(store, mart, day, loyalty_level, currency)
    return read_loyalty_mart(store, day, currency, loyalty_level)


def run_loyalty_history(
    spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL, store_dir: str | None = None,
) -> DataFrame:
    """Loyalty marts of every month, each stored under its month-end date, currency and level."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    currency = normalize_currency(dm_currency)
    store = loyalty_store(spark, store_dir or new_run_dir(spark, "loyalty_marts"))
    history = loyalty_history(purchases, articles, customers, currency, loyalty_level)
    month_ends = F.last_day(F.to_date("mart_date")) == F.to_date("mart_date")
    own = (F.col("mart_currency") == currency) & (F.col("mart_level") == str(loyalty_level)) & month_ends
    stored = store.inventory().where(own).select(*store.partition_cols).collect()
    store.write(
        history.withColumn("mart_date", F.col("part_date"))
        .withColumn("mart_currency", F.col("dm_currency"))
        .withColumn("mart_level", F.lit(str(loyalty_level))),
        replaced=[tuple(r) for r in stored],
    )
    return store.read().where(own).select(*LOYALTY_MART_SCHEMA.fieldNames())


def run_loyalty_mart_levels(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    levels: tuple[int, ...] = (1, 2, 3, 4, 5, 6),
) -> DataFrame:
    """One month's loyalty mart at loyalty levels 1 to 6, for choosing the offer threshold."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day, first_index = resolve_part_date_and_first_month(purchases, part_date)
    return loyalty_mart_levels(purchases, articles, customers, day, dm_currency, levels, first_index)


def run_offer_list(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL,
) -> DataFrame:
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day, first_index = resolve_part_date_and_first_month(purchases, part_date)
    mart = loyalty_mart(purchases, articles, customers, day, dm_currency, loyalty_level, first_index)
    return offer_list(mart, customers)
