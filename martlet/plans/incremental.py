"""Incremental mart runs over a store: backfilling missing months, planning and running the
loyalty chain month by month, and carrying loyalty state forward from a stored mart.

Only the decisions (which months exist, which to build) come back to the driver; they are
bounded by the number of months involved, never by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.functions.currency import normalize_currency
from martlet.operators import loyalty as loy
from martlet.operators.mart import buyer_metrics
from martlet.operators.purchases import first_month_index, first_readable_day, prepare_purchases, with_packed_customers
from martlet.plans import marts
from martlet.plans.common import DEFAULT_CURRENCY, DEFAULT_LOYALTY_LEVEL, load, resolve_part_date
from martlet.plans.components import previous_month_ends
from martlet.sources.store import MartStore
from martlet.sources.workspace import new_run_dir

STATE_COLUMNS = ["customer_id", "customer_loyalty", "loyal_months_nr"]


# ---------------------------------------------------------------------------------------------
# Currency marts: missing months and backfill


def missing_months(purchases: DataFrame, part_date: dt.date | str, dm_currency: str, store: MartStore) -> DataFrame:
    """``prev_date`` of each of the two months before ``part_date``'s month that is not before
    the data's first month and has no stored mart with rows in ``dm_currency``."""
    currency = normalize_currency(dm_currency)
    candidates = previous_month_ends(purchases, part_date)
    stored = store.inventory().where(F.col("mart_currency") == currency).select("mart_month")
    return candidates.join(
        stored, F.date_format("prev_date", "yyyy-MM") == F.col("mart_month"), "left_anti"
    ).select("prev_date")


def currency_mart_backfill(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    part_date: dt.date | str,
    dm_currency: str,
    check_prev_dates: bool,
    store: MartStore,
) -> DataFrame:
    """Build the target month (and, with ``check_prev_dates``, the missing previous months) in one
    job, replace exactly those marts in the store and return their rows."""
    day = dates.as_date(part_date)
    currency = normalize_currency(dm_currency)
    months = [dates.month_bounds(day)[0]]
    if check_prev_dates:
        months += [r["prev_date"] for r in missing_months(purchases, day, currency, store).collect()]
    built = marts.currency_marts(purchases, articles, customers, months, currency)
    names = [m.strftime("%Y-%m") for m in months]
    marts.write_currency_marts(store, built, names, currency)
    return marts.read_currency_marts(store, names, currency)


# ---------------------------------------------------------------------------------------------
# Loyalty chain


def loyalty_chain(part_date: dt.date | str, level: int) -> list[tuple[dt.date, int]]:
    """``(date, chain level)`` oldest first: month-end dates, the target's own date last."""
    day = dates.as_date(part_date)
    m = dates.to_index(day)
    chain = [(dates.month_end(m - level + k), k) for k in range(1, level)]
    return chain + [(day, level)]


def loyalty_chain_plan(
    purchases: DataFrame, part_date: dt.date | str, dm_currency: str, loyalty_level: int, store: MartStore
) -> DataFrame:
    """``part_date, level, build`` for each month of the chain, derived from the data's first
    month and the store's inventory."""
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    day = dates.as_date(part_date)
    currency = normalize_currency(dm_currency)
    target = dates.to_index(day)
    first = first_readable_day(purchases).select(dates.month_index("min_date").alias("m0"))
    eff = F.greatest(F.lit(1), F.least(F.lit(loyalty_level), F.lit(target) - F.coalesce("m0", F.lit(target)) + 1))
    chain = first.select(F.explode(F.sequence(F.lit(1), eff)).alias("level"), eff.alias("eff"))
    month_first = F.add_months(F.lit(dates.month_bounds(day)[0]), F.col("level") - F.col("eff"))
    planned = chain.select(
        F.when(F.col("level") == F.col("eff"), F.lit(day)).otherwise(F.last_day(month_first)).alias("part_date"),
        F.col("level").cast("int").alias("level"),
        (F.col("level") == F.col("eff")).alias("is_target"),
    )
    stored = (
        store.inventory()
        .where(F.col("mart_currency") == currency)
        .select(F.col("mart_date"), F.col("mart_level"), F.lit(True).alias("stored"))
    )
    joined = planned.join(
        stored,
        (F.date_format("part_date", "yyyy-MM-dd") == F.col("mart_date")) & (F.col("level").cast("string") == F.col("mart_level")),
        "left",
    )
    return joined.select(
        "part_date", "level", (F.col("is_target") | F.col("stored").isNull()).alias("build")
    )


def loyalty_month(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    part_date: dt.date,
    dm_currency: str,
    previous: DataFrame | None,
) -> DataFrame:
    """One link of the chain: the month's mart with loyalty stepped from ``previous`` state."""
    currency = normalize_currency(dm_currency)
    prepared = prepare_purchases(with_packed_customers(purchases), None, [part_date], dm_currency=currency)
    metrics = buyer_metrics(prepared, ["month", "customer_id"], articles)
    state = loy.step_loyalty(metrics.select("customer_id"), None if previous is None else with_packed_customers(previous))
    seed = 1 if previous is None else 0
    rows = metrics.join(state, "customer_id", "left").select(
        *metrics.columns,
        F.coalesce("customer_loyalty", F.lit(seed)).alias("customer_loyalty"),
        F.coalesce("loyal_months_nr", F.lit(1)).alias("loyal_months_nr"),
    )
    return marts._loyalty_columns(marts._with_customers(rows, customers), F.lit(part_date.isoformat()), currency)


def loyalty_mart_incremental(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    part_date: dt.date | str,
    dm_currency: str,
    loyalty_level: int,
    store: MartStore,
    force: bool = False,
) -> DataFrame:
    """Build the chain's missing months oldest first (the target always), each from the previous
    chain month's stored state, and return the target month read back from the store.

    A stop leaves the months already written in the store; a restart finds and reuses them. Every month
    is stored under its last day. ``force`` rebuilds all of the chain, as late purchases require.
    """
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    day = dates.as_date(part_date)
    currency = normalize_currency(dm_currency)
    level = loy.effective_level(loyalty_level, dates.to_index(day), first_month_index(purchases))
    chain = loyalty_chain(day, level)
    stored = set() if force else store.stored_keys(mart_currency=currency)
    for i, (month_date, k) in enumerate(chain):
        if k != level and (month_date.isoformat(), currency, str(k)) in stored:
            continue
        previous = None
        if k > 1:
            prev_date, prev_level = chain[i - 1]
            previous = marts.read_loyalty_mart(store, prev_date, currency, prev_level).select(*STATE_COLUMNS)
        month = loyalty_month(purchases, articles, customers, month_date, currency, previous)
        marts.write_loyalty_mart(store, month, dates.month_end(dates.to_index(month_date)), k, currency)
    return marts.read_loyalty_mart(store, dates.month_end(dates.to_index(day)), currency, level)


def stored_loyalty_chain(store: MartStore, purchases: DataFrame, part_date: dt.date | str, dm_currency: str, loyalty_level: int) -> DataFrame:
    """Every stored mart of the chain that ends at ``part_date``: its place in the chain as ``level``, 1 for the oldest, then
    the columns of the loyalty mart."""
    day = dates.as_date(part_date)
    level = loy.effective_level(loyalty_level, dates.to_index(day), first_month_index(purchases))
    chain = [f"{dates.month_end(dates.to_index(d)).isoformat()} {k}" for d, k in loyalty_chain(day, level)]
    rows = store.read().where(F.col("mart_currency") == normalize_currency(dm_currency))
    own = F.concat_ws(" ", "mart_date", "mart_level").isin(chain)
    return rows.where(own).select(F.col("mart_level").cast("int").alias("level"), *marts.LOYALTY_MART_SCHEMA.fieldNames())


def loyalty_step(purchases: DataFrame, part_date: dt.date | str, previous: DataFrame | None) -> DataFrame:
    day = dates.as_date(part_date)
    buyers = loy.buying_months(purchases, [day]).select("customer_id").distinct()
    return loy.step_loyalty(buyers, previous)


# ---------------------------------------------------------------------------------------------
# Runnable jobs (each run uses a fresh store unless one is given)


def mart_store_inventory(store: MartStore) -> DataFrame:
    """Stored marts with their row counts (one row per stored partition holding rows)."""
    return store.inventory()


def run_mart_store_inventory(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY, store_dir: str | None = None):
    """Fill a store with the currency marts of every month, then list what it holds:
    ``mart_month, mart_currency, rows``."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    store = marts.currency_store(spark, store_dir or new_run_dir(spark, "currency_marts"))
    marts.write_currency_marts(store, marts.currency_marts(purchases, articles, customers, None, dm_currency))
    return mart_store_inventory(store)


def run_missing_months(spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY, store_dir: str | None = None):
    (purchases,) = load(spark, tables_dir, "purchases")
    store = marts.currency_store(spark, store_dir or new_run_dir(spark, "currency_marts"))
    return missing_months(purchases, resolve_part_date(purchases, part_date), dm_currency, store)


def run_currency_mart_backfill(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    check_prev_dates: bool = True, store_dir: str | None = None,
):
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    store = marts.currency_store(spark, store_dir or new_run_dir(spark, "currency_marts"))
    day = resolve_part_date(purchases, part_date)
    return currency_mart_backfill(purchases, articles, customers, day, dm_currency, check_prev_dates, store)


def run_loyalty_chain_plan(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL, store_dir: str | None = None,
):
    (purchases,) = load(spark, tables_dir, "purchases")
    store = marts.loyalty_store(spark, store_dir or new_run_dir(spark, "loyalty_marts"))
    return loyalty_chain_plan(purchases, resolve_part_date(purchases, part_date), dm_currency, loyalty_level, store)


def run_loyalty_mart_incremental(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL, store_dir: str | None = None,
):
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    store = marts.loyalty_store(spark, store_dir or new_run_dir(spark, "loyalty_marts"))
    day = resolve_part_date(purchases, part_date)
    return loyalty_mart_incremental(purchases, articles, customers, day, dm_currency, loyalty_level, store)


def run_loyalty_step(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = DEFAULT_CURRENCY,
    loyalty_level: int = DEFAULT_LOYALTY_LEVEL, store_dir: str | None = None,
):
    """Step the month's buyers from the previous chain month's mart, which is built into a store
    first (at chain level ``loyalty_level - 1``) and read back as stored state."""
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day = resolve_part_date(purchases, part_date)
    first_index = first_month_index(purchases)
    target = dates.to_index(day)
    level = loy.effective_level(loyalty_level, target, first_index)
    if level == 1:
        return loyalty_step(purchases, day, None)
    store = marts.loyalty_store(spark, store_dir or new_run_dir(spark, "loyalty_marts"))
    prev_date = dates.month_end(target - 1)
    prev_mart = marts.loyalty_mart(purchases, articles, customers, prev_date, dm_currency, level - 1, first_index)
    marts.write_loyalty_mart(store, prev_mart, prev_date, level - 1)
    state = marts.read_loyalty_mart(store, prev_date, normalize_currency(dm_currency), level - 1).select(*STATE_COLUMNS)
    return loyalty_step(purchases, day, state)


# ---------------------------------------------------------------------------------------------
# Late purchases


def refresh_touched_months(
    store: MartStore,
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    new_rows: DataFrame,
    dm_currency: str,
) -> DataFrame:
    """Rebuild exactly the stored currency marts of the months ``new_rows`` touch (rows with a
    readable day), from ``purchases`` (which already holds the new rows), leaving every other
    month alone. Returns ``month, rows``: each rebuilt month with its mart's row count."""
    currency = normalize_currency(dm_currency)
    day = dates.parse_day("t_dat")
    touched = [
        r[0] for r in new_rows.where(day.isNotNull()).select(dates.month_start(day)).distinct().collect()
    ]
    if not touched:
        return store.spark.createDataFrame([], "month date, rows bigint")
    marts.write_currency_marts(
        store, marts.currency_marts(purchases, articles, customers, touched, currency),
        [m.strftime("%Y-%m") for m in touched], currency,
    )
    rebuilt = marts.read_currency_marts(store, [m.strftime("%Y-%m") for m in touched], currency)
    return rebuilt.groupBy(F.to_date(F.concat("part_date", F.lit("-01"))).alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
