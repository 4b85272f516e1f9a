"""Reports that follow customers over time: what happens after an offer, how long new buyers stay,
how age bands develop, and who is likely to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import currency as cur
from martlet.functions import dates
from martlet.functions.customers import age_band
from martlet.operators.purchases import customer_dimension, last_month_end, prepare_purchases
from martlet.plans import marts
from martlet.plans.common import DEFAULT_LOYALTY_LEVEL, load, resolve_part_date

# Months whose known buyers the purchase chances are learned from, and the longest history looked at.
LEARNED_MONTHS = 6
HISTORY_MONTHS = 12


def offer_follow_up(loyalty_rows: DataFrame, last_month: dt.date | None) -> DataFrame:
    """Per month before ``last_month`` and group (offer, loyal, other): how many of its customers
    bought again in the next month, and for how much.

    A customer has one loyalty row per month, so looking one row ahead needs no second history."""
    ahead = Window.partitionBy("customer_id").orderBy("month")
    month = dates.month_index(F.to_date("part_date"))
    rows = (
        loyalty_rows.where(F.col("customer_id").isNotNull())
        .select("part_date", "customer_id", month.alias("month"), "transaction_amount", "customer_loyalty", "offer")
        .withColumn("returned", F.coalesce(F.lead("month").over(ahead) == F.col("month") + 1, F.lit(False)))
        .withColumn("next_amount", F.lead("transaction_amount").over(ahead))
        .where(F.col("month") < (dates.to_index(last_month) if last_month else 0))
    )
    group = F.when(F.col("offer") == 1, "offer").when(F.col("customer_loyalty") == 1, "loyal").otherwise("other")
    return rows.groupBy("part_date", group.alias("customer_group")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("returned").alias("returned"),
        (F.count_if("returned") / F.count(F.lit(1))).alias("return_share"),
        F.sum(F.when(F.col("returned"), F.col("next_amount"))).cast("decimal(38,20)").alias("next_spend"),
    )


def buyer_cohorts(purchases: DataFrame, dm_currency: str = "USD") -> DataFrame:
    """Per month of first purchase and each month since: buyers, their share and their spend.

    Months in which nobody of a cohort bought are listed too, up to the last month with a purchase."""
    known = purchases.where(F.col("customer_id").isNotNull())
    last = last_month_end(known)
    months = prepare_purchases(known, None, None, cur.normalize_currency(dm_currency)).groupBy("customer_id", "month").agg(
        F.sum("price").alias("spend")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (dates.month_index("month") - dates.month_index("cohort")).cast("int")
    seen = months.withColumn("cohort", first).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("spend").alias("spend")
    )
    # One entry per month of the calendar, so a cohort's map stays small.
    entry = F.struct("months_since", F.struct("buyers", "spend"))
    cohorts = seen.groupBy("cohort").agg(F.map_from_entries(F.collect_list(entry)).alias("seen"))
    span = F.lit(dates.to_index(last) if last else 0) - dates.month_index("cohort")
    size, found = F.col("seen")[F.lit(0)]["buyers"], F.try_element_at("seen", F.col("months_since"))
    buyers = F.coalesce(found["buyers"], F.lit(0).cast("long"))
    return cohorts.select("cohort", "seen", F.explode(F.sequence(F.lit(0), span.cast("int"))).alias("months_since")).select(
        "cohort", "months_since", size.alias("cohort_size"), buyers.alias("buyers"), (buyers / size).alias("retention"),
        found["spend"].cast("decimal(38,20)").alias("spend"),
    )


def customer_age_band_history(purchases: DataFrame, customers: DataFrame, dm_currency: str = "USD") -> DataFrame:
    """Distinct buyers and spend per age band and year, and over all years (``year`` null)."""
    yearly = prepare_purchases(purchases, None, None, cur.normalize_currency(dm_currency)).groupBy(
        "customer_id", F.year("t_dat").alias("year")
    ).agg(F.sum("price").alias("spend"))
    rows = yearly.join(customer_dimension(customers), "customer_id", "left").select(
        "customer_id", "year", "spend", age_band(F.col("age")).alias("customer_group_by_age")
    )
    levels = [["customer_group_by_age", "year"], ["customer_group_by_age"]]
    return rows.groupingSets(levels, "customer_group_by_age", "year").agg(
        F.countDistinct("customer_id").alias("buyers"), F.sum("spend").cast("decimal(38,20)").alias("spend")
    )


def next_month_buyers(purchases: DataFrame, part_date: dt.date | str) -> DataFrame:
    """The chance that each customer known before ``part_date``'s month buys in it.

    Customers are grouped by the months since their last purchase and by how many of the last
    twelve months they bought in. The chance of a group is the share of such customers who bought
    in the months before, moved slightly towards one half where few are known."""
    first, _ = dates.month_bounds(dates.as_date(part_date))
    target, day = dates.to_index(first), dates.parse_day("t_dat")
    histories = (
        purchases.where((day < F.lit(first)) & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.collect_set(dates.month_index(day)).alias("months"))
    )
    cases = (
        histories.select("customer_id", "months", F.explode(F.sequence(F.lit(target - LEARNED_MONTHS), F.lit(target))).alias("at"))
        .withColumn("past", F.filter("months", lambda m: m < F.col("at")))
        .where(F.size("past") > 0)
        .select(
            "customer_id", "at", F.array_contains("months", F.col("at")).alias("bought"),
            F.least(F.col("at") - F.array_max("past"), F.lit(HISTORY_MONTHS)).alias("since"),
            F.size(F.filter("past", lambda m: m >= F.col("at") - HISTORY_MONTHS)).alias("active"),
        )
    )
    chances = cases.where(F.col("at") < target).groupBy("since", "active").agg(
        ((F.count_if("bought") + 0.5) / (F.count(F.lit(1)) + 1)).alias("chance")
    )
    return cases.where(F.col("at") == target).join(chances, ["since", "active"], "left").select(
        "customer_id", F.coalesce("chance", F.lit(0.5)).alias("probability")
    )


# ---------------------------------------------------------------------------------------------
# Runnable jobs


def run_offer_follow_up(
    spark: SparkSession, tables_dir: str, dm_currency: str = "USD", loyalty_level: int = DEFAULT_LOYALTY_LEVEL
):
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    history = marts.loyalty_history(purchases, articles, customers, dm_currency, loyalty_level)
    return offer_follow_up(history, last_month_end(purchases))


def run_buyer_cohorts(spark: SparkSession, tables_dir: str, dm_currency: str = "USD"):
    (purchases,) = load(spark, tables_dir, "purchases")
    return buyer_cohorts(purchases, dm_currency)


def run_customer_age_band_history(spark: SparkSession, tables_dir: str, dm_currency: str = "USD"):
    purchases, customers = load(spark, tables_dir, "purchases", "customers")
    return customer_age_band_history(purchases, customers, dm_currency)


def run_next_month_buyers(spark: SparkSession, tables_dir: str, part_date=None):
    (purchases,) = load(spark, tables_dir, "purchases")
    return next_month_buyers(purchases, resolve_part_date(purchases, part_date))
