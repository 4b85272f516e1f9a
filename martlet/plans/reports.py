"""Monitoring and summary reports over the purchase history: revenue by product group, age-band
summaries, unknown articles, feed quality, customer lifetime and approximate dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import currency as cur
from martlet.functions import dates
from martlet.functions.ids import repair_article_id
from martlet.operators import loyalty as loy
from martlet.operators.mart import with_buyer_number, with_product_groups
from martlet.operators.purchases import distinct_purchases, flag_late_rows, prepare_purchases, with_packed_customers
from martlet.plans import marts
from martlet.plans.common import DEFAULT_CURRENCY, DEFAULT_LOYALTY_LEVEL, load
from martlet.plans.components import customer_month_spend

# Probabilities reported by the spend quantile dashboard.
SPEND_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def group_month_revenue(purchases: DataFrame, articles: DataFrame, dm_currency: str = "USD") -> DataFrame:
    """Revenue, priced items and distinct buyers per (month, product group) plus a total row per
    month, from one scan.

    Purchases are summed per buyer first; only sums per month and group are shuffled after that."""
    prepared = prepare_purchases(with_packed_customers(purchases), None, None, cur.normalize_currency(dm_currency))
    known = F.col("customer_id").isNotNull().alias("known")
    bought = with_product_groups(
        with_buyer_number(prepared, ["month", "customer_id"]).select("month", "buyer", known, "article_id", "price"), articles
    )
    sums = lambda: [F.sum("revenue").alias("revenue"), F.sum("items").alias("items")]
    per_group = bought.groupBy("month", "buyer", "known", "product_group_name").agg(
        F.sum("price").alias("revenue"), F.count("price").alias("items")
    )
    part = lambda is_total, name: F.struct(F.lit(is_total).alias("is_total"), name.alias("product_group_name"), "revenue", "items")
    per_buyer = per_group.groupBy("month", "buyer", "known").agg(F.collect_list(part(False, F.col("product_group_name"))).alias("parts"), *sums())
    total = F.array(part(True, F.lit(None).cast("string")))
    rows = per_buyer.select("month", "known", F.inline(F.concat("parts", total)))
    return rows.groupBy("month", "product_group_name", "is_total").agg(*sums(), F.count_if("known").alias("buyers"))


def sales_channel_month_summary(purchases: DataFrame, dm_currency: str = "USD") -> DataFrame:
    """Revenue, priced items, rows and distinct buyers per (month, sales channel) in one currency."""
    currency = cur.normalize_currency(dm_currency)
    day = dates.parse_day("t_dat")
    rows = distinct_purchases(
        purchases.where(day.isNotNull()),
        ["row_num", "t_dat", "customer_id", "price", "current_exchange_rate", "sales_channel_id"],
    )
    priced = rows.select(
        dates.month_start(dates.parse_day("t_dat")).alias("month"),
        "sales_channel_id",
        "customer_id",
        cur.converted_price(F.col("price"), F.col("current_exchange_rate"), currency).alias("price"),
    )
    return priced.groupBy("month", "sales_channel_id").agg(
        F.sum("price").alias("revenue"),
        F.count("price").alias("items"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("customer_id").alias("buyers"),
    )


def age_band_month_summary(loyalty_rows: DataFrame) -> DataFrame:
    """Buyers, spend, loyal buyers and offers per (part_date, age band) of loyalty mart rows."""
    return loyalty_rows.groupBy("part_date", "customer_group_by_age").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("transaction_amount").alias("spend"),
        F.count(F.when(F.col("customer_loyalty") == 1, 1)).alias("loyal"),
        F.count(F.when(F.col("offer") == 1, 1)).alias("offers"),
    )


def unknown_article_report(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Per (month, repaired id) with no article: rows and distinct buyers.

    Purchases are counted before the lookup, so the join sees one row per month and id and a hot
    article stays spread over tasks."""
    rows = distinct_purchases(purchases, ["row_num", "t_dat", "customer_id", "article_id"]).select(
        dates.month_start(dates.parse_day("t_dat")).alias("month"),
        "customer_id",
        repair_article_id(F.col("article_id")).alias("article_id_fixed"),
    ).where(F.col("month").isNotNull() & F.col("article_id_fixed").isNotNull())
    counted = rows.groupBy("month", "article_id_fixed").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("buyers")
    )
    known = articles.select(F.col("article_id").alias("article_id_fixed"))
    return counted.join(known, "article_id_fixed", "left_anti").select("month", "article_id_fixed", "rows", "buyers")


def purchase_quality_report(purchases: DataFrame) -> DataFrame:
    """Defect counts per purchase month (null month for unreadable days)."""
    # Only the day, the defects and a hash that tells rows from exact copies are shuffled.
    narrow = purchases.select(
        "row_num", "t_dat",
        F.col("customer_id").isNull().alias("no_customer"),
        F.col("article_id").isNull().alias("no_article"),
        F.col("price").isNull().alias("no_price"),
        cur.rate_map(F.col("current_exchange_rate")).isNull().alias("no_rate"),
        F.xxhash64(*purchases.columns).alias("row_hash"),
    )
    flagged = flag_late_rows(narrow)
    copies = F.col("copies")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("long")

    return flagged.groupBy(dates.month_start("day").alias("month")).agg(
        F.sum(copies).cast("long").alias("rows"),
        F.sum(copies - 1).cast("long").alias("repeats"),
        rows_where(F.col("no_customer")).alias("null_customer"),
        rows_where(F.col("no_article")).alias("null_article"),
        rows_where(F.col("no_price")).alias("null_price"),
        rows_where(F.col("no_rate")).alias("unknown_rate"),
        rows_where(F.col("late")).alias("late"),
    )


def customer_lifetime_summary(purchases: DataFrame, dm_currency: str = "USD") -> DataFrame:
    prepared = prepare_purchases(purchases, None, None, cur.normalize_currency(dm_currency)).where(
        F.col("customer_id").isNotNull()
    )
    months = prepared.groupBy("customer_id", "month").agg(F.sum("price").alias("spend"), F.count("price").alias("items"))
    return loy.with_streaks(months.withColumn("m", dates.month_index("month"))).groupBy("customer_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("month").cast("int").alias("active_months"),
        F.max("streak").alias("longest_streak"),
        F.sum("spend").cast("decimal(38,20)").alias("total_spend"),
        F.sum("items").alias("items"),
    )


def approx_monthly_buyers(purchases: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (partial sketches merged per month)."""
    day = dates.parse_day("t_dat")
    return (
        purchases.where(day.isNotNull())
        .groupBy(dates.month_start(day).alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("long").alias("buyers"))
    )


def approx_spend_quantiles(purchases: DataFrame, dm_currency: str = "USD", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of customer monthly spend per month (rank error about 1/accuracy)."""
    spend = customer_month_spend(purchases, dm_currency).where(F.col("transaction_amount").isNotNull())
    probs = list(SPEND_PROBABILITIES)
    q = spend.groupBy("month").agg(
        F.percentile_approx(F.col("transaction_amount").cast("double"), probs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
    return q.select("month", F.explode(pairs).alias("pv")).select(
        "month", F.col("pv")["p"].alias("p"), F.col("pv")["value"].alias("value")
    )


# ---------------------------------------------------------------------------------------------
# Runnable jobs


def run_group_month_revenue(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY):
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    return group_month_revenue(purchases, articles, dm_currency)


def run_sales_channel_month_summary(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY):
    (purchases,) = load(spark, tables_dir, "purchases")
    return sales_channel_month_summary(purchases, dm_currency)


def run_age_band_month_summary(
    spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY, loyalty_level: int = DEFAULT_LOYALTY_LEVEL
):
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    return age_band_month_summary(marts.loyalty_history(purchases, articles, customers, dm_currency, loyalty_level))


def run_unknown_article_report(spark: SparkSession, tables_dir: str):
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    return unknown_article_report(purchases, articles)


def run_purchase_quality_report(spark: SparkSession, tables_dir: str):
    (purchases,) = load(spark, tables_dir, "purchases")
    return purchase_quality_report(purchases)


def run_customer_lifetime_summary(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY):
    (purchases,) = load(spark, tables_dir, "purchases")
    return customer_lifetime_summary(purchases, dm_currency)


def run_approx_monthly_buyers(spark: SparkSession, tables_dir: str):
    (purchases,) = load(spark, tables_dir, "purchases")
    return approx_monthly_buyers(purchases)


def run_approx_spend_quantiles(spark: SparkSession, tables_dir: str, dm_currency: str = DEFAULT_CURRENCY):
    (purchases,) = load(spark, tables_dir, "purchases")
    return approx_spend_quantiles(purchases, dm_currency)


def daily_exchange_rates(purchases: DataFrame) -> DataFrame:
    """``t_dat, currency, target, rate, rows, deviating``: the rate that most purchases of a day name, how many name any, and
    how many of these another one. Ties go to the smaller rate; each purchase counts once, however often it was sent."""
    sent = purchases.select("row_num", dates.parse_day("t_dat").alias("t_dat"), "currency", "current_exchange_rate").distinct()
    entries = F.map_entries(cur.rate_map(F.col("current_exchange_rate")))
    named = sent.where("t_dat IS NOT NULL").select("t_dat", F.upper(F.trim("currency")).alias("currency"), entries.alias("named"))
    # Names that differ only in the spaces around them are one name, too, and its last value counts.
    later = lambda e, at: F.exists(F.slice("named", at + 2, F.size("named")), lambda other: F.trim(other["key"]) == F.trim(e["key"]))
    rates = named.select("t_dat", "currency", F.inline(F.filter("named", lambda e, at: ~later(e, at)))).where("value IS NOT NULL")
    counts = rates.groupBy("t_dat", "currency", F.trim("key").alias("target"), F.col("value").alias("rate")).agg(F.count("*").alias("n"))
    usual = F.min(F.struct((-F.col("n")).alias("rank"), "rate"))
    return counts.groupBy("t_dat", "currency", "target").agg(usual.alias("usual"), F.sum("n").alias("rows")).select(
        "t_dat", "currency", "target", "usual.rate", "rows", (F.col("rows") + F.col("usual.rank")).alias("deviating")
    )


def run_daily_exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (purchases,) = load(spark, tables_dir, "purchases")
    return daily_exchange_rates(purchases)
