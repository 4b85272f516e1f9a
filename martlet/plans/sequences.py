"""Orders in which customers come to buy from product groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.functions.ids import repair_article_id
from martlet.plans.common import load
from martlet.sources.workspace import ensure_checkpoint_dir


def purchase_sequences(purchases: DataFrame, articles: DataFrame, one_in: int = 5) -> DataFrame:
    """``sequence, customers, share``: two or more product groups that one in ``one_in`` customers bought from on days that
    follow one another in this order, whatever they bought in between.

    Sequences grow by one group per round: only those whose first and last parts are frequent can be. How many that are
    depends on ``one_in``, not on the number of customers, so each round sends them to the customers and stores only counts.
    A customer is one row of days per group."""
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    days = purchases.select("customer_id", dates.parse_day("t_dat").alias("day"), repair_article_id(F.col("article_id")).alias("article_id"))
    bought = (
        days.dropna().join(articles.select("article_id", F.col("product_group_name").alias("group")), "article_id")
        .where("`group` IS NOT NULL").groupBy("customer_id", "group").agg(F.sort_array(F.collect_set("day")).alias("days"))
    )
    history = bought.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("group", "days"))).alias("bought"))
    history = history.select("bought").checkpoint()
    total = history.count()
    frequent = F.col("customers") * one_in >= total
    customers = F.count("*").alias("customers")
    # The earliest day on which the sequence can end leaves most days for what follows.
    later = lambda day, group: F.get(F.filter(F.try_element_at("bought", group), lambda d: d > day), F.lit(0))
    end = F.aggregate("sequence", F.lit("0001-01-01").cast("date") - 1, later)
    counts = history.select(F.explode(F.map_keys("bought")).alias("group")).groupBy(F.array("group").alias("sequence")).agg(customers)
    counts = counts.where(frequent).checkpoint()
    found = spark.createDataFrame([], "sequence array<string>, customers bigint")
    while not counts.isEmpty():
        shared = F.size("sequence") - 1
        heads = counts.select("sequence", F.slice("sequence", F.lit(2), shared).alias("middle"))
        tails = counts.select(F.slice("sequence", F.lit(1), shared).alias("middle"), F.element_at("sequence", -1).alias("last"))
        # Each sequence with the groups that may follow it, so that a customer looks for its end once.
        candidates = heads.join(tails, "middle").groupBy("sequence").agg(F.collect_list("last").alias("last"))
        ends = history.crossJoin(F.broadcast(candidates)).select("bought", "sequence", "last", end.alias("end"))
        goes_on = lambda group: F.array_max(F.try_element_at("bought", group)) > F.col("end")
        followed = ends.select("sequence", F.explode(F.filter("last", goes_on)).alias("last"))
        counts = followed.groupBy(F.concat("sequence", F.array("last")).alias("sequence")).agg(customers).where(frequent).checkpoint()
        found = found.union(counts)
    return found.select("sequence", "customers", (F.col("customers") / total).alias("share"))


def run_purchase_sequences(spark: SparkSession, tables_dir: str, one_in: int = 5) -> DataFrame:
    purchases, articles = load(spark, tables_dir, "purchases", "articles")
    return purchase_sequences(purchases, articles, one_in)
