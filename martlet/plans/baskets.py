"""Articles that customers buy together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.functions.ids import repair_article_id, unpack_id
from martlet.operators.purchases import with_packed_customers
from martlet.plans.common import load, resolve_part_date
from martlet.plans.marts import loyalty_mart
from martlet.sources.workspace import ensure_checkpoint_dir, new_run_dir


def articles_bought_together(purchases: DataFrame, one_in: int = 2000) -> DataFrame:
    """Pairs of articles found together in at least one of ``one_in`` baskets, with their lift.

    A basket is what one customer bought on one day. An article rarer than that cannot be part of
    such a pair, so only frequent articles are paired: their number depends on ``one_in`` and the
    size of baskets, not on the number of purchases."""
    ensure_checkpoint_dir(purchases.sparkSession)
    items = (
        with_packed_customers(purchases)
        .select("customer_id", dates.parse_day("t_dat").alias("day"), repair_article_id(F.col("article_id")).alias("article"))
        .dropna().repartition("customer_id", "day").distinct().checkpoint()
    )
    total = items.select("customer_id", "day").distinct().count()
    often = lambda baskets: F.col(baskets) * one_in >= total
    frequent = items.groupBy("article").agg(F.count(F.lit(1)).alias("baskets")).where(often("baskets"))
    baskets = items.join(frequent, "article", "left_semi").groupBy("customer_id", "day").agg(
        F.sort_array(F.collect_list("article")).alias("articles")
    )
    later = F.slice("articles", F.col("at") + 2, F.size("articles"))
    pairs = (
        baskets.select("articles", F.posexplode("articles").alias("at", "article_a"))
        .select("article_a", F.explode(later).alias("article_b"))
        .groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("baskets_both")).where(often("baskets_both"))
    )
    lift = F.col("baskets_both").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (
        pairs.join(frequent.toDF("article_a", "baskets_a"), "article_a").join(frequent.toDF("article_b", "baskets_b"), "article_b")
        .select("article_a", "article_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))
    )


def run_articles_bought_together(spark: SparkSession, tables_dir: str, one_in: int = 2000):
    (purchases,) = load(spark, tables_dir, "purchases")
    return articles_bought_together(purchases, one_in)


def article_communities(links: DataFrame, most_rounds: int = 40, patience: int = 4) -> DataFrame:
    """``article_id, community``: articles grouped so that ``links`` (article_a, article_b, baskets_both) lie within groups
    more than chance would have it; a group is named by its smallest article.

    Every article starts alone. Round after round, about half of those that would gain from it move to the group of a linked
    article that raises modularity most. Rounds end when nobody gains, or when ``patience`` rounds in a row gained nothing."""
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "communities")
    one_way = links.select(F.col("article_a").alias("node"), F.col("article_b").alias("other"), F.col("baskets_both").cast("double").alias("weight"))
    edges = one_way.union(one_way.select("other", "node", "weight")).checkpoint()
    groups = edges.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("community", F.col("node")).checkpoint()
    double = groups.agg(F.sum("degree")).first()[0] or 1.0
    best, most, since = groups, -1.0, 0
    for number in range(most_rounds):
        totals = groups.groupBy("community").agg(F.sum("degree").alias("total"))
        placed = groups.join(totals.withColumnRenamed("total", "own_total"), "community").withColumnRenamed("community", "own")
        near = edges.join(groups.select(F.col("node").alias("other"), "community"), "other").groupBy("node", "community").agg(F.sum("weight").alias("inside"))
        stays = F.col("community") == F.col("own")
        # What the links to a group exceed those that chance would give, the article itself left out.
        excess = F.col("inside") - F.col("degree") * (F.col("total") - F.when(stays, F.col("degree")).otherwise(0)) / double
        options = near.join(totals, "community").join(placed, "node").withColumn("excess", excess)
        alone = -F.col("degree") * (F.col("own_total") - F.col("degree")) / double
        choices = options.groupBy("node", "own", "degree", "own_total").agg(
            F.min(F.struct((-F.col("excess")).alias("rank"), "community")).alias("to"),
            F.max(F.when(stays, F.col("excess"))).alias("now"), F.max(F.when(stays, F.col("inside"))).alias("inside"),
        ).withColumn("gains", -F.col("to.rank") > F.coalesce("now", alone) + 1e-9)
        # Written and read, a round leaves nothing behind in the plan of the next one.
        choices.write.parquet(f"{folder}/{number}")
        choices = spark.read.schema(choices.schema).parquet(f"{folder}/{number}")
        state = choices.agg(F.count_if("gains").alias("movers"), F.sum("inside").alias("inside"), F.sum(F.col("degree") * F.col("own_total")).alias("chance")).first()
        quality = (state.inside or 0.0) / double - (state.chance or 0.0) / double**2
        best, most, since = (groups, quality, 0) if quality > most + 1e-6 else (best, most, since + 1)
        if not state.movers or since > patience:
            break
        moves = F.col("gains") & (F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 0)
        groups = choices.select("node", "degree", F.when(moves, F.col("to.community")).otherwise(F.col("own")).alias("community"))
    names = best.groupBy("community").agg(F.min("node").alias("name"))
    return best.join(names, "community").select(F.col("node").alias("article_id"), F.col("name").alias("community"))


def run_article_communities(spark: SparkSession, tables_dir: str, one_in: int = 2000):
    """Ranges of articles that customers buy together."""
    (purchases,) = load(spark, tables_dir, "purchases")
    return article_communities(articles_bought_together(purchases, one_in))


def offer_suggestions(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame, part_date: dt.date | str, dm_currency: str = "USD",
    loyalty_level: int = 1, one_in: int = 2000, k: int = 5,
) -> DataFrame:
    """``customer_id, rank, article_id, score``: up to ``k`` articles to suggest to each customer with an offer for the month.

    Suggested is what others bought in one basket with an article that the customer has, and the customer has not; the score is
    the greatest share of that article's baskets that hold it. Purchases after the month don't count."""
    day = dates.parse_day("t_dat")
    known = purchases.where(day < F.lit(dates.month_bounds(dates.as_date(part_date))[1]))
    pairs = articles_bought_together(known, one_in)
    one_way = lambda a, b: pairs.select(
        F.col(f"article_{a}").alias("has"), F.col(f"article_{b}").alias("article_id"), (F.col("baskets_both") / F.col(f"baskets_{a}")).alias("score")
    )
    offers = loyalty_mart(known, articles, customers, part_date, dm_currency, loyalty_level).where("offer = 1").select("customer_id")
    bought = with_packed_customers(known).select("customer_id", repair_article_id(F.col("article_id")).alias("has")).dropna().distinct()
    has = bought.join(with_packed_customers(offers), "customer_id", "left_semi")
    scores = has.join(one_way("a", "b").union(one_way("b", "a")), "has").groupBy("customer_id", "article_id").agg(F.max("score").alias("score"))
    new = scores.join(has.withColumnRenamed("has", "article_id"), ["customer_id", "article_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "article_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select(unpack_id(F.col("customer_id")).alias("customer_id"), "rank", "article_id", "score")


def run_offer_suggestions(
    spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = "USD", loyalty_level: int = 1, one_in: int = 2000, k: int = 5
) -> DataFrame:
    purchases, articles, customers = load(spark, tables_dir, "purchases", "articles", "customers")
    day = resolve_part_date(purchases, part_date)
    return offer_suggestions(purchases, articles, customers, day, dm_currency, loyalty_level, one_in, k)
