"""One-pass buyer metrics: spend, item count, distinct product groups, favourite group and the
dearest article, for any number of months at once.

Two aggregations replace the usual three branches and their joins: first per
(keys, product group), then per keys. With keys that hold the month and the customer, by which
prepared purchases lie, neither shuffles anything.

Product groups can be looked up here too. Articles may be too many to send to every task, and purchases
then have to be shuffled to their articles and back. On that way a number stands for the buyer, as the
customer is by far the longest value of a purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_counts(prepared: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys, product_group_name), the null group included."""
    return prepared.groupBy(*keys, "product_group_name").agg(F.count(F.lit(1)).alias("product_count"))


def with_buyer_number(prepared: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``buyer``, which stands for ``keys``: the smallest ``row_num`` that they hold, as no two purchases share one."""
    return prepared.withColumn("buyer", F.min("row_num").over(Window.partitionBy(*keys)))


def with_product_groups(numbered: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace ``article_id`` by ``product_group_name`` (null for unknown articles); afterwards, rows lie by ``buyer``."""
    groups = articles.select("article_id", "product_group_name").distinct()
    return numbered.join(groups, "article_id", "left").drop("article_id").repartition("buyer")


def _favourite(items: str) -> F.Column:
    return F.min(
        F.struct((-F.col(items)).alias("neg_items"), F.col("product_group_name").isNull().alias("no_group"), F.col("product_group_name"))
    )["product_group_name"]


def buyer_metrics(prepared: DataFrame, keys: list[str], articles: DataFrame | None = None) -> DataFrame:
    """Per ``keys`` (e.g. customer_id, or month and customer_id) over prepared purchases.

    * ``transaction_amount``: sum of non-null prices (null if none)
    * ``number_of_articles``: rows with a non-null price
    * ``number_of_product_groups``: distinct non-null product groups
    * ``most_freq_product_group_name``: group with most rows, null counting as a value, ties to
      the smallest name with null last
    * ``most_exp_article_id`` / ``max_price``: row with the highest price, null prices last, ties
      to the smaller row_num, then the smaller article id

    With ``articles`` given, product groups are looked up there, else they are those of ``prepared``.
    """
    dearest_key = F.struct(
        F.col("price").isNull().alias("no_price"),
        (-F.col("price")).alias("neg_price"),
        F.col("row_num"),
        F.col("article_id"),
    )
    if articles is not None:
        spend = prepared.groupBy(*keys).agg(
            F.min("row_num").alias("buyer"), F.sum("price").alias("transaction_amount"), F.count("price").alias("number_of_articles"),
            F.min(dearest_key).alias("dearest"),
        )
        bought = with_product_groups(with_buyer_number(prepared, keys).select("buyer", "article_id"), articles)
        groups = group_counts(bought, ["buyer"]).groupBy("buyer").agg(
            F.count("product_group_name").alias("number_of_product_groups"),
            _favourite("product_count").alias("most_freq_product_group_name"),
        )
        return _metric_columns(spend.join(groups, "buyer", "left"), keys)
    per_group = prepared.groupBy(*keys, "product_group_name").agg(
        F.sum("price").alias("amount"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("items"),
        F.min(dearest_key).alias("dearest"),
    )
    metrics = per_group.groupBy(*keys).agg(
        F.sum("amount").alias("transaction_amount"),
        F.sum("priced").alias("number_of_articles"),
        F.count("product_group_name").alias("number_of_product_groups"),
        _favourite("items").alias("most_freq_product_group_name"),
        F.min("dearest").alias("dearest"),
    )
    return _metric_columns(metrics, keys)


def _metric_columns(metrics: DataFrame, keys: list[str]) -> DataFrame:
    return metrics.select(
        *keys,
        "transaction_amount",
        "number_of_articles",
        "number_of_product_groups",
        "most_freq_product_group_name",
        F.col("dearest")["article_id"].alias("most_exp_article_id"),
        (-F.col("dearest")["neg_price"]).alias("max_price"),
    )
