"""How many different customers bought in any span of months, from one small sketch stored per month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions import dates
from martlet.operators.purchases import in_months
from martlet.plans.common import load
from martlet.sources.store import MartStore
from martlet.sources.workspace import new_run_dir

#: Two to this power registers a sketch: a standard error of 0.8 %, in 16 KB a month at most.
SKETCH_SIZE = 14


def reach_store(spark: SparkSession, root: str) -> MartStore:
    """Store of one sketch of buyers per month (``yyyy-MM``)."""
    return MartStore(spark, root, T.StructType([T.StructField("buyers", T.BinaryType())]), ["reach_month"])


def store_reach(store: MartStore, purchases: DataFrame, months: Iterable[dt.date] | None = None) -> None:
    """Sketch the buyers of the given months, or of all with readable days, in place of what is stored for them."""
    months = None if months is None else list(months)
    month = dates.month_label(dates.parse_day("t_dat")).alias("reach_month")
    sketches = purchases.where(in_months(months)).groupBy(month).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))
    store.write(sketches, replaced=store.stored_keys() if months is None else [(f"{m:%Y-%m}",) for m in months])


def buyer_reach(store: MartStore) -> DataFrame:
    """``first_month, last_month, buyers`` for every span of stored months, estimated from their sketches alone."""
    sketches = store.read().select(F.to_date("reach_month", "yyyy-MM").alias("month"), "buyers")
    known = sketches.select("month").agg(F.sort_array(F.collect_set("month"))).scalar()
    spans = sketches.withColumn("known", known).withColumn(
        "first_month", F.explode(F.filter("known", lambda m: m <= F.col("month")))
    ).withColumn("last_month", F.explode(F.filter("known", lambda m: m >= F.col("month"))))
    return spans.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def run_buyer_reach(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Sketch the buyers of every month, then answer every span of months from the stored sketches."""
    (purchases,) = load(spark, tables_dir, "purchases")
    store = reach_store(spark, store_dir or new_run_dir(spark, "reach"))
    store_reach(store, purchases)
    return buyer_reach(store)
