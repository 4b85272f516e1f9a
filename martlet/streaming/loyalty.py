"""Purchase streaks and loyalty flags kept current while purchases arrive.

The different months in which each customer bought are held as state, and the latest run of them is reported whenever the
customer buys, so late rows close gaps however late they are. Months are few however much a customer buys, and re-sent rows
add none. Customers lapse by comparison with the latest month of all, which is made on reading: no row of theirs is needed
when a later month begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.functions import dates
from martlet.operators.purchases import in_months
from martlet.streaming.keyed import start_keyed
from martlet.streaming.purchases import read_purchase_stream

RUNS = "customer_id string, first_month int, last_month int, run int, months int"


def latest_runs(buyers: DataFrame) -> DataFrame:
    """The run of consecutive months that ends each customer's buying months (column ``held``, as indexes)."""
    months = buyers.select("customer_id", F.sort_array("held").alias("held"))
    last, size = F.element_at("held", -1), F.size("held")
    # Months of the run lie as far from the last one as their places do.
    run = F.size(F.filter("held", lambda m, at: last - m == size - 1 - at))
    return months.select("customer_id", F.element_at("held", 1).alias("first_month"), last.alias("last_month"), run.alias("run"), size.alias("months"))


def start_loyalty(
    spark: SparkSession, source_dir: str, runs_path: str, checkpoint_path: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the latest run of buying months of every customer under ``runs_path``."""
    purchases = read_purchase_stream(spark, source_dir, files_per_batch)
    months = purchases.where(in_months(None)).select("customer_id", dates.month_index(dates.parse_day("t_dat")).alias("m"))
    return start_keyed(months, ["customer_id"], F.collect_set("m").alias("held"), latest_runs, runs_path, checkpoint_path, available_now)


def read_loyalty(spark: SparkSession, runs_path: str, loyalty_level: int = 1) -> DataFrame:
    """``customer_id, last_month, loyal_months_nr, customer_loyalty`` of every customer as of the latest month with purchases."""
    if loyalty_level < 1:
        raise ValueError("loyalty_level must be at least 1")
    # Months are never taken back, so a customer's latest report is the one of most months.
    reports = spark.read.schema(RUNS).parquet(runs_path)
    runs = reports.groupBy("customer_id").agg(*[F.max_by(c, "months").alias(c) for c in ("last_month", "run")])
    now, start = reports.agg(F.max("last_month")).scalar(), reports.agg(F.min("first_month")).scalar()
    level = F.greatest(F.lit(1), F.least(F.lit(loyalty_level), now - start + 1))
    active = F.col("last_month") == now
    return runs.where("customer_id IS NOT NULL").select(
        "customer_id", dates.month_first_of_index(F.col("last_month")).alias("last_month"),
        F.when(active, F.least("run", level)).otherwise(0).cast("int").alias("loyal_months_nr"),
        (active & (F.col("run") >= level)).cast("int").alias("customer_loyalty"),
    )
