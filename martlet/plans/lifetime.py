"""What every customer can be expected to spend in the coming months."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.operators import dropout
from martlet.operators.purchases import day_bounds, prepare_purchases
from martlet.plans.common import load
from martlet.sources.workspace import ensure_checkpoint_dir

#: Months that the estimate looks ahead.
AHEAD = 6
#: Months of a customer that the average of all counts as beside what was seen.
SPEND_PRIOR = 10
_HISTORY = ["months", "active", "last"]


def purchase_histories(months: DataFrame, now: int) -> DataFrame:
    """Per customer, from rows of ``customer_id, m, spend`` for each month ``m`` with purchases: ``months`` since the first one,
    how many of them were ``active``, which was the ``last`` active one (0: none), and the spend per active month."""
    typical = F.lit(months.agg(F.avg("spend")).first()[0] or 0.0)
    return months.groupBy("customer_id").agg(
        (F.lit(now) - F.min("m")).cast("int").alias("months"),
        (F.count("*") - 1).cast("int").alias("active"),
        (F.max("m") - F.min("m")).cast("int").alias("last"),
        ((F.sum("spend") + SPEND_PRIOR * typical) / (F.count("*") + SPEND_PRIOR)).alias("per_month"),
    )


def customer_lifetime_value(purchases: DataFrame, part_date: dt.date | str, dm_currency: str = "USD") -> DataFrame:
    """``customer_id, expected_spend``: estimated spend in the six months after ``part_date``'s month.

    A model of purchases and dropout is fitted by maximum likelihood on the number of customers of each history. It tells in
    how many of the coming months a customer will buy, which is multiplied by what the customer spends in such a month.
    Later purchases are not read."""
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)
    now, (first, _) = dates.to_index(dates.as_date(part_date)), day_bounds(purchases)
    known = [dates.from_index(m) for m in range(dates.to_index(first), now + 1)] if first else []
    spent = prepare_purchases(purchases, None, known, dm_currency).where("customer_id IS NOT NULL")
    months = spent.groupBy("customer_id", dates.month_index("month").alias("m")).agg(
        F.coalesce(F.sum("price").cast("double"), F.lit(0.0)).alias("spend")
    ).checkpoint()
    customers = purchase_histories(months, now)
    # One row per history: at most the cube of the number of months, however many customers there are.
    counts = customers.groupBy(*_HISTORY).agg(F.count("*").alias("n")).orderBy(*_HISTORY).collect()
    histories = np.array([r[:3] for r in counts], np.int64).reshape(-1, 3).T
    params = dropout.fit(*histories, np.array([r.n for r in counts], float))
    ahead = dropout.expected_months(params, *histories, AHEAD)
    rows = [(*map(int, h), float(e)) for h, e in zip(histories.T, ahead, strict=True)]
    expected = spark.createDataFrame(rows, "months int, active int, last int, expected double")
    return customers.join(expected, _HISTORY).select("customer_id", F.greatest(F.lit(0.0), F.col("expected") * F.col("per_month")).alias("expected_spend"))


def run_customer_lifetime_value(spark: SparkSession, tables_dir: str, part_date=None, dm_currency: str = "USD") -> DataFrame:
    """Expected spend of every customer after ``part_date``'s month, else after the month half a year before the latest one."""
    (purchases,) = load(spark, tables_dir, "purchases")
    if part_date is None:
        last = day_bounds(purchases)[1]
        if last is None:
            raise ValueError("purchases hold no readable day; pass part_date explicitly")
        part_date = dates.month_end(dates.to_index(last) - AHEAD)
    return customer_lifetime_value(purchases, part_date, dm_currency)
