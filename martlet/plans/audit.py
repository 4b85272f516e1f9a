"""Checking stored currency marts against the purchases as they are now, without altering the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.currency import AMOUNT_TYPE, normalize_currency
from martlet.plans import marts
from martlet.sources.store import MartStore


def mart_differences(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Stored and current mart rows side by side, matched by month and customer (none matching none).

    ``difference`` is ``missing`` for current rows that aren't stored, ``surplus`` for stored rows that are no longer
    current, ``changed`` for rows of which ``columns`` differ, and null for equal ones; two nulls are equal."""
    keys = ["part_date", "customer_id"]
    values = [c for c in stored.columns if c not in keys]
    side = lambda rows, name: rows.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct(*values).alias(name))
    both = side(stored, "stored").join(
        side(current, "current"),
        (F.col("stored_part_date") == F.col("current_part_date")) & F.col("stored_customer_id").eqNullSafe(F.col("current_customer_id")),
        "full",
    )
    differ = [F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"current.{c}")), F.lit(c)) for c in values]
    columns = F.when(F.col("stored").isNotNull() & F.col("current").isNotNull(), F.array_compact(F.array(*differ)))
    return both.withColumn("columns", columns).select(
        *[F.coalesce(f"current_{k}", f"stored_{k}").alias(k) for k in keys],
        F.when(F.col("stored").isNull(), "missing").when(F.col("current").isNull(), "surplus").when(F.size("columns") > 0, "changed")
        .alias("difference"), "columns", "stored", "current",
    )


def audit_currency_marts(
    store: MartStore, purchases: DataFrame, articles: DataFrame, customers: DataFrame, dm_currency: str = "USD"
) -> DataFrame:
    """One row per month with stored or current marts: ``month, status, missing, surplus, changed, spend_gap``.

    ``status`` is ``absent`` when nothing is stored, ``orphaned`` when no purchases back the stored mart, ``outdated``
    when any row differs, else ``current``. ``spend_gap`` is how much more the current mart adds up to."""
    currency = normalize_currency(dm_currency)
    stored = marts.read_currency_marts(store, None, currency)
    compared = mart_differences(stored, marts.currency_marts(purchases, articles, customers, None, currency))
    amount = lambda side: F.sum(F.coalesce(f"{side}.transaction_amount", F.lit(0).cast(AMOUNT_TYPE)))
    months = compared.groupBy("part_date").agg(
        *[F.count_if(F.col("difference") == d).alias(d) for d in ("missing", "surplus", "changed")],
        F.count("stored").alias("stored"), F.count("current").alias("current"),
        amount("current").alias("now"), amount("stored").alias("then"),
    )
    # A difference of two decimals loses their last digit, a sum keeps it.
    signed = months.withColumn("gap", F.explode(F.array("now", -F.col("then"))))
    status = (
        F.when(F.col("stored") == 0, "absent").when(F.col("current") == 0, "orphaned")
        .when(F.greatest("missing", "surplus", "changed") > 0, "outdated").otherwise("current")
    )
    return signed.groupBy(
        F.to_date("part_date", "yyyy-MM").alias("month"), status.alias("status"), "missing", "surplus", "changed"
    ).agg(F.sum("gap").cast(AMOUNT_TYPE).alias("spend_gap"))
