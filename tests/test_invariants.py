"""Laws the results obey whatever the physical plan: partition counts, join strategies and
totals that must add up."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martlet.plans import marts, text
from martlet.plans.common import load
from martlet.plans.components import converted_prices, customer_month_spend
from tests.helpers import assert_same, duck, spark_rows
from martlet.sources.workspace import shared_root

SQL_DIR = Path(marts.__file__).resolve().parent / "sql"


@contextmanager
def session_conf(spark, **values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_loyalty_mart_independent_of_partition_count(spark, small_dir):
    tables = load(spark, small_dir, "purchases", "articles", "customers")
    results = []
    for n in ["3", "11"]:
        with session_conf(spark, **{"spark.sql.shuffle.partitions": n}):
            results.append(spark_rows(marts.loyalty_mart(*tables, "2020-12-31", "EUR", 3)))
    assert results[0] == results[1]


def test_sort_merge_joins_give_the_same_marts(spark, small_dir):
    with session_conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        plan_df = marts.run_loyalty_mart(spark, small_dir, loyalty_level=3)
        assert_same(plan_df, duck(small_dir), (SQL_DIR / "loyalty_mart.sql").read_text())
        tables = load(spark, small_dir, "purchases", "articles", "customers")
        explained = marts.loyalty_mart(*tables, "2020-12-31", "EUR", 3)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in explained and "BroadcastHashJoin" not in explained


def test_word_counts_independent_of_partition_count(spark, small_dir):
    (archives,) = load(spark, small_dir, "text_archives")
    root = shared_root(spark)
    results = []
    for n in ["2", "9"]:
        with session_conf(spark, **{"spark.sql.shuffle.partitions": n}):
            members, _ = text.stage_members(spark, archives, f"{root}/invariant-{n}")
            results.append(spark_rows(text.bigram_counts(members, "concat")))
    assert results[0] == results[1]


def test_monthly_spend_adds_up_to_the_converted_total(spark, medium_dir):
    (purchases,) = load(spark, medium_dir, "purchases")
    spend = customer_month_spend(purchases, "PLN").groupBy("month").agg(F.sum("transaction_amount").alias("s"))
    day = F.try_to_date("t_dat", "yyyy-MM-dd")
    rows = purchases.select("row_num", F.trunc(day, "month").alias("month")).distinct().where(F.col("month").isNotNull())
    total = (
        converted_prices(purchases, "PLN").join(rows, "row_num").groupBy("month").agg(F.sum("price_converted").alias("s"))
    )
    assert spark_rows(spend) == spark_rows(total)


def test_all_currencies_agree_on_counts(spark, medium_dir):
    tables = load(spark, medium_dir, "purchases", "articles", "customers")
    mart = marts.mart_all_currencies(*tables, "2020-11-30")
    per_customer = mart.groupBy("customer_id").agg(
        F.countDistinct("number_of_product_groups").alias("groups"),
        F.countDistinct("customer_group_by_age").alias("bands"),
        F.count(F.lit(1)).alias("currencies"),
    )
    assert per_customer.where((F.col("groups") != 1) | (F.col("bands") != 1) | (F.col("currencies") != 4)).count() == 0


@pytest.mark.parametrize("level", [1, 2, 4])
def test_history_month_equals_single_month_mart(spark, small_dir, level):
    tables = load(spark, small_dir, "purchases", "articles", "customers")
    history = marts.loyalty_history(*tables, "EUR", level).where(F.col("part_date") == "2020-10-31")
    single = marts.loyalty_mart(*tables, "2020-10-31", "EUR", level)
    assert spark_rows(history) == spark_rows(single)
