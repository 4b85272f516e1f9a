"""Stores: backfill reruns, missing-month detection, merges and ingestion quarantines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from martlet.functions.currency import rate_in_text
from martlet.plans import incremental, marts
from martlet.plans.common import load
from martlet.sources.csv import read_counts, read_csv, write_csv
from martlet.sources.tables import PURCHASES_SCHEMA



def _store_rows(store):
    return sorted(tuple(r) for r in store.read().collect())


def test_backfill_builds_missing_months_once(spark, small_dir, scratch_dir):
    purchases, articles, customers = load(spark, small_dir, "purchases", "articles", "customers")
    store = marts.currency_store(spark, f"{scratch_dir}/store")
    target = dt.date(2021, 2, 28)
    prev = marts.currency_mart(purchases, articles, customers, dt.date(2021, 1, 31), "EUR")
    marts.write_currency_marts(store, prev)
    missing = [r["prev_date"] for r in incremental.missing_months(purchases, target, "EUR", store).collect()]
    assert missing == [dt.date(2020, 12, 31)]
    out = incremental.currency_mart_backfill(purchases, articles, customers, target, "EUR", True, store)
    assert {r["part_date"] for r in out.collect()} == {"2021-02", "2020-12"}
    before = _store_rows(store)
    assert {r[-2] for r in before} == {"2021-02", "2021-01", "2020-12"}
    incremental.currency_mart_backfill(purchases, articles, customers, target, "EUR", True, store)
    assert _store_rows(store) == before
    assert incremental.missing_months(purchases, target, "EUR", store).count() == 0
    assert incremental.missing_months(purchases, target, "PLN", store).count() == 2


def test_backfill_without_check_builds_target_only(spark, small_dir, scratch_dir):
    purchases, articles, customers = load(spark, small_dir, "purchases", "articles", "customers")
    store = marts.currency_store(spark, f"{scratch_dir}/store")
    out = incremental.currency_mart_backfill(purchases, articles, customers, "2021-02-10", "eur", False, store)
    assert {r["part_date"] for r in out.collect()} == {"2021-02"}


def test_csv_round_trip_keeps_spaces_and_empty_text(spark, scratch_dir):
    # Invented tokens with edge spaces, an empty token and a null.
    schema = "word string, count long"
    df = spark.createDataFrame([(" x", 1), ("x ", 2), ("", 3), (None, 4), ('a "q"', 5)], schema)
    write_csv(df, f"{scratch_dir}/counts")
    back = read_counts(spark, f"{scratch_dir}/counts", df.schema)
    assert sorted(back.collect(), key=lambda r: r["count"]) == sorted(df.collect(), key=lambda r: r["count"])
    assert read_csv(spark, f"{scratch_dir}/counts", df.schema).count() == 5


# Invented purchases, articles and customers for the rebuild tests.
def _tiny(spark, days):
    rows = [(k, day, "a" * 64, "0100000001", 2.0, 1, "EUR", "{'usd': 2.0}") for k, day in enumerate(days)]
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def test_a_rebuilt_month_without_buyers_loses_its_stored_rows(spark, small_dir, scratch_dir):
    articles, customers = load(spark, small_dir, "articles", "customers")
    store = marts.currency_store(spark, f"{scratch_dir}/currency")
    build = lambda days: incremental.currency_mart_backfill(_tiny(spark, days), articles, customers, "2020-02-10", "EUR", False, store)
    assert build(["2020-01-05", "2020-02-05"]).count() == 1
    assert build(["2020-01-05"]).count() == 0
    loyalty = marts.loyalty_store(spark, f"{scratch_dir}/loyalty")
    chain = lambda days, force=False: incremental.loyalty_mart_incremental(
        _tiny(spark, days), articles, customers, "2020-02-10", "EUR", 2, loyalty, force
    ).collect()
    assert len(chain(["2020-01-05", "2020-02-05"])) == 1
    assert chain(["2020-01-05"]) == []
    assert {r["mart_date"] for r in loyalty.inventory().collect()} == {"2020-01-31"}


def test_a_forced_loyalty_run_counts_late_purchases(spark, small_dir, scratch_dir):
    articles, customers = load(spark, small_dir, "articles", "customers")
    store = marts.loyalty_store(spark, f"{scratch_dir}/loyalty")
    run = lambda days, force: incremental.loyalty_mart_incremental(
        _tiny(spark, days), articles, customers, "2020-03-31", "EUR", 3, store, force
    ).first()["loyal_months_nr"]
    days = ["2019-12-05", "2020-02-05", "2020-03-05"]
    assert run(days, False) == 2
    late = [*days, "2020-01-07"]
    assert run(late, False) == 2
    assert run(late, True) == 3


def test_loyalty_history_returns_its_own_currency_only(spark, small_dir, scratch_dir):
    usd = marts.run_loyalty_history(spark, small_dir, "USD", 2, store_dir=scratch_dir).count()
    eur = marts.run_loyalty_history(spark, small_dir, "EUR", 2, store_dir=scratch_dir)
    assert eur.count() == usd
    assert {r[0] for r in eur.select("dm_currency").distinct().collect()} == {"EUR"}


def test_rate_text_with_more_behind_its_brace_does_not_read(spark):
    df = spark.createDataFrame([("{'usd': 0.5} junk",), ("{'usd': 0.5} ",)], "t string")
    assert [r[0] for r in df.select(rate_in_text(F.col("t"), "USD")).collect()] == [None, 0.5]
