"""Marts on a small hand-built fixture whose expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.dates import as_date
from martlet.plans import components, incremental, marts
from martlet.sources.tables import ARTICLES_SCHEMA, CUSTOMERS_SCHEMA, PURCHASES_SCHEMA

USD_RATES = "{'eur': 0.5}"
EUR_RATES = "{'usd': 2}"


def _purchase(row_num, day, customer, article, price, currency):
    rates = USD_RATES if currency == "USD" else EUR_RATES
    return (row_num, day, customer, article, float(price), 1, currency, rates)


PURCHASES = [
    _purchase(0, "2019-11-30", "a", "1", 10, "USD"),
    _purchase(1, "2019-11-02", "c", "1", 10, "USD"),
    _purchase(2, "2019-12-01", "a", "1", 10, "USD"),
    _purchase(3, "2019-12-31", "b", "2", 10, "USD"),
    _purchase(4, "2019-12-15", "d", "2", 10, "USD"),
    _purchase(5, "2019-11-15", "d", "2", 10, "USD"),
    _purchase(9, "2020-01-20", "a", "2", 8, "USD"),
    _purchase(10, "2020-01-05", "a", "1", 4, "EUR"),
    _purchase(11, "2020-01-06", "a", "1", 2, "USD"),
    _purchase(12, "2020-01-31", "b", "9", 6, "USD"),
    _purchase(13, "2020-01-01", "c", "3", 2, "USD"),
    _purchase(14, "2020-01-02", "c", "2", 4, "USD"),
    _purchase(15, "2020-01-09", "d", "3", 1, "EUR"),
    _purchase(16, "2020-01-09", "e", "1", 2, "USD"),
    _purchase(17, "2020-01-09", "f", "2", 2, "USD"),
    _purchase(18, "2020-12-09", "a", "3", 99, "USD"),
]

ARTICLES = [
    ("0000000001", 1, "p1", "t", "Shoes", "c", "d", None),
    ("0000000002", 2, "p2", "t", "Socks", "c", "d", None),
    ("0000000003", 3, "p3", "t", "Bags", "c", "d", None),
]

CUSTOMERS = [
    ("a", None, None, "ACTIVE", "Regularly", "22", None),
    ("b", None, None, "ACTIVE", "Regularly", "23", None),
    ("c", None, None, "ACTIVE", "NONE", "59", None),
    ("d", None, None, "PRE-CREATE", "Regularly", "60", None),
    ("e", None, None, "ACTIVE", "Regularly", "", None),
]

EXPECTED_LOYALTY = {
    ("a", "S", Decimal(9), "0000000002", 3, 2, "Shoes", 3, 1, 1),
    ("b", "A", Decimal(3), "0000000009", 1, 0, None, 2, 0, 0),
    ("c", "A", Decimal(3), "0000000002", 2, 2, "Bags", 1, 0, 0),
    ("d", "R", Decimal(1), "0000000003", 1, 1, "Bags", 3, 1, 0),
    ("e", "A", Decimal(1), "0000000001", 1, 1, "Shoes", 1, 0, 0),
    ("f", "A", Decimal(1), "0000000002", 1, 1, "Socks", 1, 0, 0),
}

LOYALTY_FIELDS = [
    "customer_id", "customer_group_by_age", "transaction_amount", "most_exp_article_id",
    "number_of_articles", "number_of_product_groups", "most_freq_product_group_name",
    "loyal_months_nr", "customer_loyalty", "offer",
]


@pytest.fixture()
def tables(spark):
    return (
        spark.createDataFrame(PURCHASES, PURCHASES_SCHEMA),
        spark.createDataFrame(ARTICLES, ARTICLES_SCHEMA),
        spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA),
    )


def _rows(df, fields):
    return {tuple(r[f] for f in fields) for r in df.collect()}


@pytest.mark.parametrize("level", [3, 5])
def test_loyalty_mart_fixture(tables, level):
    mart = marts.loyalty_mart(*tables, "2020-01-31", "eur", level)
    assert _rows(mart, LOYALTY_FIELDS) == EXPECTED_LOYALTY
    assert {r["part_date"] for r in mart.collect()} == {"2020-01-31"}
    assert {r["dm_currency"] for r in mart.collect()} == {"EUR"}


def test_incremental_chain_equals_closed_form_and_resumes(spark, tables, scratch_dir):
    store = marts.loyalty_store(spark, f"{scratch_dir}/store")
    mart = incremental.loyalty_mart_incremental(*tables, "2020-01-31", "EUR", 3, store)
    assert _rows(mart, LOYALTY_FIELDS) == EXPECTED_LOYALTY
    keys = store.stored_keys()
    assert keys == {("2019-11-30", "EUR", "1"), ("2019-12-31", "EUR", "2"), ("2020-01-31", "EUR", "3")}
    plan = {(r["part_date"], r["level"], r["build"]) for r in incremental.loyalty_chain_plan(tables[0], "2020-01-31", "EUR", 3, store).collect()}
    assert plan == {(dt.date(2019, 11, 30), 1, False), (dt.date(2019, 12, 31), 2, False), (dt.date(2020, 1, 31), 3, True)}


def test_history_equals_month_by_month(tables):
    history = marts.loyalty_history(*tables, "EUR", 3)
    for month_end in ["2019-11-30", "2019-12-31", "2020-01-31", "2020-12-31"]:
        one = marts.loyalty_mart(*tables, month_end, "EUR", 3)
        got = history.where(F.col("part_date") == month_end)
        assert _rows(got, LOYALTY_FIELDS + ["part_date"]) == _rows(one, LOYALTY_FIELDS + ["part_date"])


def test_currency_mart_history_equals_single_months(tables):
    history = marts.currency_marts(*tables, None, "EUR")
    fields = marts.CURRENCY_MART_SCHEMA.fieldNames()
    for month in ["2019-11-30", "2019-12-31", "2020-01-31", "2020-12-31"]:
        one = marts.currency_mart(*tables, month, "EUR")
        assert _rows(history.where(F.col("part_date") == month[:7]), fields) == _rows(one, fields)


def test_monthly_mart_uses_ids_and_prices_as_given(tables):
    mart = marts.monthly_mart(*tables, "2020-01-15")
    rows = {r["customer_id"]: r for r in mart.collect()}
    # Unrepaired ids match no article, so no product groups are found.
    assert rows["a"]["number_of_product_groups"] == 0
    assert rows["a"]["transaction_amount"] == Decimal(14)
    assert rows["a"]["most_exp_article_id"] == "2"
    assert {r["part_date"] for r in rows.values()} == {"2020-01"}


# Invented rows for the dirty cases: an 11-character id, a null price, a null customer,
# unreadable rate texts, an age written as 22.0 and an unreadable day.
DIRTY = [
    (100, "2020-02-03", "g", "00000000012", 5.0, 1, "USD", "{'eur': 0.5}"),
    (101, "2020-02-03", "g", "2", None, 1, "USD", "{'eur': 0.5}"),
    (102, "2020-02-04", None, "1", 3.0, 1, "USD", "{'eur': 0.5}"),
    (103, "2020-02-05", "h", "1", 3.0, 1, "USD", "n/a"),
    (104, "2020-02-05", "h", "3", 4.0, 1, "USD", "{'eur': 0.5"),
    (105, "2020/02/06", "h", "3", 4.0, 1, "USD", "{'eur': 0.5}"),
    (106, "2020-02-29", "i", "3", 4.0, 1, "USD", "{'EUR': 0.4, 'eur': 0.25}"),
    (106, "2020-02-29", "i", "3", 4.0, 1, "USD", "{'EUR': 0.4, 'eur': 0.25}"),
]


def test_dirty_rows(spark, tables):
    purchases = tables[0].unionByName(spark.createDataFrame(DIRTY, PURCHASES_SCHEMA))
    customers = tables[2].unionByName(
        spark.createDataFrame([("g", None, None, "ACTIVE", "Regularly", "22.0", None)], CUSTOMERS_SCHEMA)
    )
    mart = {r["customer_id"]: r for r in marts.currency_mart(purchases, tables[1], customers, "2020-02-10", "EUR").collect()}
    assert mart["g"]["most_exp_article_id"] == "00000000012"
    assert mart["g"]["number_of_articles"] == 1
    assert mart["g"]["transaction_amount"] == Decimal("2.5")
    assert mart["g"]["customer_group_by_age"] == "S"
    assert mart["g"]["number_of_product_groups"] == 1
    assert mart[None]["number_of_articles"] == 1
    assert mart["h"]["transaction_amount"] is None and mart["h"]["number_of_articles"] == 0
    assert mart["i"]["transaction_amount"] == Decimal(1)
    assert mart["i"]["number_of_articles"] == 1
    loyal = {r["customer_id"]: r for r in marts.loyalty_mart(purchases, tables[1], customers, "2020-02-29", "EUR", 2).collect()}
    assert loyal[None]["loyal_months_nr"] == 1 and loyal[None]["customer_loyalty"] == 0


def test_empty_month_and_month_before_data(tables):
    assert marts.loyalty_mart(*tables, "2020-06-30", "EUR", 3).count() == 0
    assert marts.loyalty_mart(*tables, "2019-05-31", "EUR", 3).count() == 0


def test_previous_month_ends_leap_year_and_first_month(tables):
    ends = {(r["k"], r["prev_date"]) for r in components.previous_month_ends(tables[0], "2020-03-15").collect()}
    assert ends == {(1, dt.date(2020, 2, 29)), (2, dt.date(2020, 1, 31))}
    early = {(r["k"], r["prev_date"]) for r in components.previous_month_ends(tables[0], "2019-12-01").collect()}
    assert early == {(1, dt.date(2019, 11, 30))}


def test_loyalty_level_below_one_is_rejected(tables):
    with pytest.raises(ValueError):
        marts.loyalty_mart(*tables, "2020-01-31", "EUR", 0)


def test_unknown_currency_reports_in_usd(tables):
    mart = marts.currency_mart(*tables, as_date("2020-01-31"), "GBP")
    assert {r["dm_currency"] for r in mart.collect()} == {"USD"}


def test_incremental_restart_reuses_stored_months(spark, tables, scratch_dir):
    import os

    root = f"{scratch_dir}/store"
    store = marts.loyalty_store(spark, root)
    first = incremental.loyalty_month(*tables, dt.date(2019, 11, 30), "EUR", None)
    marts.write_loyalty_mart(store, first, dt.date(2019, 11, 30), 1)
    month_dir = os.path.join(root, "mart_date=2019-11-30", "mart_currency=EUR", "mart_level=1")
    before = {f: os.stat(os.path.join(month_dir, f)).st_mtime_ns for f in os.listdir(month_dir)}
    mart = incremental.loyalty_mart_incremental(*tables, "2020-01-31", "EUR", 3, store)
    assert _rows(mart, LOYALTY_FIELDS) == EXPECTED_LOYALTY
    after = {f: os.stat(os.path.join(month_dir, f)).st_mtime_ns for f in os.listdir(month_dir)}
    assert after == before
    assert store.stored_keys() == {("2019-11-30", "EUR", "1"), ("2019-12-31", "EUR", "2"), ("2020-01-31", "EUR", "3")}
