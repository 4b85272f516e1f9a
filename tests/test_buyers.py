"""Reports on customers, baskets and words against results worked out by hand on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from martlet.plans import baskets, buyers, text
from martlet.plans.common import load
from martlet.sources.tables import CUSTOMERS_SCHEMA, PURCHASES_SCHEMA

RATES = "{'usd': 2.0}"


def _purchases(spark, rows):
    """Rows of (day, customer, article, price); each is sent twice, which must change nothing."""
    full = [(n, day, who, what, price, 1, "EUR", RATES) for n, (day, who, what, price) in enumerate(rows)]
    return spark.createDataFrame(full + full, PURCHASES_SCHEMA)


def test_cohorts_list_months_without_buyers(spark):
    rows = _purchases(spark, [
        ("2020-01-05", "a", "0100000001", 1.0), ("2020-01-06", "b", "0100000001", None), ("2020-03-01", "a", "0100000001", 2.0),
        ("2020-03-02", "c", "0100000001", 3.0), ("2020-04-02", None, "0100000001", 9.0), ("bad", "c", "0100000001", 9.0),
    ])
    got = {tuple(r) for r in buyers.buyer_cohorts(rows).collect()}
    jan, mar = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    assert got == {(jan, 0, 2, 2, 1.0, Decimal(2)), (jan, 1, 2, 0, 0.0, None), (jan, 2, 2, 1, 0.5, Decimal(4)), (mar, 0, 1, 1, 1.0, Decimal(6))}
    assert buyers.buyer_cohorts(rows.limit(0)).count() == 0


def test_age_bands_count_a_buyer_once_over_all_years(spark):
    rows = _purchases(spark, [("2019-12-05", "a", "1", 1.0), ("2020-01-05", "a", "1", 1.0), ("2020-01-06", None, "1", 2.0)])
    people = spark.createDataFrame([("a", None, None, None, None, "70", None)], CUSTOMERS_SCHEMA)
    got = {(r["year"], r["buyers"], r["spend"]) for r in buyers.customer_age_band_history(rows, people).collect()}
    assert got == {(2019, 1, Decimal(2)), (2020, 1, Decimal(2)), (None, 1, Decimal(4)), (2020, 0, Decimal(4)), (None, 0, Decimal(4))}


def test_offer_follow_up(spark):
    schema = "part_date string, customer_id string, transaction_amount decimal(38,20), customer_loyalty int, offer int"
    rows = spark.createDataFrame([
        ("2020-01-31", "a", Decimal(1), 1, 1), ("2020-02-29", "a", Decimal(5), 0, 0), ("2020-01-31", "b", Decimal(1), 1, 0),
        ("2020-03-31", "b", Decimal(7), 0, 0), ("2020-01-31", None, Decimal(1), 0, 0), ("2020-01-31", "c", Decimal(1), 1, 1),
    ], schema)
    got = {tuple(r) for r in buyers.offer_follow_up(rows, dt.date(2020, 3, 31)).collect()}
    assert got == {
        ("2020-01-31", "offer", 2, 1, 0.5, Decimal(5)), ("2020-01-31", "loyal", 1, 0, 0.0, None), ("2020-02-29", "other", 1, 0, 0.0, None)
    }


def test_chances_tell_buyers_from_others(spark, medium_dir):
    (purchases,) = load(spark, medium_dir, "purchases")
    scored = {r[0]: r[1] for r in buyers.next_month_buyers(purchases, "2021-02-28").collect()}
    bought = {r[0] for r in purchases.where("t_dat LIKE '2021-02-%'").select("customer_id").distinct().collect()}
    yes, no = [p for c, p in scored.items() if c in bought], [p for c, p in scored.items() if c not in bought]
    wins = sum((a > b) + 0.5 * (a == b) for a in yes for b in no)
    assert wins >= 0.7 * len(yes) * len(no)
    assert abs(sum(scored.values()) - len(yes)) <= 0.1 * len(scored)
    early = purchases.where("t_dat < '2021-02-01'")
    assert scored == {r[0]: r[1] for r in buyers.next_month_buyers(early, "2021-02-28").collect()}


def test_articles_bought_together(spark):
    day, x, y, z = "2020-01-05", "0100000001", "0200000002", "0300000003"
    rows = _purchases(spark, [(day, "a", y, 1.0), (day, "a", x[1:], 1.0), (day, "a", x, 1.0), (day, "b", x, 1.0), (day, "b", y, 1.0),
                              (day, "c", x, 1.0), (day, "c", z, 1.0), (day, "d", y, 1.0), (day, None, z, 1.0), (day, "e", None, 1.0)])
    assert [tuple(r) for r in baskets.articles_bought_together(rows, 2).collect()] == [(x, y, 2, 3, 3, 8 / 9)]
    assert baskets.articles_bought_together(rows, 4).count() == 2


def _members(spark, *texts):
    return spark.createDataFrame([("z", n, t) for n, t in enumerate(texts)], "path string, member_index int, text string")


def test_collocations(spark):
    got = {(r[0], r[1]): r[2:] for r in text.collocations(_members(spark, "a b  a b", "b a", "", "--", "c")).collect()}
    assert {k: v[0] for k, v in got.items()} == {("a", "b"): 2, ("b", "a"): 2}
    assert got["a", "b"][1] == 1.0 and math.isclose(got["a", "b"][2], 1 / math.sqrt(2))


def test_keywords(spark):
    got = [tuple(r) for r in text.document_keywords(_members(spark, "x x y w", "y v v", ""), 2).orderBy("member_index", "rank").collect()]
    two, one = round(2 * math.log(3), 6), round(math.log(3), 6)
    assert got == [("z", 0, 1, "x", 2, 1, two), ("z", 0, 2, "w", 1, 1, one), ("z", 1, 1, "v", 2, 1, two), ("z", 1, 2, "y", 1, 2, round(math.log(1.5), 6))]


def test_offer_suggestions(spark):
    # a and b buy 1 with 2, c and d buy 1 with 3; e has only 1 and gets both suggested, f has all, g left the club.
    day = "2020-01-05"
    items = {"a": "12", "b": "12", "c": "13", "d": "134", "e": "1", "f": "123", "g": "1"}
    rows = _purchases(spark, [(day, who, f"10000000{n}", 1.0) for who, bought in items.items() for n in bought] + [("2020-02-01", "e", "100000002", 1.0)])
    people = spark.createDataFrame([(c, None, None, "LEFT CLUB" if c == "g" else "ACTIVE", "Regularly", None, None) for c in items], CUSTOMERS_SCHEMA)
    articles = spark.createDataFrame([], "article_id string, product_group_name string")
    got = {(r.customer_id, r["rank"], r.article_id[-1], round(r.score, 4)) for r in baskets.offer_suggestions(rows, articles, people, "2020-01-31", one_in=7, k=2).collect()}
    assert got == {
        ("a", 1, "3", 0.4286), ("a", 2, "4", 0.1429), ("b", 1, "3", 0.4286), ("b", 2, "4", 0.1429), ("c", 1, "2", 0.4286),
        ("c", 2, "4", 0.3333), ("d", 1, "2", 0.4286), ("e", 1, "2", 0.4286), ("e", 2, "3", 0.4286), ("f", 1, "4", 0.3333),
    }
