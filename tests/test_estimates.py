"""Article ranges and expected spend are as good as promised on the sample tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from martlet.functions import dates
from martlet.operators.purchases import day_bounds
from martlet.plans import baskets, lifetime
from martlet.plans.common import load
from martlet.plans.components import customer_month_spend
from martlet.sources.tables import PURCHASES_SCHEMA


def _modularity(links, community):
    total, inside, degrees = sum(w for _, _, w in links), 0, defaultdict(float)
    for a, b, w in links:
        inside += w * (community[a] == community[b])
        degrees[community[a]] += w
        degrees[community[b]] += w
    return inside / total - sum((d / 2 / total) ** 2 for d in degrees.values())


def _one_by_one(links):
    """Every article in turn moves to the group that raises modularity most, until none does."""
    near, degree, total = defaultdict(dict), defaultdict(float), sum(w for _, _, w in links)
    for a, b, w in links:
        near[a][b] = near[b][a] = w
        degree[a] += w
        degree[b] += w
    community, sums, moved = {n: n for n in near}, dict(degree), True
    while moved:
        moved = False
        for n in sorted(near):
            weights = defaultdict(float)
            for other, w in near[n].items():
                weights[community[other]] += w
            sums[community[n]] -= degree[n]
            gain = lambda c: weights[c] - degree[n] * sums[c] / 2 / total
            best = min(weights, key=lambda c: (-gain(c), c))
            if gain(best) > gain(community[n]) + 1e-9:
                community[n], moved = best, True
            sums[community[n]] += degree[n]
    return community


@pytest.mark.parametrize("one_in", [300, 2000])
def test_ranges_are_as_good_as_moving_one_by_one(spark, medium_dir, one_in):
    links = baskets.articles_bought_together(load(spark, medium_dir, "purchases")[0], one_in).checkpoint()
    found = {r.article_id: r.community for r in baskets.article_communities(links).collect()}
    rows = [(r.article_a, r.article_b, r.baskets_both) for r in links.collect()]
    assert found.keys() == {a for a, b, _ in rows} | {b for a, b, _ in rows}
    members = defaultdict(list)
    for article, community in found.items():
        members[community].append(article)
    assert all(min(m) == c for c, m in members.items())
    assert _modularity(rows, found) >= 0.8 * _modularity(rows, _one_by_one(rows))


def test_separate_articles_are_never_grouped(spark):
    links = spark.createDataFrame([("a", "b", 5), ("b", "c", 5), ("x", "y", 1)], "article_a string, article_b string, baskets_both long")
    found = {r.article_id: r.community for r in baskets.article_communities(links).collect()}
    assert found["x"] == found["y"] == "x" and {found["a"], found["b"], found["c"]} <= {"a", "b", "c"}
    assert baskets.article_communities(links.limit(0)).count() == 0


def test_expected_spend_ranks_customers_and_adds_up(spark, medium_dir):
    (purchases,) = load(spark, medium_dir, "purchases")
    now = dates.to_index(day_bounds(purchases)[1]) - lifetime.AHEAD
    found = {r.customer_id: r.expected_spend for r in lifetime.run_customer_lifetime_value(spark, medium_dir).collect()}
    spent = dict.fromkeys(found, 0.0)
    for r in customer_month_spend(purchases, "USD").collect():
        if r.customer_id in spent and dates.to_index(r.month) > now:
            spent[r.customer_id] += float(r.transaction_amount or 0)
    expected, actual = np.array(list(found.values())), np.array([spent[c] for c in found])
    assert len(found) > 900 and (expected >= 0).all()
    more = actual[:, None] > actual
    right = (expected[:, None] > expected) + 0.5 * (expected[:, None] == expected)
    assert right[more].mean() >= 0.65, right[more].mean()
    assert abs(expected.sum() / actual.sum() - 1) <= 0.25, expected.sum() / actual.sum()


def test_later_purchases_do_not_shape_the_estimate(spark, small_dir):
    (purchases,) = load(spark, small_dir, "purchases")
    day = "2020-06-30"
    estimate = lambda rows: {r.customer_id: round(r.expected_spend, 6) for r in lifetime.customer_lifetime_value(rows, day).collect()}
    assert estimate(purchases) == estimate(purchases.where("t_dat <= '2020-06-30'"))
    first = purchases.where("t_dat < '2019-04'")
    assert lifetime.customer_lifetime_value(first, "2019-03-31").where("expected_spend > 0").count() > 0
    assert lifetime.customer_lifetime_value(spark.createDataFrame([], PURCHASES_SCHEMA), day).count() == 0
