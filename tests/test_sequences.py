"""Frequent purchase sequences equal those counted customer by customer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from martlet.plans.sequences import purchase_sequences
from martlet.sources.tables import ARTICLES_SCHEMA, PURCHASES_SCHEMA


def _follows(days: dict, sequence: tuple) -> bool:
    last = ""
    for group in sequence:
        last = min((d for d in days[group] if d > last), default=None)
        if last is None:
            return False
    return True


@pytest.mark.parametrize("one_in", [2, 4])
def test_sequences_equal_plain_counts(spark, one_in):
    # Invented purchases: ids with their leading zero lost, repeated rows, missing customers, days, articles and groups.
    dice = random.Random(one_in)
    groups = {"0100000001": "A", "0100000002": "B", "0100000003": "C ", "0100000004": None}
    articles = spark.createDataFrame([(a, 1, "", "", g, "", "", None) for a, g in groups.items()], ARTICLES_SCHEMA)
    rows = [
        (dice.choice([f"2020-01-{dice.randint(1, 9):02}", "bad"]) if dice.random() < 0.2 else f"2020-01-{dice.randint(1, 9):02}",
         dice.choice([*"abcdefghi", None]), dice.choice([*groups, "0100000009"]))
        for _ in range(110)
    ]
    bought = defaultdict(lambda: defaultdict(set))
    for day, who, article in rows:
        if day != "bad" and who and groups.get(article):
            bought[who][groups[article]].add(day)
    counts = Counter(
        s for days in bought.values() for n in range(2, 10) for s in product("ABC", repeat=n) if n < 7 and _follows(days, tuple(x.replace("C", "C ") for x in s))
    )
    wanted = {s: n for s, n in counts.items() if n * one_in >= len(bought)}
    assert wanted and max(map(len, wanted)) < 6
    full = [(k, d, c, a.lstrip("0"), 1.0, 1, "USD", None) for k, (d, c, a) in enumerate(rows)]
    found = purchase_sequences(spark.createDataFrame([*full, *full[:30]], PURCHASES_SCHEMA), articles, one_in).collect()
    assert {tuple(g.strip() for g in r.sequence): r.customers for r in found} == wanted
    assert all(abs(r.share - r.customers / len(bought)) < 1e-12 for r in found)


def test_no_purchases_have_no_sequences(spark):
    assert purchase_sequences(spark.createDataFrame([], PURCHASES_SCHEMA), spark.createDataFrame([], ARTICLES_SCHEMA)).count() == 0
