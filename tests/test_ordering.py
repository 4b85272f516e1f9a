"""Running aggregates over a global order against a sequential computation."""

from __future__ import annotations

import random

from martlet.operators.ordering import running_aggregates
from martlet.operators.purchases import late_row_nums


def test_running_sum_and_max_match_sequential(spark):
    rng = random.Random(7)
    rows = [(i, f"k{i % 7}", rng.randint(0, 5), rng.choice([None, rng.randint(0, 100)])) for i in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id long, grp string, v long, m long").repartition(5)
    out = running_aggregates(
        df, ["grp", "id"], {"s": ("v", "sum"), "mx": ("m", "max")}, inclusive=True, partitions=6
    ).collect()
    got = {(r["grp"], r["id"]): (r["s"], r["mx"]) for r in out}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    total, best = 0, None
    for i, g, v, m in ordered:
        total += v
        if m is not None:
            best = m if best is None else max(best, m)
        assert got[(g, i)] == (total, best)


def test_exclusive_running_sum(spark):
    df = spark.createDataFrame([(i, 1) for i in range(100)], "id long, v long")
    out = {r["id"]: r["s"] for r in running_aggregates(df, ["id"], {"s": ("v", "sum")}, inclusive=False, partitions=4).collect()}
    assert out == {i: i for i in range(100)}


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert running_aggregates(df, ["id"], {"s": ("v", "sum")}, partitions=4).count() == 0


def test_many_partitions(spark):
    df = spark.createDataFrame([(i, 1) for i in range(20000)], "id long, v long").repartition(4)
    out = {r["id"]: r["s"] for r in running_aggregates(df, ["id"], {"s": ("v", "sum")}, partitions=100).collect()}
    assert out == {i: i + 1 for i in range(20000)}


def test_late_purchases_are_found_by_number(spark):
    rows = spark.createDataFrame([(1, "2020-01-05"), (2, "2020-01-04"), (2, "2020-01-04"), (3, "bad"), (4, "2020-01-05")], "row_num long, t_dat string")
    assert [r.row_num for r in late_row_nums(rows).collect()] == [2]
