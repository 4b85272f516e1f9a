"""Erasing customers and auditing stored marts, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans import audit, marts

MART = marts.CURRENCY_MART_SCHEMA


def _mart_rows(spark, rows):
    return spark.createDataFrame([(m, c, "A", Decimal(a) if a is not None else None, "0000000001", 1, n, "USD") for m, c, a, n in rows], MART)


EXPECTED = {(dt.date(2020, 1, 1), 1, 2, 1, 2), (dt.date(2020, 2, 1), 1, 0, 1, 0), (dt.date(2020, 3, 1), 0, 1, 0, 1)}


def _assert_erased(purchases, store, others):
    assert sorted(r.row_num for r in purchases.read().collect()) == [1, 2, 4]
    assert sorted((r.part_date, r.customer_id or "") for r in store.read().collect()) == [("2020-01", ""), ("2020-01", "b"), ("2020-03", "b")]
    assert sorted(r.customer_id for r in others["customers"].read().collect()) == ["b", "c"]


def test_mart_differences_name_the_columns(spark):
    stored = _mart_rows(spark, [("2020-01", "same", None, 1), ("2020-01", None, 1, 1), ("2020-01", "gone", 1, 1), ("2020-02", "x", 1, 1)])
    current = _mart_rows(spark, [("2020-01", "same", None, 1), ("2020-01", None, None, 2), ("2020-01", "new", 1, 1)])
    found = {(r.part_date, r.customer_id): (r.difference, r.columns) for r in audit.mart_differences(stored, current).collect()}
    assert found == {
        ("2020-01", "same"): (None, []), ("2020-01", None): ("changed", ["transaction_amount", "number_of_product_groups"]),
        ("2020-01", "gone"): ("surplus", None), ("2020-01", "new"): ("missing", None), ("2020-02", "x"): ("surplus", None),
    }
