"""Questions answered from stored summaries: reach over spans of months, and phrases in the text index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martlet.plans import reach
from martlet.plans.common import load
from tests.helpers import duck

EXACT_REACH = """
WITH rows AS (SELECT customer_id, date_trunc('month', try_strptime(t_dat, '%Y-%m-%d'))::DATE AS month FROM purchases),
months AS (SELECT DISTINCT month FROM rows WHERE month IS NOT NULL)
SELECT a.month, b.month, count(DISTINCT customer_id) FROM months a JOIN months b ON a.month <= b.month
JOIN rows ON rows.month BETWEEN a.month AND b.month GROUP BY ALL
"""


def test_reach_is_close_to_the_exact_count(spark, medium_dir, scratch_dir):
    exact = {(a, b): n for a, b, n in duck(medium_dir).execute(EXACT_REACH).fetchall()}
    found = {(r.first_month, r.last_month): r.buyers for r in reach.run_buyer_reach(spark, medium_dir, scratch_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_a_month_is_replaced_without_touching_others(spark, small_dir, scratch_dir):
    (purchases,) = load(spark, small_dir, "purchases")
    store, month = reach.reach_store(spark, scratch_dir), dt.date(2020, 5, 1)
    reach.store_reach(store, purchases)
    before = {(r.first_month, r.last_month): r.buyers for r in reach.buyer_reach(store).collect()}
    reach.store_reach(store, purchases.where(F.col("t_dat") < "2020-05"), [month])
    after = {(r.first_month, r.last_month): r.buyers for r in reach.buyer_reach(store).collect()}
    assert (month, month) in before and after == {k: after[k] for k in before if month not in k}
    assert all(after[k] == before[k] for k in after if not k[0] < month < k[1])
