"""Approximate dashboards stay within their stated error against exact computations."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from martlet.functions import dates
from martlet.plans import reports
from martlet.plans.common import load
from martlet.plans.components import customer_month_spend


def test_approx_monthly_buyers_within_five_percent(spark, medium_dir):
    (purchases,) = load(spark, medium_dir, "purchases")
    approx = {r["month"]: r["buyers"] for r in reports.approx_monthly_buyers(purchases).collect()}
    day = dates.parse_day("t_dat")
    exact = {
        r["month"]: r["n"]
        for r in purchases.where(day.isNotNull())
        .groupBy(dates.month_start(day).alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_approx_spend_quantiles_rank_error(spark, medium_dir):
    (purchases,) = load(spark, medium_dir, "purchases")
    got = reports.approx_spend_quantiles(purchases, "EUR").collect()
    values = defaultdict(list)
    for r in customer_month_spend(purchases, "EUR").where(F.col("transaction_amount").isNotNull()).collect():
        values[r["month"]].append(float(r["transaction_amount"]))
    assert {(r["month"], r["p"]) for r in got} == {(m, p) for m in values for p in reports.SPEND_PROBABILITIES}
    for r in got:
        vs = sorted(values[r["month"]])
        n = len(vs)
        below = sum(1 for v in vs if v < r["value"])
        upto = sum(1 for v in vs if v <= r["value"])
        target = r["p"] * n
        assert below - 0.01 * n - 1 <= target <= upto + 0.01 * n + 1


def test_approx_top_words_job_within_bounds(spark, medium_dir):
    from martlet.operators import tokens as tok
    from martlet.plans import text

    approx = {r["word"]: r["count"] for r in text.run_approx_top_words(spark, medium_dir).collect()}
    members = text.run_text_archive_extract(spark, medium_dir)
    exact = {r["word"]: r["count"] for r in tok.document_word_counts(tok.with_tokens(members)).collect()}
    n = sum(exact.values())
    assert 0 < len(approx) <= 20
    for word, est in approx.items():
        assert abs(exact[word] - est) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert {w for w, c in exact.items() if c > kth + 0.002 * n} <= set(approx)
