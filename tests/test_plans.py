"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from martlet.operators import tokens as tok
from martlet.operators.mart import buyer_metrics
from martlet.operators.purchases import prepare_purchases
from martlet.plans import marts
from martlet.plans.baskets import offer_suggestions
from martlet.plans.common import load
from martlet.plans.reports import group_month_revenue
from martlet.plans.text import spread_documents
from martlet.sources.workspace import shared_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture()
def tables(spark, small_dir):
    return load(spark, small_dir, "purchases", "articles", "customers")


@pytest.mark.parametrize(
    "build",
    [
        lambda p, a, c: marts.monthly_mart(p, a, c, "2020-06-30"),
        lambda p, a, c: marts.currency_mart(p, a, c, "2020-06-30", "EUR"),
        lambda p, a, c: marts.loyalty_mart(p, a, c, "2020-06-30", "EUR", 3),
        lambda p, a, c: marts.mart_all_currencies(p, a, c, "2020-06-30"),
    ],
)
def test_month_marts_prune_at_the_scan_and_stay_in_the_jvm(tables, build):
    text = plan_text(build(*tables))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text
    assert "PushedFilters: [IsNotNull(t_dat), GreaterThanOrEqual(t_dat,2020-06-01), LessThan(t_dat,2020-07-01)" in text


def test_history_marts_have_no_single_partition_step(tables):
    for df in [marts.loyalty_history(*tables, "EUR", 3), group_month_revenue(tables[0], tables[1], "EUR")]:
        text = plan_text(df)
        assert "SinglePartition" not in text
        assert not any(node in text for node in PYTHON_NODES)


def shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text(df), re.MULTILINE))


def test_buyer_metrics_shuffle_purchases_once(tables):
    purchases, articles, _ = tables
    prepared = prepare_purchases(purchases, articles, None, "EUR")
    assert shuffles(buyer_metrics(prepared, ["month", "customer_id"])) == 1


def test_purchases_go_to_their_articles_without_the_customer(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in [marts.loyalty_history(*tables, "EUR", 3), group_month_revenue(tables[0], tables[1], "EUR")]:
            found = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(article_id#\d+, \d+\)", plan_text(df))
            assert found and not any("customer_id" in columns for columns in found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_known_articles_are_shuffled_with_packed_customers(tables):
    text = plan_text(offer_suggestions(*tables, "2020-06-30", "USD"))
    keys = set(re.findall(r"hashpartitioning\((customer_id#\d+), has#\d+", text))
    assert keys and all(re.search(rf"unhex\(.* AS {key}", text) for key in keys)


def test_documents_are_dealt_to_tasks_by_their_length(spark):
    documents = spark.range(100).selectExpr("id AS doc_id", "repeat('ab ', 10) AS text").coalesce(1)
    spread = spread_documents(documents, characters=500)
    assert spread.rdd.getNumPartitions() == 7
    assert sorted(r["doc_id"] for r in spread.collect()) == list(range(100))


def test_document_counts_have_no_ordering_step(spark, small_dir):
    (documents,) = load(spark, small_dir, "documents")
    text = plan_text(tok.document_bigram_counts(tok.with_tokens(documents)))
    assert "SinglePartition" not in text and "Window" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_corpus_counts_after_staging_stay_in_the_jvm(spark, small_dir):
    from martlet.plans import text

    (archives,) = load(spark, small_dir, "text_archives")
    members, _ = text.stage_members(spark, archives, f"{shared_root(spark)}/plan-stage")
    for df in [text.word_counts(members, "concat"), text.bigram_counts(members, "concat"), text.next_word_pairs(members)]:
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES)
        # The ordered running counts ran before the layout was checkpointed.
        assert "SinglePartition" not in plan and "Window" not in plan
