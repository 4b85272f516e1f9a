"""Sessions and loyalty from streams don't depend on the order of arrival, on repeated rows or on restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.operators.loyalty import capped_streaks
from martlet.sources.tables import PURCHASES_SCHEMA
from martlet.streaming import loyalty, sessions
from tests.helpers import duck, spark_rows

HOUR = dt.timedelta(hours=1)
# Invented events: a visit over midnight, one that the late event joins, equal rows, gaps, and rows without time or user.
_MIDNIGHT = dt.datetime(2024, 1, 2)
EVENTS = [
    (1, _MIDNIGHT - HOUR, 7, "view", 1.5, None), (2, _MIDNIGHT - HOUR / 2, 7, "purchase", None, "{}"), (3, _MIDNIGHT + HOUR / 2, 7, None, 2.0, None),
    (4, _MIDNIGHT + 5 * HOUR, 7, "view", None, None), (5, _MIDNIGHT + 7 * HOUR, 7, "purchase", 1.0, None), (5, _MIDNIGHT + 7 * HOUR, 7, "purchase", 1.0, None),
    (5, _MIDNIGHT + 7 * HOUR, 7, "purchase", 3.0, None), (6, _MIDNIGHT + 30 * HOUR, 7, "view", 1.0, None), (7, _MIDNIGHT, 8, "view", None, None),
    (8, None, 7, "view", 1.0, None), (9, _MIDNIGHT, None, "view", 1.0, None), (10, _MIDNIGHT + 6 * HOUR, 7, "view", 1.0, None),
]
SESSIONS = {
    (7, _MIDNIGHT - HOUR, _MIDNIGHT + HOUR / 2, 3, 1, 3.5), (7, _MIDNIGHT + 5 * HOUR, _MIDNIGHT + 7 * HOUR, 4, 2, 5.0),
    (7, _MIDNIGHT + 30 * HOUR, _MIDNIGHT + 30 * HOUR, 1, 0, 1.0), (8, _MIDNIGHT, _MIDNIGHT, 1, 0, None),
}


@pytest.mark.parametrize("batches", [[EVENTS[:6], EVENTS[6:], EVENTS[:2]], [EVENTS[::-1]]])
def test_sessions_in_any_order(spark, scratch_dir, batches):
    for batch in batches:
        spark.createDataFrame(batch, sessions.EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        sessions.start_sessions(spark, f"{scratch_dir}/in", f"{scratch_dir}/days", f"{scratch_dir}/state", HOUR).awaitTermination()
    assert {tuple(r) for r in sessions.read_sessions(spark, f"{scratch_dir}/days", HOUR).collect()} == SESSIONS


def test_sessions_and_runs_follow_from_what_is_held(spark):
    at = lambda hours: _MIDNIGHT + hours * HOUR
    # Invented events of one day: two sessions, in the second of which only one event has a value.
    held = [(at(9), "c", True, None), (at(1), "a", False, None), (at(8), "b", False, 2.5)]
    days = spark.createDataFrame([(7, _MIDNIGHT.date(), held)], "user_id long, day date, held array<struct<ts timestamp_ntz, digest string, purchase boolean, value double>>")
    (row,) = sessions.day_sessions(days, HOUR).collect()
    assert row.known == 3 and [tuple(s) for s in row.sessions] == [(at(1), at(1), 1, 0, None), (at(8), at(9), 2, 1, 2.5)]
    runs = loyalty.latest_runs(spark.createDataFrame([("a", [9, 4, 7, 8, 5]), ("b", [3])], "customer_id string, held array<int>"))
    assert {tuple(r) for r in runs.collect()} == {("a", 4, 9, 3, 5), ("b", 3, 3, 1, 1)}


@pytest.mark.parametrize("ascending", [True, False])
def test_loyalty_in_any_order(spark, scratch_dir, ascending):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    purchases = spark.read.schema(PURCHASES_SCHEMA).parquet(f"{tables}/purchases.parquet")
    middle = purchases.select(F.percentile_approx("row_num", 0.5)).first()[0]
    for early in (ascending, not ascending):
        purchases.where((F.col("row_num") <= middle) == early).write.mode("append").parquet(f"{scratch_dir}/in")
        loyalty.start_loyalty(spark, f"{scratch_dir}/in", f"{scratch_dir}/runs", f"{scratch_dir}/state").awaitTermination()
    found = loyalty.read_loyalty(spark, f"{scratch_dir}/runs", 4).cache()
    latest = duck(tables).execute("SELECT max(try_strptime(t_dat, '%Y-%m-%d'))::DATE FROM purchases").fetchone()[0]
    active = found.where(F.col("last_month") == F.lit(latest.replace(day=1)))
    wanted = capped_streaks(purchases, latest, 4).where("customer_id IS NOT NULL")
    columns = ["customer_id", "loyal_months_nr", "customer_loyalty"]
    assert spark_rows(active.select(*columns)) == spark_rows(wanted.select(*columns))
    lapsed = found.where(F.col("last_month") < F.lit(latest.replace(day=1)))
    assert lapsed.count() > 0 and lapsed.where("loyal_months_nr + customer_loyalty > 0").isEmpty()


def test_loyalty_level_below_one_is_rejected(spark, scratch_dir):
    with pytest.raises(ValueError, match="at least 1"):
        loyalty.read_loyalty(spark, scratch_dir, 0)
