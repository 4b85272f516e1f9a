"""Visits of users, kept current while events arrive in any order.

State is held per user and day: the events of that day, so that repeated ones count once, and late ones count however late
they are. Each time a day gains events, its sessions are reported anew. Sessions that go on over midnight are joined on
reading, where only the first and the last session of each day can take part.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.streaming.keyed import start_keyed

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
_SESSION = "session_start timestamp_ntz, session_end timestamp_ntz, events bigint, purchases bigint, value double"
DAYS = f"user_id bigint, day date, known int, sessions array<struct<{_SESSION}>>"
GAP = dt.timedelta(minutes=30)


def day_sessions(days: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The sessions of each user and day from its different events (column ``held``)."""
    session = lambda start, end, events, purchases, value: F.struct(
        start.alias("session_start"), end.alias("session_end"), events.alias("events"), purchases.alias("purchases"), value.alias("value")
    )
    bought = lambda e: e["purchase"].cast("long")

    def add(found: Column, e: Column) -> Column:
        last = F.get(found, F.size(found) - 1)
        value = F.when(last["value"].isNull(), e["value"]).otherwise(last["value"] + F.coalesce(e["value"], F.lit(0.0)))
        grown = session(last["session_start"], e["ts"], last["events"] + 1, last["purchases"] + bought(e), value)
        begun = session(e["ts"], e["ts"], F.lit(1).cast("long"), bought(e), e["value"])
        goes_on = e["ts"] - last["session_end"] <= F.lit(gap)
        return F.when(goes_on, F.concat(F.slice(found, F.lit(1), F.size(found) - 1), F.array(grown))).otherwise(F.concat(found, F.array(begun)))

    none = F.array().cast(f"array<struct<{_SESSION}>>")
    return days.select("user_id", "day", F.size("held").alias("known"), F.aggregate(F.sort_array("held"), none, add).alias("sessions"))


def start_sessions(
    spark: SparkSession, source_dir: str, days_path: str, checkpoint_path: str, gap: dt.timedelta = GAP, available_now: bool = True
) -> StreamingQuery:
    """Keep the sessions of every user and day under ``days_path``; events without a time or a user are left out."""
    events = spark.readStream.schema(EVENTS).parquet(source_dir).where("ts IS NOT NULL AND user_id IS NOT NULL")
    slim = events.select(
        "user_id", F.to_date("ts").alias("day"), "ts", "value", (F.col("event_type") == "purchase").alias("purchase"),
        F.md5(F.to_json(F.struct(*events.columns)).cast("binary")).alias("digest"),
    ).fillna(False, ["purchase"])
    events_of_day = F.collect_set(F.struct("ts", "digest", "purchase", "value")).alias("held")
    return start_keyed(slim, ["user_id", "day"], events_of_day, lambda days: day_sessions(days, gap), days_path, checkpoint_path, available_now)


def read_sessions(spark: SparkSession, days_path: str, gap: dt.timedelta = GAP) -> DataFrame:
    """``user_id, session_start, session_end, events, purchases, value`` of every session so far, for the same ``gap``."""
    # Events are never taken back, so the latest report of a day is the one that knows most of them.
    days = spark.read.schema(DAYS).parquet(days_path).groupBy("user_id", "day").agg(F.max_by("sessions", "known").alias("sessions"))
    parts = days.select("user_id", F.size("sessions").alias("n"), F.posexplode("sessions").alias("at", "s")).select("user_id", "n", "at", "s.*")
    inner = (F.col("at") > 0) & (F.col("at") < F.col("n") - 1)
    columns = ["user_id", "session_start", "session_end", "events", "purchases", "value"]
    by_time = Window.partitionBy("user_id").orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(by_time)
    starts = F.coalesce(pause > F.lit(gap), F.lit(True)).cast("int")
    joined = (
        parts.where(~inner).withColumn("starts", starts).withColumn("number", F.sum("starts").over(by_time)).groupBy("user_id", "number").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "purchases", "value")],
        )
    )
    return parts.where(inner).select(*columns).unionByName(joined.select(*columns))
