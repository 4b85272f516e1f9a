"""Streams whose results follow from all that has arrived for each key.

Spark's own aggregation holds the state, so that a key costs no call into Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def replace_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write what a batch reports, in place of what an earlier try of the same batch wrote."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    )


def start_keyed(
    stream: DataFrame, keys: list[str], held: Column, report: Callable[[DataFrame], DataFrame], path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    """Keep the aggregate ``held`` of each key. What ``report`` makes of the keys with new rows is stored under ``path``, by batch.

    The state may outgrow memory, hence the RocksDB state store, which is set for this query alone."""
    spark = stream.sparkSession
    writer = (
        stream.groupBy(*keys).agg(held).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda rows, batch_id: replace_batch(report(rows), batch_id, path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)
