"""Word counts kept current as zip archives land, each member counted on its own.

The stream reads new zip files (``binaryFile``), or archive rows landed as Parquet files, and
handles each micro-batch with
``foreachBatch``: archives already counted in an earlier batch (same path) are skipped, the rest
are unpacked on the executors, undecodable members go to the quarantine, and the batch's word
counts are stored as one ``batch_id`` partition of a delta table. Every write replaces its own
``batch_id`` partition, so a replayed batch changes nothing; the running counts are the sum of
the deltas.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.operators import tokens as tok
from martlet.sources.archives import BINARY_FILE_SCHEMA, quarantined_members, text_members, unpack_archives


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    archives = batch.select("path", "content").dropDuplicates(["path"])
    try:
        seen = spark.read.parquet(f"{state_dir}/seen").where(F.col("batch_id") != batch_id).select("path")
        archives = archives.join(seen, "path", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    unpacked = unpack_archives(archives).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _overwrite_batch(quarantined_members(unpacked), f"{state_dir}/quarantine", batch_id)
        counts = tok.document_word_counts(tok.with_tokens(text_members(unpacked)), keep_empty=True)
        _overwrite_batch(counts, f"{state_dir}/deltas", batch_id)
        _overwrite_batch(archives.select("path"), f"{state_dir}/seen", batch_id)
    finally:
        unpacked.unpersist()


def start_word_counts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_path: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
    file_format: str = "binaryFile",
) -> StreamingQuery:
    """Count the archives under ``source_dir``: zip files, or with ``file_format="parquet"`` files
    of ``(path, content)`` rows."""
    if file_format == "binaryFile":
        reader = spark.readStream.format(file_format).schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.zip")
    else:
        reader = spark.readStream.format(file_format).schema("path string, content binary")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.load(source_dir)
        .writeStream.foreachBatch(lambda df, bid: count_batch(spark, df, bid, state_dir))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current counts: the per-batch deltas summed per word."""
    return (
        spark.read.parquet(f"{state_dir}/deltas")
        .groupBy("word")
        .agg(F.sum("count").cast("long").alias("count"))
    )
