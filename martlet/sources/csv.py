"""Headed CSV sinks and sources that round-trip every text value.

Spark's CSV writer trims leading and trailing spaces by default and writes null and empty text
alike; both would corrupt tokens such as ``" x"`` or the empty word. These options keep spaces,
write null as ``\\N`` and empty text as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a headed CSV folder (replacing it, or the written partitions when partitioned)."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_csv`, binding columns by the given schema."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    return spark.read.options(**opts).option("enforceSchema", "false").schema(schema).csv(path)


def write_total(total: DataFrame, path: str, name: str) -> None:
    """The one-row total of a frequency table, in ``path/name`` beneath the table's part files."""
    write_csv(total.coalesce(1), f"{path.rstrip('/')}/{name}")


def read_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The frequency table's own part files under ``path`` (not the total folder beneath it)."""
    return read_csv(spark, f"{path.rstrip('/')}/part-*", schema)
