"""Partitioned mart stores.

A store is one folder of Parquet (or CSV) files partitioned by the mart's identity, e.g.
``mart_month=2020-01/mart_currency=EUR``. Writes use dynamic partition overwrite, so a job
replaces exactly the marts it built and leaves every other partition alone; reads prune to the
partitions asked for.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.sources.csv import CSV_OPTIONS
from martlet.sources.workspace import exists


def clear_partition(
    spark: SparkSession, root: str, schema: T.StructType, partition: dict[str, str], fmt: str = "parquet"
) -> None:
    """Replace the rows of one stored partition by none, which a dynamic overwrite cannot do."""
    folder = "/".join(f"{c}={v}" for c, v in partition.items())
    spark.createDataFrame([], schema).write.mode("overwrite").format(fmt).save(f"{root}/{folder}")


class MartStore:
    """A store of marts keyed by ``partition_cols`` (all written as text)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition_cols: list[str],
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)
        self.fmt = fmt

    @property
    def full_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [T.StructField(c, T.StringType()) for c in self.partition_cols]
        return T.StructType(fields)

    def write(
        self, df: DataFrame, files_per_mart: int | None = None, replaced: Iterable[tuple[str, ...]] = (), rebalance: bool = True
    ) -> None:
        """Replace the partitions present in ``df`` (which carries the partition columns), and those
        whose keys ``replaced`` names: a rebuilt mart that comes out empty loses its stored rows.

        Rows are rebalanced on the partition columns first (adaptive execution then aims for
        files of the advisory partition size and splits skewed marts), so a job writing many
        months does not leave one small file per task and month. ``files_per_mart`` instead
        fixes the number of files per written mart. Rows that lie by partition already, as those read
        from partitioned files do, need no ``rebalance``.
        """
        out = df.select(*self.full_schema.fieldNames())
        if files_per_mart:
            spread = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(files_per_mart))
            out = out.repartition(*[F.col(c) for c in self.partition_cols], spread)
        elif rebalance:
            out = out.hint("rebalance", *self.partition_cols)
        replaced, written = sorted(replaced), Observation()
        if replaced:
            holds = lambda key: reduce(and_, (F.col(c) == v for c, v in zip(self.partition_cols, key, strict=True)))
            out = out.observe(written, *[F.count_if(holds(key)).alias(str(k)) for k, key in enumerate(replaced)])
        writer = (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols)
        )
        if self.fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(self.root)
        else:
            # Customer ids are hexadecimal text, which Spark's default codec hardly shortens.
            writer.option("compression", "zstd").format(self.fmt).save(self.root)
        emptied = [key for k, key in enumerate(replaced) if not written.get[str(k)]]
        for key in set(emptied) & self.stored_keys() if emptied else ():
            clear_partition(self.spark, self.root, self.schema, dict(zip(self.partition_cols, key, strict=True)), self.fmt)

    def read(self) -> DataFrame:
        """Every stored row with its partition columns; empty when nothing is stored yet."""
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.full_schema)
        reader = self.spark.read.schema(self.full_schema)
        if self.fmt == "csv":
            return reader.options(**{**CSV_OPTIONS, "emptyValue": ""}).csv(self.root)
        return reader.format(self.fmt).load(self.root)

    def inventory(self) -> DataFrame:
        """Stored marts with their row counts: one row per partition holding rows."""
        return self.read().groupBy(*self.partition_cols).agg(F.count(F.lit(1)).alias("rows"))

    def stored_keys(self, **fixed: str) -> set[tuple[str, ...]]:
        """Partition keys (in ``partition_cols`` order) of marts holding rows, optionally filtered.

        The result has one entry per stored mart, which is bounded by the store's partition
        count rather than its data.
        """
        inv = self.inventory()
        for col, value in fixed.items():
            inv = inv.where(F.col(col) == value)
        return {tuple(r[c] for c in self.partition_cols) for r in inv.collect()}
