"""Explicit schemas of the raw input tables and readers that bind columns by name.

The raw tables keep the dirt of the exports they come from (text dates, ids without leading
zeros, rate dictionaries as text); typing happens in the operators so that every rule is visible.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("row_num", T.LongType()),
        T.StructField("t_dat", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales_channel_id", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("current_exchange_rate", T.StringType()),
    ]
)

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("product_type_name", T.StringType()),
        T.StructField("product_group_name", T.StringType()),
        T.StructField("colour_group_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("detail_desc", T.StringType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("fn", T.DoubleType()),
        T.StructField("active", T.DoubleType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

TEXT_ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "text_archives": TEXT_ARCHIVES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export whose columns are all text and type it by name.

    An unnamed first header cell (Spark names it ``_c0``) is taken as ``row_num`` when the
    schema has one and the file does not. Columns are bound by header name, not position;
    values that do not cast become null; columns the file lacks are null.
    """
    raw = spark.read.option("header", "true").csv(path)
    present = set(raw.columns)
    if "row_num" in schema.fieldNames() and "row_num" not in present and "_c0" in present:
        raw = raw.withColumnRenamed("_c0", "row_num")
        present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its explicit schema (columns bound by name):
    ``<name>.parquet`` when present, else a headed CSV export ``<name>.csv``."""
    schema = SCHEMAS[name]
    try:
        return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) or name == "text_archives":
            raise
    return read_raw_csv(spark, f"{tables_dir.rstrip('/')}/{name}.csv", schema)


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def read_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def read_text_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_archives")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")
