"""Typed readers of the shop's stored tables (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("row_id", LongType()),
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
    ]
)

_TIER_COLS = [f"tier_spend_{i}" for i in range(1, 6)] + [f"tier_savings_{i}" for i in range(1, 6)]
_DAYPART_COLS = [f"daypart_spend_{j}" for j in range(1, 4)]
_WEEKDAY_COLS = [f"weekday_spend_{w}" for w in range(7)]
BREAKDOWN_COLUMNS = _TIER_COLS + _DAYPART_COLS + _WEEKDAY_COLS

INVOICE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("customer_id", LongType()),
        StructField("total", DoubleType()),
        StructField("list_total", DoubleType()),
        StructField("savings", DoubleType()),
        StructField("cancelled_amount", DoubleType()),
        *[StructField(c, DoubleType()) for c in _TIER_COLS],
        StructField("discount", DoubleType()),
        StructField("daypart", IntegerType()),
        *[StructField(c, DoubleType()) for c in _DAYPART_COLS],
        StructField("weekday", IntegerType()),
        *[StructField(c, DoubleType()) for c in _WEEKDAY_COLS],
        StructField("gap_days", IntegerType()),
    ]
)
INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]

PRICE_SCHEMA = StructType(
    [
        StructField("stock_code", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("tier", IntegerType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_file", StringType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("position", LongType()),
        StructField("customer_id", LongType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINE_SCHEMA,
    "invoice_store": INVOICE_SCHEMA,
    "price_store": PRICE_SCHEMA,
    "customer_requests": REQUEST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference).

    Columns are selected by name and cast to the declared types, so a table
    written with a wider or reordered schema reads the same."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


def invoice_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_store")


def price_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_store")


def customer_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_requests")
