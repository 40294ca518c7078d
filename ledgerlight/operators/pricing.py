"""Product price list: first-seen prices, price tiers and priced lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import MONEY_SUM, money
from ledgerlight.functions.ranking import midrank_bucket


def first_prices(clean: DataFrame) -> DataFrame:
    """First price of each product, ordering its lines by time, row number, price.

    One partial aggregate per product; cancellations count. Columns:
    stock_code, first_price, first_seen, lines."""
    first = F.min(F.struct("invoice_ts", "row_id", "unit_price")).alias("_first")
    return clean.groupBy("stock_code").agg(first, F.count(F.lit(1)).alias("lines")).select(
        "stock_code",
        F.col("_first.unit_price").alias("first_price"),
        F.col("_first.invoice_ts").alias("first_seen"),
        "lines",
    )


def price_tiers(prices: DataFrame, price_col: str = "first_price", k: int = config.PRICE_TIERS) -> DataFrame:
    """Add ``tier`` = mid-rank bucket (1 cheapest .. k) of each product's price."""
    return midrank_bucket(prices, price_col, k, "tier")


def new_products(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Products of the clean lines that the price list does not know (exact code)."""
    return first_prices(clean).join(known.select("stock_code"), on="stock_code", how="left_anti")


def update_price_list(clean: DataFrame, known: DataFrame, k: int = config.PRICE_TIERS) -> DataFrame:
    """Stored prices never change; new products enter at their first price, then
    every product is re-tiered. Columns: stock_code, unit_price, tier, is_new."""
    added = new_products(clean, known).select(
        "stock_code", F.col("first_price").alias("unit_price"), F.lit(1).alias("is_new")
    )
    merged = known.select("stock_code", "unit_price", F.lit(0).alias("is_new")).unionByName(added)
    return price_tiers(merged, "unit_price", k).select("stock_code", "unit_price", "tier", "is_new")


def price_lines(clean: DataFrame, tiers: DataFrame, price_col: str = "first_price") -> DataFrame:
    """Attach each line's product price and tier and compute exact line amounts.

    The price list is a dimension table; AQE broadcasts it when its measured
    size allows and otherwise falls back to a sort-merge join."""
    prices = tiers.select("stock_code", F.col(price_col).alias("first_price"), "tier")
    return add_amounts(clean.join(prices, on="stock_code", how="inner"))


def add_amounts(lines: DataFrame) -> DataFrame:
    """Exact line amounts of lines that carry ``first_price`` and ``tier``.

    Decimal columns ``total_x``, ``list_x``, ``savings_x``, ``cancelled_x`` keep
    sums exact; ``price_ratio`` = first price / paid price."""
    total = money("unit_price") * F.col("quantity")
    listed = money("first_price") * F.col("quantity")
    return (
        lines.withColumn("total_x", total.cast(MONEY_SUM))
        .withColumn("list_x", listed.cast(MONEY_SUM))
        .withColumn("savings_x", (F.col("total_x") - F.col("list_x")).cast(MONEY_SUM))
        .withColumn("cancelled_x", F.when(F.col("is_cancel") == 1, F.col("total_x")).otherwise(F.lit(0)).cast(MONEY_SUM))
        .withColumn("price_ratio", F.col("first_price") / F.col("unit_price"))
    )


def line_amounts(priced: DataFrame) -> DataFrame:
    """The published priced-line table."""
    return priced.select(
        "source_file",
        "row_id",
        "invoice_no",
        "stock_code",
        "first_price",
        "tier",
        F.col("total_x").cast("double").alias("total"),
        F.col("list_x").cast("double").alias("list_total"),
        F.col("savings_x").cast("double").alias("savings"),
        F.col("cancelled_x").cast("double").alias("cancelled_amount"),
        "price_ratio",
    )
