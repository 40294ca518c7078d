"""Cleaning rules for raw order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import is_cancellation


def keep_country(country: str = config.HOME_COUNTRY) -> Column:
    """Exact country match; 'United Kingdom ' and 'united kingdom' are other countries."""
    return F.col("country") == F.lit(country)


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def not_fee(codes: Sequence[str] = config.FEE_CODES) -> Column:
    """Lines whose stock code is not one of the fee codes (exact text)."""
    return F.col("stock_code").isNull() | ~F.col("stock_code").isin(*codes)


def priced(min_price: float = config.MIN_UNIT_PRICE) -> Column:
    return F.col("unit_price") >= F.lit(min_price)


def keep_rules(
    country: str = config.HOME_COUNTRY,
    fee_codes: Sequence[str] = config.FEE_CODES,
    min_price: float = config.MIN_UNIT_PRICE,
) -> Column:
    """All row-level rules together. They are plain predicates, so Spark pushes
    the country, customer and price tests into the Parquet scan."""
    return keep_country(country) & has_customer() & not_fee(fee_codes) & priced(min_price)


def drop_duplicate_lines(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one line per set of lines equal in the eight data columns (null equals null).

    The kept copy is the one with the smallest (loaded_at, source_file, row_id).
    ``within`` adds grouping columns, e.g. ``source_file`` to find copies only
    inside each file. The lines are first hash-partitioned by invoice number;
    the duplicate grouping and any later per-invoice roll-up reuse that
    partitioning, so the lines are shuffled once. The invoice number is the first key, so
    that the sorted groups leave each invoice's lines together.
    """
    keys = [*config.DATA_COLUMNS, *within]
    first = F.min(F.struct("loaded_at", "source_file", "row_id")).alias("_first")
    return (
        lines.repartition("invoice_no")
        .groupBy(*keys)
        .agg(first)
        .select(
            F.col("_first.source_file").alias("source_file"),
            F.col("_first.loaded_at").alias("loaded_at"),
            F.col("_first.row_id").alias("row_id"),
            *config.DATA_COLUMNS,
        )
    )


def clean_lines(
    lines: DataFrame,
    within: Sequence[str] = (),
    country: str = config.HOME_COUNTRY,
    fee_codes: Sequence[str] = config.FEE_CODES,
    min_price: float = config.MIN_UNIT_PRICE,
) -> DataFrame:
    """Home country, known customer, no fee codes, at least a penny, no exact copies.

    Adds ``is_cancel`` (1 for an upper-case 'C' invoice). Negative quantities
    stay. Columns: source_file, loaded_at, row_id, the data columns, is_cancel.
    """
    kept = lines.where(keep_rules(country, fee_codes, min_price))
    return drop_duplicate_lines(kept, within).withColumn("is_cancel", is_cancellation("invoice_no"))


CLEAN_COLUMNS = ["source_file", "row_id", *config.DATA_COLUMNS, "is_cancel"]


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """The cleaned line table as published: one row per kept line."""
    return clean_lines(lines).select(*CLEAN_COLUMNS)


def suspicious_lines(lines: DataFrame) -> DataFrame:
    """Zero-price lines and negative quantities outside cancellations, with the
    reason; nothing is removed and repeated input rows are listed each time."""
    zero = F.col("unit_price") == 0
    negative = (F.col("quantity") < 0) & ~F.col("invoice_no").startswith(config.CANCEL_PREFIX)
    reason = F.when(zero & negative, "both").when(zero, "zero_price").when(negative, "negative_quantity")
    return lines.where(zero | negative).select(
        "source_file", "row_id", "invoice_no", "stock_code", "quantity", "unit_price", reason.alias("reason")
    )


def late_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Genuine lines whose invoice an earlier file had already brought in part; invoices of ``stored`` are left out.

    A line counts at its first arrival, so copies that are sent again are not late."""
    first = lines.where(keep_rules()).groupBy(*config.DATA_COLUMNS).agg(F.min(F.struct("loaded_at", "source_file", "row_id")).alias("at"))
    file = F.struct("at.loaded_at", "at.source_file")
    kept = first.groupBy("invoice_no").agg(F.min(file).alias("kept"))
    late = first.join(kept, "invoice_no").where(file > F.col("kept")).join(stored.select("invoice_no"), "invoice_no", "left_anti")
    amount = (F.col("unit_price") * F.col("quantity")).alias("amount")
    return late.select("at.source_file", "at.loaded_at", "at.row_id", *config.DATA_COLUMNS, amount, F.col("kept.source_file").alias("kept_file"))
