"""Batch jobs over the stored tables: cleaning, pricing, invoices and scores.

Each job takes a SparkSession and the folder that holds the tables and
returns a DataFrame; nothing is collected. Jobs compose the operators, so
Catalyst sees one plan and reuses shared shuffles (the cleaned lines feed
both the price list and the invoice roll-up)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.operators import cleaning, customers, invoices, pricing
from ledgerlight.functions.expressions import minus_days
from ledgerlight.session import materialize
from ledgerlight.sources import tables

SCORE_OUTPUT = ["customer_id", "r", "f", "m", "d", "c", "segment_code"]
PROFILE_OUTPUT = ["customer_id", *customers.BASE_FEATURES]


# ---- building blocks -------------------------------------------------------


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """All order lines cleaned as one batch (internal columns kept)."""
    return cleaning.clean_lines(tables.order_lines(spark, root))


def priced_lines(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned lines with their product's price and tier. The lines and the price list
    are stored first, since ranking the prices and pricing the lines read them several times.

    Spark knows the size of the stored price list before it plans the join, so it sends a
    small list to the lines instead of shuffling the lines by product."""
    clean = materialize(cleaned(spark, root), "clean-lines")
    tiers = pricing.price_tiers(materialize(pricing.first_prices(clean), "first-prices"))
    return pricing.price_lines(clean, materialize(tiers, "price-tiers"))


def priced_rows(spark: SparkSession, root: str) -> DataFrame:
    """The priced lines, stored once for jobs that read them from many branches (price deciles, invoices, baskets)."""
    return materialize(priced_lines(spark, root), "priced-lines")


def built_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The invoice table built from all order lines, gaps over all history."""
    return invoices_of(priced_lines(spark, root))


def invoices_of(priced: DataFrame) -> DataFrame:
    """The invoice table of priced lines. The invoices are stored before their gaps are found,
    which reads them twice: the lines are rolled up once."""
    return invoices.invoice_table(materialize(invoices.rollup_invoices(priced), "rolled-up-invoices"))


def invoice_rows(spark: SparkSession, root: str) -> DataFrame:
    """The invoice table, stored once for jobs that read it from many branches
    (anchors, aggregates, rankings, snapshot dates)."""
    return materialize(built_invoices(spark, root), "invoices")


def windowed_invoices(
    spark: SparkSession, root: str, months: int = config.WINDOW_MONTHS, until=None
) -> DataFrame:
    return customers.trailing_window(invoice_rows(spark, root), months, until)


def scores_of(inv: DataFrame, months: int = config.WINDOW_MONTHS, until=None, full: bool = False) -> DataFrame:
    return customers.score_window(customers.trailing_window(inv, months, until), full=full)


# ---- published jobs --------------------------------------------------------


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that pass the shop's cleaning rules, with a cancel flag."""
    return cleaned(spark, root).select(*cleaning.CLEAN_COLUMNS)


def suspicious_lines(spark: SparkSession, root: str) -> DataFrame:
    """Zero prices and negative quantities outside cancellations, before cleaning."""
    return cleaning.suspicious_lines(tables.order_lines(spark, root))


def first_prices(spark: SparkSession, root: str) -> DataFrame:
    """First-seen price of each product in time order."""
    return pricing.first_prices(cleaned(spark, root)).select("stock_code", "first_price", "first_seen")


def price_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Five price tiers of the products by mid-rank of their first price."""
    return pricing.price_tiers(pricing.first_prices(cleaned(spark, root))).select("stock_code", "first_price", "tier")


def line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each clean line priced against its product's first price and tier."""
    return pricing.line_amounts(priced_lines(spark, root))


def build_invoices(spark: SparkSession, root: str) -> DataFrame:
    """The invoice table with tier, daypart and weekday breakdowns and gaps, written and read back."""
    return invoice_rows(spark, root)


def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Whole days since each customer's previous invoice."""
    return built_invoices(spark, root).select("invoice_no", "customer_id", "invoice_ts", "gap_days")


def data_clock(spark: SparkSession, root: str) -> DataFrame:
    """The data's 'today' and first invoice time."""
    return invoices.data_clock(built_invoices(spark, root))


def invoice_month_spend(spark: SparkSession, root: str) -> DataFrame:
    """Invoice totals spread over twelve calendar-month columns."""
    cols = ["invoice_no", "month", *[f"month_spend_{m}" for m in invoices.MONTHS]]
    return invoices.month_spend(built_invoices(spark, root)).select(*cols)


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """R, F, M, D, C scores and segment code of customers active in the last 150 days."""
    return scores_of(invoice_rows(spark, root)).select(*SCORE_OUTPUT)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """The 27 base features per customer over the last 150 days."""
    return scores_of(invoice_rows(spark, root)).select(*PROFILE_OUTPUT)


def score_stored_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Scores over the saved invoice table as stored."""
    return scores_of(tables.invoice_store(spark, root)).select(*SCORE_OUTPUT)


def score_customers_as_of(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Scores as they stood at a past moment (default: 30 days before the latest invoice).

    Only invoices up to ``as_of`` count; the 150-day window ends at the latest
    of them. Gaps keep their all-history values."""
    inv = invoice_rows(spark, root)
    if as_of is None:
        latest = inv.agg(F.max("invoice_ts").alias("latest"))
        until = F.col("_until")
        inv = inv.crossJoin(F.broadcast(latest.select(minus_days(F.col("latest"), 30).alias("_until"))))
        return scores_of(inv, until=until).select(*SCORE_OUTPUT)
    until = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return scores_of(inv, until=until).select(*SCORE_OUTPUT)
