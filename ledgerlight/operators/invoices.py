"""Invoice table: roll-up of priced lines, breakdowns, order gaps, data clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import (
    MONEY_SUM,
    daypart,
    elapsed_days,
    is_cancellation,
    money,
    one_hot,
    ratio_or_zero,
    weekday,
)
from ledgerlight.sources.tables import BREAKDOWN_COLUMNS, INVOICE_COLUMNS

TIERS = range(1, config.PRICE_TIERS + 1)
DAYPARTS = range(1, 4)
WEEKDAYS = range(7)
MONTHS = range(1, 13)


def rollup_invoices(priced: DataFrame) -> DataFrame:
    """One row per invoice from priced lines, in a single aggregate.

    Sums are exact decimals (``total_x`` ...) so tier, daypart and weekday
    spends add up to the total; published columns are doubles. customer_id is
    the smallest on the invoice, invoice_ts the earliest line time."""
    tier_spend = [F.sum(F.when(F.col("tier") == i, F.col("total_x")).otherwise(F.lit(0))).alias(f"_ts{i}") for i in TIERS]
    tier_sav = [F.sum(F.when(F.col("tier") == i, F.col("savings_x")).otherwise(F.lit(0))).alias(f"_tv{i}") for i in TIERS]
    inv = priced.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("invoice_ts"),
        F.min("customer_id").alias("customer_id"),
        F.sum("total_x").cast(MONEY_SUM).alias("total_x"),
        F.sum("list_x").cast(MONEY_SUM).alias("list_x"),
        F.sum("savings_x").cast(MONEY_SUM).alias("savings_x"),
        F.sum("cancelled_x").cast(MONEY_SUM).alias("cancelled_x"),
        *tier_spend,
        *tier_sav,
    )
    dp = daypart("invoice_ts")
    wd = weekday("invoice_ts")
    total = F.col("total_x").cast("double")
    return inv.select(
        "invoice_no",
        "invoice_ts",
        "customer_id",
        total.alias("total"),
        F.col("list_x").cast("double").alias("list_total"),
        F.col("savings_x").cast("double").alias("savings"),
        F.col("cancelled_x").cast("double").alias("cancelled_amount"),
        *[F.col(f"_ts{i}").cast("double").alias(f"tier_spend_{i}") for i in TIERS],
        *[F.col(f"_tv{i}").cast("double").alias(f"tier_savings_{i}") for i in TIERS],
        ratio_or_zero("total_x", "list_x").alias("discount"),
        dp.alias("daypart"),
        *[one_hot(dp, total, j).alias(f"daypart_spend_{j}") for j in DAYPARTS],
        wd.alias("weekday"),
        *[one_hot(wd, total, w).alias(f"weekday_spend_{w}") for w in WEEKDAYS],
    )


def order_gaps(invoices: DataFrame) -> DataFrame:
    """Add ``gap_days``: completed days since the customer's previous invoice
    (ordered by time, then invoice number), 0 for the first.

    One wholesale account can hold a large share of all invoices, so the
    previous invoice is not found with a window over the whole customer.
    Invoices are windowed per (customer, day); the first invoice of a day takes
    the latest time of the customer's previous trading day, found by a window
    over the much smaller per-day table."""
    day = F.to_date("invoice_ts")
    inv = invoices.withColumn("_day", day)
    within = Window.partitionBy("customer_id", "_day").orderBy("invoice_ts", "invoice_no")
    inv = inv.withColumn("_prev", F.lag("invoice_ts").over(within))
    days = inv.groupBy("customer_id", "_day").agg(F.max("invoice_ts").alias("_last"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    days = days.select("customer_id", "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    gap = F.when(prev.isNull(), F.lit(0)).otherwise(elapsed_days(prev, F.col("invoice_ts")))
    return (
        inv.join(days, on=["customer_id", "_day"], how="left")
        .withColumn("gap_days", gap.cast("int"))
        .drop("_day", "_prev", "_prev_day")
    )


def invoice_table(invoices_without_gaps: DataFrame) -> DataFrame:
    """Gaps added and columns in the published order."""
    return order_gaps(invoices_without_gaps).select(*INVOICE_COLUMNS)


def add_late_lines(invoices: DataFrame, late: DataFrame, prices: DataFrame) -> DataFrame:
    """Complete ``invoices`` with the ``late`` lines; all gaps are computed again.

    A product that the price list lacks takes the price of its first late line.
    Adds ``late_lines``, the number of lines added to each invoice. Tier, daypart and
    weekday breakdowns are not corrected, so leave them out of ``invoices``."""
    first = F.min(F.struct("invoice_ts", "row_id", "unit_price")).alias("_first")
    new = late.groupBy("stock_code").agg(first).select("stock_code", F.col("_first.unit_price").alias("_new_price"))
    listed = new.join(prices.select("stock_code", F.col("unit_price").alias("_known_price")), "stock_code", "left").select(
        "stock_code", F.coalesce("_known_price", "_new_price").alias("_list_price")
    )
    added = late.join(listed, "stock_code").groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.min("invoice_ts").alias("_ts"),
        F.min("customer_id").alias("_customer"),
        F.sum(money("unit_price") * F.col("quantity")).cast(MONEY_SUM).alias("_total"),
        F.sum(money("_list_price") * F.col("quantity")).cast(MONEY_SUM).alias("_list"),
    )
    total = (F.col("total").cast(MONEY_SUM) + F.col("_total")).cast(MONEY_SUM)
    list_total = (F.col("list_total").cast(MONEY_SUM) + F.col("_list")).cast(MONEY_SUM)
    cancelled = F.when(is_cancellation("invoice_no") == 1, F.col("_total")).otherwise(F.lit(0))
    changed = {
        "invoice_ts": F.least("invoice_ts", "_ts"),
        "customer_id": F.least("customer_id", "_customer"),
        "total": total.cast("double"),
        "list_total": list_total.cast("double"),
        "savings": (total - list_total).cast("double"),
        "cancelled_amount": (F.col("cancelled_amount").cast(MONEY_SUM) + cancelled).cast("double"),
        "discount": ratio_or_zero(total, list_total),
    }
    joined = invoices.drop("gap_days").join(added, "invoice_no", "left")
    repaired = joined.withColumns({c: F.when(F.col("late_lines") > 0, new).otherwise(F.col(c)) for c, new in changed.items()})
    counted = repaired.withColumn("late_lines", F.coalesce("late_lines", F.lit(0)))
    return order_gaps(counted.drop("_ts", "_customer", "_total", "_list"))


def fill_breakdowns(invoices: DataFrame) -> DataFrame:
    """Empty breakdown cells of a stored table become 0; everything else stays."""
    return invoices.fillna(0.0, subset=BREAKDOWN_COLUMNS)


def month_spend(invoices: DataFrame) -> DataFrame:
    """Add ``month`` and ``month_spend_1..12``: the total in its calendar month's column."""
    m = F.month("invoice_ts")
    return invoices.withColumn("month", m).withColumns(
        {f"month_spend_{i}": one_hot(F.col("month"), F.col("total"), i) for i in MONTHS}
    )


def data_clock(invoices: DataFrame) -> DataFrame:
    """One row: today = latest invoice time, first = earliest, invoices = count;
    1950-01-01 for both times when there is no invoice."""
    empty = F.lit(config.EMPTY_CLOCK.isoformat(sep=" ")).cast("timestamp_ntz")
    return invoices.agg(
        F.coalesce(F.max("invoice_ts"), empty).alias("today"),
        F.coalesce(F.min("invoice_ts"), empty).alias("first"),
        F.count(F.lit(1)).alias("invoices"),
    )
