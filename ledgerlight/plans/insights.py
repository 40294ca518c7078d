"""Questions about customers, products and baskets that go beyond one report:
retention, products bought together, segment profiles and moves, and the lines
behind an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.operators import baskets, cleaning, customers, snapshots as snap_ops
from ledgerlight.operators.invoices import MONTHS, month_spend
from ledgerlight.plans import core, ingest
from ledgerlight.session import materialize
from ledgerlight.sources import tables

# Features of the segment profiles by group.
PROFILE_FEATURES = {
    "general": ["recency", "frequency", "spent_mean", "spent_sum", "gap_days_mean", "gap_days_std", "cancelled_sum"],
    "purchase_habit": [f"{c}_mean" for c in customers.TIER_COLUMNS],
    "time": [f"{c}_mean" for c in (*customers.TIME_COLUMNS, *(f"month_spend_{m}" for m in MONTHS))],
}
# Rows on a page of the segment profiles.
PAGE_ROWS = 50


def invoice_lines(spark: SparkSession, root: str, invoice_no: str | None = None) -> DataFrame:
    """Every received line of one invoice, uncleaned, with the file it came in.

    Without ``invoice_no`` the invoice with the most lines is shown."""
    lines = tables.order_lines(spark, root)
    if invoice_no is not None:
        return lines.where(F.col("invoice_no") == F.lit(invoice_no))
    sizes = lines.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n"))
    longest = sizes.orderBy(F.desc("n"), "invoice_no").limit(1).select("invoice_no")
    return lines.join(F.broadcast(longest), "invoice_no", "left_semi").select(lines.columns)


def late_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Genuine lines that the ingest leaves out because an earlier file had brought part of their invoice."""
    return cleaning.late_lines(tables.order_lines(spark, root), tables.invoice_store(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase and later month: customers who ordered, and what they spent.

    Reads the invoice table that results from ingesting all order files; cancellations do not count."""
    invoices = ingest.run_ingest(spark, root)[0].where(~F.startswith("invoice_no", F.lit(config.CANCEL_PREFIX)))
    month = F.trunc("invoice_ts", "month").alias("month")
    spent = F.sum(F.col("total").cast("decimal(18,4)")).alias("spent")
    monthly = materialize(invoices.groupBy("customer_id", month).agg(spent), "monthly-spend")
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = monthly.agg(F.max("month").alias("last"))
    months = F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort_month", "cohort_size", months)
    orders = monthly.join(firsts, "customer_id").groupBy("cohort_month", "month")
    active = orders.agg(F.count(F.lit(1)).alias("active"), F.sum("spent").cast("double").alias("revenue"))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share at least one in a thousand baskets, with support, confidence and lift."""
    return baskets.frequent_pairs(materialize(baskets.bought(core.cleaned(spark, root)).select("invoice_no", "stock_code"), "baskets"))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer that they never bought and that go best with what they bought."""
    bought = materialize(baskets.bought(core.cleaned(spark, root)), "baskets")
    pairs = materialize(baskets.frequent_pairs(bought.select("invoice_no", "stock_code")), "pairs")
    owned = materialize(bought.select("customer_id", "stock_code").distinct(), "owned-products")
    return baskets.recommend(owned, pairs)


def match_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """The earlier purchases that each cancelled product takes back, and after how many days."""
    return baskets.match_cancellations(baskets.moved_units(core.cleaned(spark, root)))


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean of 39 features per customer segment, beside the mean of all scored customers."""
    windowed = customers.trailing_window(month_spend(core.invoice_rows(spark, root)))
    by_month = windowed.groupBy("customer_id").agg(*[F.avg(f"month_spend_{m}").alias(f"month_spend_{m}_mean") for m in MONTHS])
    scored = customers.score_window(windowed, full=True).join(by_month, "customer_id")
    names = [(group, name) for group, features in PROFILE_FEATURES.items() for name in features]
    scored = materialize(scored.select("segment_code", *[F.col(name).cast("double").alias(name) for _, name in names]), "profiles")
    means = [F.avg(name).alias(name) for _, name in names]
    overall = scored.agg(*[F.avg(name).alias(f"all_{name}") for _, name in names])
    per = scored.groupBy("segment_code").agg(F.count(F.lit(1)).alias("customers"), *means).crossJoin(F.broadcast(overall))
    rows = [
        F.struct(
            F.lit(name).alias("feature"), F.lit(group).alias("feature_group"), F.col("customers"),
            F.col(name).alias("mean"), F.col(f"all_{name}").alias("overall_mean"),
        )
        for group, name in names
    ]
    return per.select("segment_code", F.inline(F.array(*rows)))


def page_segment_profiles(spark: SparkSession, root: str, page: int | None = None) -> DataFrame:
    """The segment profiles in order of segment and feature, fifty rows a page; all pages without ``page``."""
    # One window over all rows: there are at most 768 segments with 39 features each.
    position = F.row_number().over(Window.orderBy("segment_code", "feature")).cast("long")
    rows = segment_profiles(spark, root).withColumn("position", position)
    rows = rows.withColumn("page", F.expr(f"(position - 1) div {PAGE_ROWS} + 1"))
    columns = ["position", "page", "segment_code", "feature", "feature_group", "customers", "mean", "overall_mean"]
    return (rows if page is None else rows.where(F.col("page") == page)).select(*columns)


def segment_migration(spark: SparkSession, root: str, months: int = 4, days: int = 400, step: int = 3) -> DataFrame:
    """How many customers moved from one segment to another between neighbouring snapshots.

    Code 0 stands for customers without a row on one of the two dates."""
    scores = snap_ops.rolling_snapshots(core.invoice_rows(spark, root), months, days, step, features=False)
    snaps = materialize(scores.select("customer_id", "segment_code", "snapshot_date"), "year-of-snapshots")
    # One row per date, at most days / step of them.
    dates = snaps.select("snapshot_date").distinct()
    following = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    pairs = dates.select(F.col("snapshot_date").alias("previous_date"), following.alias("snapshot_date")).where("snapshot_date is not null")
    before = snaps.toDF("customer_id", "from_code", "previous_date").join(F.broadcast(pairs), "previous_date")
    after = snaps.withColumnRenamed("segment_code", "to_code").join(F.broadcast(pairs), "snapshot_date")
    moves = before.join(after, ["customer_id", "snapshot_date", "previous_date"], "full")
    codes = [F.coalesce(c, F.lit(0)).alias(c) for c in ("from_code", "to_code")]
    return moves.groupBy("snapshot_date", *codes, "previous_date").agg(F.count(F.lit(1)).alias("customers"))
