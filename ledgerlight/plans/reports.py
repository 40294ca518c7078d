"""Sales and data-quality reports and the notebook roll-ups, as jobs over the
stored tables. Each chart of the exploration work is re-aimed as the table
behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import minus_days, weekday_label
from ledgerlight.operators import customers, history, stats
from ledgerlight.operators.invoices import MONTHS
from ledgerlight.plans import core
from ledgerlight.session import materialize
from ledgerlight.sources import tables

# ---- raw and cleaned lines ---------------------------------------------------


def lines_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Raw line count per exact country value, largest first."""
    lines = tables.order_lines(spark, root)
    return lines.groupBy("country").agg(F.count(F.lit(1)).alias("lines")).orderBy(F.desc("lines"), "country")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every column of the raw order lines, with the row count."""
    return stats.null_counts(tables.order_lines(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers, invoices, trading days and products in the cleaned lines."""
    clean = core.cleaned(spark, root)
    return clean.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct(F.to_date("invoice_ts")).alias("days"),
        F.count_distinct("stock_code").alias("products"),
    )


def line_price_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Price decile of every clean line by the price paid."""
    return history.price_deciles(core.priced_lines(spark, root)).select("source_file", "row_id", "unit_price", "decile")


def weighted_price_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Decile one-hots weighted by quantity, unit price and discount rate."""
    return history.weighted_deciles(history.price_deciles(core.priced_lines(spark, root)))


def basket_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Invoice x product summed quantities, non-zero cells only, written as a table."""
    return materialize(history.basket_quantities(core.cleaned(spark, root)), "basket-quantities")


def discounts_of(priced: DataFrame) -> DataFrame:
    """Invoice x product summed discount rates of priced lines."""
    return history.basket_discounts(history.weighted_deciles(history.price_deciles(priced), keep=["invoice_no", "stock_code"]))


def basket_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Invoice x product summed discount rates, non-zero cells only, written as a table."""
    return materialize(discounts_of(core.priced_rows(spark, root)), "basket-discounts")


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's five latest invoices flattened into 125 columns."""
    return history_of(core.priced_rows(spark, root))


def history_of(priced: DataFrame) -> DataFrame:
    """The purchase history of stored priced lines."""
    weighted = history.weighted_deciles(history.price_deciles(priced), keep=["invoice_no", "total_x"])
    return history.purchase_history(weighted, history.invoice_summary(priced))


def invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """Notebook invoice roll-up with units and discount rate."""
    return history.invoice_summary(core.priced_lines(spark, root))


def invoice_rollup_by_spec(spark: SparkSession, root: str, spec=None) -> DataFrame:
    """Per-invoice roll-up driven by a column -> aggregate map."""
    spec = spec or {"total": "sum", "customer_id": "mean", "invoice_ts": "min"}
    lines = core.priced_lines(spark, root).withColumn("total", F.col("total_x").cast("double"))
    return history.rollup_by_spec(lines, "invoice_no", spec)


def suspicious_lines(spark: SparkSession, root: str) -> DataFrame:
    return core.suspicious_lines(spark, root)


def customer_invoice_history(spark: SparkSession, root: str, customer_id: int | None = 19001) -> DataFrame:
    """One customer's invoices in time order with their 1-based position.

    The customer filter is a plain predicate; the position is numbered per day
    and offset by the counts of earlier days, so even the largest account is
    not ordered in a single task."""
    inv = core.invoice_rows(spark, root)
    cols = ["invoice_no", "invoice_ts", "total", "savings", "cancelled_amount", "gap_days"]
    if customer_id is None:
        return inv.where(F.lit(False)).select(*cols, F.lit(0).alias("seq"))
    mine = inv.where(F.col("customer_id") == F.lit(customer_id)).withColumn("_day", F.to_date("invoice_ts"))
    numbered = stats.sequence_number(mine, ["invoice_ts", "invoice_no"], "_day", "seq")
    return numbered.select(*cols, "seq")


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Whole purchase life per customer."""
    return history.customer_lifetime(history.invoice_summary(core.priced_lines(spark, root)))


def lifetime_scores(spark: SparkSession, root: str) -> DataFrame:
    """Notebook lifetime scores in four classes each."""
    return history.lifetime_scores(customer_lifetime(spark, root))


# ---- invoice reports -----------------------------------------------------------


def _revenue(group_col, name: str, inv: DataFrame) -> DataFrame:
    return inv.groupBy(group_col.alias(name)).agg(
        F.sum(F.col("total").cast("decimal(18,4)")).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
    )


def sales_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return _revenue(F.dayofmonth("invoice_ts"), "day", core.built_invoices(spark, root)).select("day", "revenue", "invoices")


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return _revenue(F.hour("invoice_ts"), "hour", core.built_invoices(spark, root)).select("hour", "revenue", "invoices")


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    inv = core.built_invoices(spark, root)
    return inv.groupBy(F.weekday("invoice_ts").alias("weekday")).agg(
        F.first(weekday_label("invoice_ts")).alias("label"),
        F.sum(F.col("total").cast("decimal(18,4)")).cast("double").alias("revenue"),
        F.avg("total").alias("mean_invoice"),
        F.count(F.lit(1)).alias("invoices"),
    )


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    inv = core.built_invoices(spark, root)
    tagged = inv.select(
        "total",
        F.inline(
            F.array(
                F.struct(F.lit("year_month").alias("grain"), F.date_format("invoice_ts", "yyyy-MM").alias("period")),
                F.struct(F.lit("month").alias("grain"), F.date_format("invoice_ts", "MM").alias("period")),
            )
        ),
    )
    return tagged.groupBy("grain", "period").agg(
        F.sum(F.col("total").cast("decimal(18,4)")).cast("double").alias("revenue"),
        F.avg("total").alias("mean_invoice"),
        F.count(F.lit(1)).alias("invoices"),
    )


def savings_by_month(spark: SparkSession, root: str) -> DataFrame:
    inv = core.built_invoices(spark, root)
    start = F.trunc(F.to_date("invoice_ts"), "month")
    agg = inv.groupBy(start.alias("month_start")).agg(
        F.sum(F.col("savings").cast("decimal(18,4)")).cast("double").alias("savings_sum"),
        F.avg("savings").alias("savings_mean"),
        F.stddev_samp("savings").alias("_sd"),
        F.count(F.lit(1)).alias("_n"),
    )
    se = F.when(F.col("_n") > 1, F.col("_sd") / F.sqrt(F.col("_n")))
    return agg.select(
        "month_start",
        F.date_format("month_start", "yyyy - MMM").alias("label"),
        "savings_sum",
        "savings_mean",
        se.alias("se"),
        (F.col("savings_mean") - se).alias("low"),
        (F.col("savings_mean") + se).alias("high"),
    )


def savings_by_tier(spark: SparkSession, root: str) -> DataFrame:
    inv = core.built_invoices(spark, root)
    tiers = range(1, config.PRICE_TIERS + 1)
    agg = inv.agg(
        *[F.avg(f"tier_savings_{i}").alias(f"m{i}") for i in tiers],
        *[F.sum(F.col(f"tier_savings_{i}").cast("decimal(18,4)")).cast("double").alias(f"s{i}") for i in tiers],
    )
    rows = [F.struct(F.lit(i).alias("tier"), F.col(f"m{i}").alias("mean_savings"), F.col(f"s{i}").alias("total_savings")) for i in tiers]
    return agg.select(F.inline(F.array(*rows)))


def shipments_by_month(spark: SparkSession, root: str) -> DataFrame:
    inv = core.built_invoices(spark, root).where(F.col("cancelled_amount") == 0)
    return inv.groupBy(F.month("invoice_ts").alias("month")).agg(F.count(F.lit(1)).alias("shipments"))


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    inv = core.invoice_rows(spark, root)
    anchor = inv.agg(F.max("invoice_ts").alias("_anchor"))
    recent = F.col("invoice_ts") > minus_days(F.col("_anchor"), 30)
    return (
        inv.crossJoin(F.broadcast(anchor))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(recent).alias("orders_30d"))
    )


def orders_per_customer_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(orders_per_customer(spark, root), "orders", 10)


def describe_invoices(spark: SparkSession, root: str) -> DataFrame:
    cols = ["total", "list_total", "savings", "cancelled_amount", "discount", "gap_days"]
    return stats.describe(core.invoice_rows(spark, root), cols)


def invoice_value_box_stats(spark: SparkSession, root: str) -> DataFrame:
    inv = core.invoice_rows(spark, root)
    tagged = inv.select(
        "total",
        F.inline(
            F.array(
                F.struct(F.lit("hour").alias("by"), F.hour("invoice_ts").alias("_group")),
                F.struct(F.lit("month").alias("by"), F.month("invoice_ts").alias("_group")),
            )
        ),
    )
    return stats.box_stats(tagged, "total", ["by", "_group"]).withColumnRenamed("_group", "value")


def invoice_correlations(spark: SparkSession, root: str) -> DataFrame:
    s = invoice_summary(spark, root).select(
        "total",
        "discount_rate",
        F.month("invoice_ts").alias("month"),
        F.dayofmonth("invoice_ts").alias("day"),
        F.hour("invoice_ts").alias("hour"),
    )
    return stats.correlations(s, ["total", "discount_rate", "month", "day", "hour"])


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, invoices and commonest description per product, best sellers first."""
    sold = core.priced_lines(spark, root).where(F.col("is_cancel") == 0)
    totals = sold.groupBy("stock_code").agg(
        F.sum("total_x").cast("double").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("invoice_no").alias("invoices"),
    )
    desc_counts = sold.where(F.col("description").isNotNull()).groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    top_desc = desc_counts.groupBy("stock_code").agg(
        F.min_by("description", F.struct((-F.col("n")).alias("neg"), F.col("description"))).alias("description")
    )
    return totals.join(top_desc, "stock_code", "left").orderBy(F.desc("revenue"), "stock_code")


def product_prices(spark: SparkSession, root: str) -> DataFrame:
    """First price, tier and the spread of paid prices per product."""
    priced = core.priced_lines(spark, root)
    return priced.groupBy("stock_code").agg(
        F.first("first_price").alias("first_price"),
        F.first("tier").alias("tier"),
        F.avg("unit_price").alias("mean_paid"),
        F.min("unit_price").alias("min_paid"),
        F.max("unit_price").alias("max_paid"),
        F.count(F.lit(1)).alias("lines"),
    )


# ---- customer reports --------------------------------------------------------------


def customer_month_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer in the scoring window: sum, mean and deviation of spend per calendar month."""
    from ledgerlight.operators.invoices import month_spend

    win = customers.trailing_window(month_spend(core.invoice_rows(spark, root)))
    exprs = []
    for m in MONTHS:
        c = F.col(f"month_spend_{m}")
        exprs += [
            F.sum(c).alias(f"month_spend_{m}_sum"),
            F.avg(c).alias(f"month_spend_{m}_mean"),
            customers._std(c).alias(f"month_spend_{m}_std"),
        ]
    return win.groupBy("customer_id").agg(*exprs)


def tag_invoices_with_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice with its customer's r, f, m, d (null when not scored)."""
    inv = core.invoice_rows(spark, root)
    scores = core.scores_of(inv).select("customer_id", "r", "f", "m", "d")
    return inv.select("invoice_no", "customer_id", "total").join(scores, "customer_id", "left").select(
        "invoice_no", "customer_id", "total", "r", "f", "m", "d"
    )


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Customers in each segment code, and their share of all scored customers."""
    sizes = core.score_customers(spark, root).groupBy("segment_code").agg(F.count(F.lit(1)).alias("customers"))
    # There are at most 768 codes, so one task can add them up.
    everyone = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return sizes.withColumn("share", F.col("customers") / everyone)


def rarest_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    sizes = segment_sizes(spark, root)
    return stats.top_k(sizes, [F.col("customers").asc(), F.col("segment_code").asc()], k).select("rank", "segment_code", "customers")


def frequency_thresholds(spark: SparkSession, root: str, thresholds=(1, 2, 4)) -> DataFrame:
    prof = core.customer_profile(spark, root)
    agg = prof.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col("frequency") <= t).alias(f"t{t}") for t in thresholds])
    rows = [F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").alias("customers"), (F.col(f"t{t}") / F.col("_all")).alias("share")) for t in thresholds]
    return agg.select(F.inline(F.array(*rows)))


def pair_density(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Customers per (m, x bin, y bin) for every ordered pair of four features."""
    scored = core.scores_of(core.invoice_rows(spark, root))
    names = ["recency", "frequency", "spent_sum", "savings_sum"]
    binned = stats.equal_width_bins_many(scored.select("m", *names), names, bins)
    pairs = [
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"{x}_bin").alias("x_bin"), F.col(f"{y}_bin").alias("y_bin"))
        for x in names
        for y in names
        if x != y
    ]
    long = binned.select("m", F.inline(F.array(*pairs)))
    return long.groupBy("m", "x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("customers"))

