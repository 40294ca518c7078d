"""Customer features over a trailing window and the five RFMDC scores.

Every function takes optional ``by`` columns (for example ``snapshot_date``)
so the same code scores one moment or many snapshots at once: windows,
aggregates and rankings are then taken per ``by`` group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import MONEY_SUM, count_upto, elapsed_days, minus_days, money
from ledgerlight.functions.ranking import add_midrank_buckets
from ledgerlight.session import materialize

BASE_STATS = ("sum", "mean", "min", "max", "std")
SHORT_STATS = ("sum", "mean", "std")
MONEY_FEATURES = (("spent", "total"), ("savings", "savings"), ("cancelled", "cancelled_amount"))
SPREAD_FEATURES = (("gap_days", "gap_days"), ("discount", "discount"))

BASE_FEATURES = [
    "last_invoice",
    "recency",
    "frequency",
    *[f"{name}_{s}" for name, _ in MONEY_FEATURES for s in BASE_STATS],
    *[f"{name}_{s}" for name, _ in SPREAD_FEATURES for s in ("mean", "min", "max", "std")],
    "cancel_ratio",
]

TIER_COLUMNS = [f"tier_spend_{i}" for i in range(1, config.PRICE_TIERS + 1)] + [
    f"tier_savings_{i}" for i in range(1, config.PRICE_TIERS + 1)
]
TIME_COLUMNS = [f"daypart_spend_{j}" for j in range(1, 4)] + [f"weekday_spend_{w}" for w in range(7)]
FULL_EXTRA_FEATURES = [f"{c}_{s}" for c in TIER_COLUMNS for s in BASE_STATS] + [
    f"{c}_{s}" for c in TIME_COLUMNS for s in SHORT_STATS
]
FULL_FEATURES = BASE_FEATURES + FULL_EXTRA_FEATURES

SCORE_COLUMNS = ["r", "f", "m", "d", "c", "segment_code"]
# What the scores are taken from.
RANKED = ["recency", "frequency", "spent_x", "savings_x", "cancelled_x"]


def _std(col: Column) -> Column:
    """Sample standard deviation; 0 for a single value."""
    return F.when(F.count(col) > 1, F.stddev_samp(col)).otherwise(F.when(F.count(col) == 1, F.lit(0.0)))


def _stat(col: Column, stat: str) -> Column:
    c = col.cast("double")
    return {
        "sum": F.sum(c),
        "mean": F.avg(c),
        "min": F.min(c),
        "max": F.max(c),
        "std": _std(c),
    }[stat]


def trailing_window(
    invoices: DataFrame,
    months: int = config.WINDOW_MONTHS,
    until: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep invoices with invoice_ts > anchor - 30*months days, where anchor is
    the latest remaining invoice time (per ``by`` group), after an optional
    inclusive upper bound ``until``. Adds ``anchor``.

    The anchor table has one row per group, so it is broadcast."""
    inv = invoices if until is None else invoices.where(F.col("invoice_ts") <= until)
    anchors = inv.groupBy(*by).agg(F.max("invoice_ts").alias("anchor"))
    joined = inv.join(F.broadcast(anchors), on=list(by), how="inner") if by else inv.crossJoin(F.broadcast(anchors))
    if months is None:
        return joined
    return joined.where(F.col("invoice_ts") > minus_days(F.col("anchor"), config.DAYS_PER_MONTH * months))


def customer_aggregates(windowed: DataFrame, by: Sequence[str] = (), full: bool = False) -> DataFrame:
    """One aggregate per (by, customer): recency, frequency and statistics of
    spend, savings, cancellations, gaps and discount; with ``full`` also the
    tier, daypart and weekday breakdowns (107 features in all).

    Keeps exact decimal sums ``spent_x``, ``savings_x``, ``cancelled_x`` for
    ranking. ``cancel_ratio`` is added by :func:`cancel_scores`."""
    exprs = [
        F.max("invoice_ts").alias("last_invoice"),
        F.max("anchor").alias("anchor"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
    ]
    for name, col in MONEY_FEATURES:
        exprs.append(F.sum(money(col)).cast(MONEY_SUM).alias(f"{name}_x"))
        exprs.append(F.avg(money(col)).cast("double").alias(f"{name}_mean"))
        exprs += [_stat(F.col(col), s).alias(f"{name}_{s}") for s in ("min", "max", "std")]
    for name, col in SPREAD_FEATURES:
        exprs += [_stat(F.col(col), s).alias(f"{name}_{s}") for s in ("mean", "min", "max", "std")]
    if full:
        exprs += [_stat(F.col(c), s).alias(f"{c}_{s}") for c in TIER_COLUMNS for s in BASE_STATS]
        exprs += [_stat(F.col(c), s).alias(f"{c}_{s}") for c in TIME_COLUMNS for s in SHORT_STATS]
    agg = windowed.groupBy(*by, "customer_id").agg(*exprs)
    return agg.withColumn("recency", elapsed_days("last_invoice", "anchor")).withColumns(
        {f"{name}_sum": F.col(f"{name}_x").cast("double") for name, _ in MONEY_FEATURES}
    )


def _cancel_class_exact(spent: Column, cancelled: Column, cuts: Sequence[str] = config.CANCEL_CUTS) -> Column:
    """Class of a finite ratio cancelled/spent, compared exactly:
    1 if -ratio < cut1, 2 if -ratio < cut2, else 3 (spent must not be 0)."""
    c1, c2 = (F.lit(Decimal(c)) for c in cuts)
    neg = -cancelled
    pos_case = F.when(neg < c1 * spent, 1).when(neg < c2 * spent, 2).otherwise(3)
    neg_case = F.when(neg > c1 * spent, 1).when(neg > c2 * spent, 2).otherwise(3)
    return F.when(spent > 0, pos_case).otherwise(neg_case)


def cancel_scores(profile: DataFrame, by: Sequence[str] = (), among: DataFrame | None = None) -> DataFrame:
    """Add ``cancel_ratio`` and the cancel class ``c``. The groups are those of ``among``, if
    given, of which ``profile`` holds some rows.

    ratio = cancelled / spent. A customer who cancelled with zero net spend
    (x/0) takes the largest finite ratio of the group, hence its class, which is
    the smallest class among finite ratios since the class falls as the ratio
    rises; 0/0 is null with class 3, as is x/0 when no finite ratio exists."""
    s, c = F.col("spent_x"), F.col("cancelled_x")
    finite = s != 0
    ratio = c.cast("double") / s.cast("double")
    cls = _cancel_class_exact(s, c)
    group = (profile if among is None else among).groupBy(*by).agg(
        F.max(F.when(finite, ratio)).alias("_max_ratio"), F.min(F.when(finite, cls)).alias("_min_cls")
    )
    joined = profile.join(F.broadcast(group), on=list(by), how="inner") if by else profile.crossJoin(F.broadcast(group))
    return joined.withColumns(
        {
            "cancel_ratio": F.when(finite, ratio).when(c != 0, F.col("_max_ratio")),
            "c": F.when(finite, cls).when(c != 0, F.coalesce(F.col("_min_cls"), F.lit(3))).otherwise(F.lit(3)),
        }
    ).drop("_max_ratio", "_min_cls")


def rfm_scores(
    profile: DataFrame, by: Sequence[str] = (), k: int = config.SCORE_CLASSES, among: DataFrame | None = None
) -> DataFrame:
    """Add r, f, m, d from exact mid-rank buckets within each ``by`` group (of ``among``, if given) and
    the five-digit ``segment_code`` (needs ``c`` from :func:`cancel_scores`).

    r = b(recency), 1 most recent; f = k+1-b(frequency), 1 most frequent;
    m = k+1-b(spend), 1 spends most; d = k+1-b(savings), so the largest
    reductions (most negative savings) get k."""
    metrics = {
        "_br": F.col("recency"),
        "_bf": F.col("frequency"),
        "_bm": F.col("spent_x"),
        "_bd": F.col("savings_x"),
    }
    top = F.lit(k + 1)
    scored = add_midrank_buckets(profile, metrics, k, by=by, among=among).select(
        *profile.columns,
        F.col("_br").alias("r"),
        (top - F.col("_bf")).alias("f"),
        (top - F.col("_bm")).alias("m"),
        (top - F.col("_bd")).alias("d"),
    )
    code = F.col("r") * 10000 + F.col("f") * 1000 + F.col("m") * 100 + F.col("d") * 10 + F.col("c")
    return scored.withColumn("segment_code", code.cast("int"))


def score_window(windowed: DataFrame, by: Sequence[str] = (), full: bool = False, features: bool = True) -> DataFrame:
    """Features and the five scores of every customer in a windowed invoice set.

    The features are stored first: the scores read them several times, and each time
    would aggregate the invoices again. Without ``features``, only what the scores
    are taken from is stored and returned with them."""
    profile = customer_aggregates(windowed, by, full)
    profile = materialize(profile if features else profile.select(*by, "customer_id", *RANKED), "profiles")
    return rfm_scores(cancel_scores(profile, by), by)


def profiles_at(invoices: DataFrame, moments: DataFrame, months: int = config.WINDOW_MONTHS) -> DataFrame:
    """What the scores need of every customer at each of many moments.

    ``invoices`` has ``landed``, the time from which an invoice counts (null: always);
    ``moments`` has ``moment`` and ``anchor``, the latest invoice time by then, which
    never falls. An invoice therefore enters a customer's window once and leaves it once:
    the sums change only there, and are carried over the moments between two changes
    instead of being taken anew at each. Columns: moment, anchor, customer_id, recency,
    frequency, spent_x, savings_x, cancelled_x."""
    # One row: the moments in order, and the time at which each one's window opens. They are
    # as many as the order files, not as the invoices. Before the first invoice any time will do.
    opens = F.coalesce(minus_days("anchor", config.DAYS_PER_MONTH * months), F.lit("0001-01-01").cast("timestamp_ntz"))
    listed = moments.agg(F.array_sort(F.collect_list(F.struct("moment", "anchor", opens.alias("opens")))).alias("_moments"))
    enters = count_upto("_moments.moment", "landed", below=True)
    leaves = count_upto("_moments.opens", "invoice_ts", below=True)
    amounts = {f"{name}_x": money(col) for name, col in MONEY_FEATURES}
    placed = invoices.crossJoin(F.broadcast(listed)).select(
        "customer_id", "invoice_ts", enters.alias("enters"), leaves.alias("leaves"), *[v.alias(x) for x, v in amounts.items()]
    )
    turns = F.array(F.struct(F.col("enters").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("leaves").alias("at"), F.lit(-1).alias("sign")))
    changes = placed.where("enters < leaves").select("customer_id", "invoice_ts", *amounts, F.inline(turns))
    changes = changes.groupBy("customer_id", "at").agg(
        F.sum("sign").alias("frequency"),
        F.max("invoice_ts").alias("last_invoice"),
        *[F.sum(F.when(F.col("sign") > 0, F.col(x)).otherwise(-F.col(x))).cast(MONEY_SUM).alias(x) for x in amounts],
    )
    in_order = Window.partitionBy("customer_id").orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    held = changes.select(
        "customer_id",
        "at",
        F.lead("at").over(in_order).alias("until"),
        F.sum("frequency").over(so_far).cast("int").alias("frequency"),
        F.max("last_invoice").over(so_far).alias("last_invoice"),
        *[F.sum(x).over(so_far).cast(MONEY_SUM).alias(x) for x in amounts],
    )
    # A fixed number of parts: small ones would be merged by their size before the rows multiply.
    parts = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = materialize(held.where("frequency > 0").repartition(parts, "customer_id", "at"), "customer-states")
    each = held.crossJoin(F.broadcast(listed)).withColumn("_m", F.explode(F.slice("_moments", F.col("at") + 1, F.col("until") - F.col("at"))))
    return each.select(
        "_m.moment", "_m.anchor", "customer_id", elapsed_days("last_invoice", "_m.anchor").alias("recency"), "frequency", *amounts
    )
