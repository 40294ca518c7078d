"""Customer snapshots as of past days, and the reproducible draws made from them.

A snapshot for day D uses the invoices before D 00:00 (that day's own
invoices are excluded) and measures recency from the latest of them. All
dates are built in one pass: invoices are range-joined to the small table of
dates, then aggregated and ranked per ``snapshot_date``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.functions.expressions import minus_days
from ledgerlight.functions.ranking import rank_counts
from ledgerlight.operators import customers


def snapshot_dates(invoices: DataFrame, days: int = 7, step: int = 1, inclusive: bool = True) -> DataFrame:
    """Trading days near the latest one, newest first, every ``step``-th.

    ``inclusive`` keeps days on or after date(latest) - days (up to days + 1
    dates); otherwise strictly after (up to days). Columns: snapshot_date, seq."""
    day = F.to_date("invoice_ts")
    latest = invoices.agg(F.max(day).alias("_latest"))
    bound = F.date_sub(F.col("_latest"), days)
    keep = day >= bound if inclusive else day > bound
    # One row: the latest day. The kept days are at most days + 1 rows.
    near = invoices.crossJoin(F.broadcast(latest)).where(keep).select(day.alias("snapshot_date")).distinct()
    ordered = near.withColumn("_pos", F.row_number().over(Window.orderBy(F.col("snapshot_date").desc())))
    picked = ordered.where((F.col("_pos") - 1) % step == 0)
    return picked.select("snapshot_date", F.row_number().over(Window.orderBy(F.col("snapshot_date").desc())).cast("int").alias("seq"))


def as_of_dates(invoices: DataFrame, dates: DataFrame, lookback_days: int | None = None) -> DataFrame:
    """Range join: each invoice with every snapshot date D such that
    invoice_ts is at or before D 00:00, optionally also after D 00:00 minus
    ``lookback_days`` days.

    The dates table is tiny (one row per snapshot), so it is broadcast and the
    join runs as a broadcast nested loop over the invoice partitions. The invoices
    are dealt by customer before they multiply, so the features of each date and
    customer are computed where the rows are, without another shuffle."""
    midnight = F.col("snapshot_date").cast("timestamp_ntz")
    cond = F.col("invoice_ts") <= midnight
    if lookback_days is not None:
        cond = cond & (F.col("invoice_ts") > minus_days(midnight, lookback_days))
    # A fixed number of partitions: small ones would be merged by their size before the rows multiply.
    parts = int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return invoices.repartition(parts, "customer_id").join(F.broadcast(dates.select("snapshot_date")), cond, "inner")


def snapshot_scores(expanded: DataFrame, full: bool, features: bool = True) -> DataFrame:
    """Features and scores per (snapshot_date, customer), or the scores without ``features``;
    the anchor of each date is its latest included invoice."""
    anchored = customers.trailing_window(expanded, months=None, by=["snapshot_date"])
    return customers.score_window(anchored, ["snapshot_date"], full, features)


def training_snapshots(windowed: DataFrame, weeks: int = 1, features: bool = True) -> DataFrame:
    """Full features and scores as of each trading day of the last ``weeks``
    weeks (up to 7*weeks + 1 dates), over invoices already limited to the
    scoring window; every date sees all of that window before it."""
    dates = snapshot_dates(windowed, days=7 * weeks, inclusive=True)
    return snapshot_scores(as_of_dates(windowed.drop("anchor"), dates), full=True, features=features)


def rolling_snapshots(
    invoices: DataFrame, months: int = 4, days: int = 7, step: int = 1, full: bool = False, features: bool = True
) -> DataFrame:
    """Features and scores as of each recent day over a sliding look-back of
    30*months days before it (dates strictly after date(latest) - days)."""
    dates = snapshot_dates(invoices, days=days, step=step, inclusive=False)
    return snapshot_scores(as_of_dates(invoices, dates, config.DAYS_PER_MONTH * months), full, features)


def one_row_per_customer(snapshots: DataFrame) -> DataFrame:
    """The oldest snapshot of each customer with its scores (a partial
    aggregate, so a customer's rows never meet in one task)."""
    oldest = F.min_by(F.struct("snapshot_date", *config.SCORE_TARGETS), F.col("snapshot_date")).alias("_row")
    return snapshots.groupBy("customer_id").agg(oldest).select(
        "customer_id", "_row.snapshot_date", *[f"_row.{t}" for t in config.SCORE_TARGETS]
    )


def hash_key(*parts: Column) -> Column:
    """Order key of md5(':'.join(parts)) as a decimal(38,0).

    It is the number of the first 31 hex digits (124 bits), so sorting by it
    sorts by the lower-case hex digest; two digests agreeing in 124 bits are
    the only case it cannot separate."""
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    hi = F.conv(F.substring(h, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(h, 17, 15), 16, 10).cast("decimal(38,0)")
    return (hi * F.lit(2**60).cast("decimal(38,0)") + lo).cast("decimal(38,0)")


def rank_within(df: DataFrame, group: Sequence[str], key: Column, out: str = "_rank") -> DataFrame:
    """0-based position of each row by ``key`` within ``group`` (keys distinct),
    from range-partitioned running counts rather than a per-group sort, so a
    class holding a third of all rows is still split across tasks."""
    keyed = df.withColumn("_key", key)
    counts = keyed.groupBy(*group, F.col("_key").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = rank_counts(counts, list(group)).select(*group, F.col("value").alias("_key"), F.col("lt").alias(out), F.col("n").alias("_n"))
    return keyed.join(ranked, [*group, "_key"], "inner").drop("_key")


def holdout_customers(
    oldest: DataFrame,
    share: float = config.HOLDOUT_SHARE,
    seed: int = config.SEED,
    targets: Sequence[str] = config.HOLDOUT_TARGETS,
) -> DataFrame:
    """Test customers: for each target and class of n customers, the
    floor(share*n/len(targets)) customers with the smallest md5 of
    'seed:target:customer_id'; the distinct union over targets and classes."""
    long = oldest.select(
        "customer_id",
        F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("cls")) for t in targets])),
    )
    key = hash_key(F.lit(seed), F.col("target"), F.col("customer_id"))
    ranked = rank_within(long, ["target", "cls"], key)
    quota = F.floor(F.lit(share) * F.col("_n") / F.lit(len(targets)))
    return ranked.where(F.col("_rank") < quota).select("customer_id").distinct()


def split_by_customer(snapshots: DataFrame, holdout: DataFrame) -> DataFrame:
    """Tag every snapshot row 'test' when its customer is held out, else 'train'."""
    tagged = holdout.select("customer_id", F.lit("test").alias("_split"))
    return snapshots.join(tagged, "customer_id", "left").withColumn(
        "split", F.coalesce(F.col("_split"), F.lit("train"))
    ).drop("_split")


def stratified_folds(
    train: DataFrame, k: int = 3, seed: int = config.SEED, targets: Sequence[str] = config.SCORE_TARGETS
) -> DataFrame:
    """Fold 0..k-1 per target: within each class, rows ordered by the md5 of
    'seed:target:customer_id:yyyy-MM-dd' get folds round-robin."""
    long = train.select(
        "customer_id",
        "snapshot_date",
        F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("cls")) for t in targets])),
    )
    key = hash_key(F.lit(seed), F.col("target"), F.col("customer_id"), F.date_format("snapshot_date", "yyyy-MM-dd"))
    ranked = rank_within(long, ["target", "cls"], key)
    return ranked.select("target", "customer_id", "snapshot_date", (F.col("_rank") % k).cast("int").alias("fold"))


def sample_by_hash(df: DataFrame, n: int, seed: int = config.SEED) -> DataFrame:
    """Exactly n rows (or all) with the smallest md5 of 'seed:customer_id'.

    A top-n plan: each task keeps its n best rows, one small merge follows."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("customer_id").cast("string")))
    return df.withColumn("_h", h).orderBy("_h", "customer_id").limit(n).drop("_h")


def stand_in_predictions(snapshots: DataFrame) -> DataFrame:
    """Scores at the second newest snapshot date as predictions of the newest,
    for customers present at both. Columns: customer_id, target, actual, predicted."""
    dates = snapshots.select("snapshot_date").distinct()
    ranked = dates.withColumn("_pos", F.row_number().over(Window.orderBy(F.col("snapshot_date").desc()))).where(F.col("_pos") <= 2)
    # At most two rows.
    tagged = snapshots.join(F.broadcast(ranked), "snapshot_date")
    newest = tagged.where(F.col("_pos") == 1).select("customer_id", *[F.col(t).alias(f"a_{t}") for t in config.SCORE_TARGETS])
    prev = tagged.where(F.col("_pos") == 2).select("customer_id", *[F.col(t).alias(f"p_{t}") for t in config.SCORE_TARGETS])
    both = newest.join(prev, "customer_id")
    return both.select(
        "customer_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(t).alias("target"), F.col(f"a_{t}").alias("actual"), F.col(f"p_{t}").alias("predicted"))
                    for t in config.SCORE_TARGETS
                ]
            )
        ),
    )


def accuracy_report(pred: DataFrame) -> DataFrame:
    """Accuracy per target plus the mean of the targets' accuracies."""
    per = pred.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy")
    )
    mean = per.agg(F.max("rows").alias("rows"), F.avg("accuracy").alias("accuracy")).where(F.col("rows").isNotNull())
    return per.unionByName(mean.select(F.lit("mean").alias("target"), "rows", "accuracy"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts of (actual, predicted) per target on the fixed label grid
    (1..4, 1..3 for c), zeros included."""
    spark = pred.sparkSession
    grid_rows = [
        (t, a, p)
        for t in config.SCORE_TARGETS
        for a in range(1, (3 if t == "c" else config.SCORE_CLASSES) + 1)
        for p in range(1, (3 if t == "c" else config.SCORE_CLASSES) + 1)
    ]
    grid = spark.createDataFrame(grid_rows, "target string, actual int, predicted int")
    counts = pred.groupBy("target", "actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["target", "actual", "predicted"], "left").select(
        "target", "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
