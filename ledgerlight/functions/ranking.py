"""Mid-rank buckets, computed exactly and without a single-partition window.

For a value v among n values of its group, with lt values below v and le values
at or below v, the bucket of k is ceil(k * (lt + le) / (2n)), i.e. the bucket of
its mid-rank percentile. Equal values share a bucket and buckets may be empty;
a single value lands in the middle bucket. The integer form
(k * (lt + le) + 2n - 1) div 2n is the definition; no floating point is involved.

At scale a global ``Window.orderBy`` would pull every distinct value into one
task. Instead the distinct values of each group are cut into ranges at
approximate quantiles, running counts are taken inside each range in parallel,
and the counts of the ranges before are added from a small per-range table.
Approximate cut points only affect balance, never the answer, because every
copy of a value falls in the same range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.expressions import count_upto

# Ranges per ranking group: the parallelism of the running counts.
DEFAULT_RANGES = 64


def _bucket_formula(k: Column | int, lt: Column, le: Column, n: Column) -> Column:
    k = F.lit(k) if isinstance(k, int) else k
    two_n = F.lit(2) * n
    return ((k * (lt + le) + two_n - F.lit(1)) / two_n).cast("long").cast("int")


def rank_counts(counts: DataFrame, group: Sequence[str], ranges: int = DEFAULT_RANGES, few_groups: bool = True) -> DataFrame:
    """Add exact ``lt``, ``le`` and ``n`` to a table of distinct values.

    ``counts`` has the group columns, ``value`` (distinct within its group) and
    ``cnt`` (copies of that value). The result keeps those columns. With
    ``few_groups`` false the number of groups grows with the data, and Spark
    decides by their size how the tables of groups are joined.
    """
    group = list(group)
    send = F.broadcast if few_groups else (lambda df: df)
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(*group).agg(
        F.percentile_approx("value", fractions).alias("_cuts"),
        F.sum("cnt").alias("n"),
    )
    # One row per group: the group count is fixed by the caller (metrics x dates), not the data.
    ranged = counts.join(send(cuts), on=group, how="inner") if group else counts.crossJoin(F.broadcast(cuts))
    ranged = ranged.withColumn("_range", F.size(F.filter("_cuts", lambda c: c <= F.col("value")))).drop("_cuts")

    per_range = ranged.groupBy(*group, "_range").agg(F.sum("cnt").alias("_range_cnt"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_offset", F.coalesce(F.sum("_range_cnt").over(before), F.lit(0))).drop("_range_cnt")

    running = Window.partitionBy(*group, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(send(offsets), on=[*group, "_range"], how="inner")
        .withColumn("le", F.col("_offset") + F.sum("cnt").over(running))
        .withColumn("lt", F.col("le") - F.col("cnt"))
        .drop("_range", "_offset")
    )


def bucket_table(
    df: DataFrame, value: str | Column, k: int, by: Sequence[str] = (), ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Distinct non-null values of ``value`` per ``by`` group with their mid-rank bucket."""
    v = F.col(value) if isinstance(value, str) else value
    counts = df.where(v.isNotNull()).groupBy(*by, v.alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = rank_counts(counts, by, ranges)
    return ranked.select(*by, "value", _bucket_formula(k, F.col("lt"), F.col("le"), F.col("n")).alias("bucket"))


def midrank_bucket(
    df: DataFrame, value: str, k: int, out: str, by: Sequence[str] = (), ranges: int = DEFAULT_RANGES
) -> DataFrame:
    """Add ``out`` = mid-rank bucket (1..k) of column ``value`` within each ``by`` group.

    Null values get a null bucket and do not count in n."""
    table = bucket_table(df, value, k, by, ranges).withColumnRenamed("value", value).withColumnRenamed("bucket", out)
    return df.join(table, on=[*by, value], how="left")


def _bucket_floors(long: DataFrame, group: Sequence[str], k: Column, ranges: int) -> DataFrame:
    """The smallest value of each bucket: (group columns, bucket, floor).

    ``long`` has the group columns, among them ``metric``, and ``value``. The cuts
    between ranges are the same for all groups of a metric."""
    fractions = [i / ranges for i in range(1, ranges)]
    # Ranges need no exact numbers: equal values become equal doubles, and their order stays.
    long = long.withColumn("_near", F.col("value").cast("double"))
    cuts = long.groupBy("metric").agg(F.percentile_approx("_near", fractions).alias("_cuts"))
    # One row per metric.
    ranged = long.join(F.broadcast(cuts), "metric").withColumn("_range", count_upto("_cuts", "_near", 1 << ranges.bit_length()))
    counted = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_cnt"), F.min("value").alias("floor"))
    upto = F.sum("_cnt").over(Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    counted = counted.withColumns({"_le": upto, "n": F.sum("_cnt").over(Window.partitionBy(*group))}).withColumn("_lt", F.col("_le") - F.col("_cnt"))
    lowest = _bucket_formula(k, F.col("_lt"), F.col("_lt") + 1, F.col("n"))
    highest = _bucket_formula(k, F.col("_le") - 1, F.col("_le"), F.col("n"))
    within = counted.where(lowest == highest).select(*group, lowest.alias("bucket"), "floor")

    # At most k - 1 ranges of each group hold the end of a bucket.
    split = counted.where(lowest != highest).select(*group, "_range", "floor", "_lt", "n")
    values = ranged.join(F.broadcast(split), [*group, "_range"]).groupBy(*group, "_range", "floor", "_lt", "n", "value")
    running = Window.partitionBy(*group, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.agg(F.count(F.lit(1)).alias("_cnt")).withColumn("_le", F.col("_lt") + F.sum("_cnt").over(running))
    bucket = _bucket_formula(k, F.col("_le") - F.col("_cnt"), F.col("_le"), F.col("n"))
    ranked = ranked.select(*group, bucket.alias("bucket"), F.col("value").alias("floor"))
    return within.unionByName(ranked).groupBy(*group, "bucket").agg(F.min("floor").alias("floor"))


def add_midrank_buckets(
    df: DataFrame,
    metrics: Mapping[str, Column],
    k: int | Mapping[str, int],
    by: Sequence[str] = (),
    value_type: str = "decimal(38,4)",
    ranges: int = DEFAULT_RANGES,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add one mid-rank bucket column per metric, ranked within each ``by`` group
    of ``df``, or of ``among`` where ``df`` holds only some of its rows.

    The metrics are unpivoted to (metric, value) rows and counted in ranges of values.
    Most ranges lie within one bucket; only where a bucket ends inside a range are its
    distinct values ranked. A bucket never falls as the value rises, so the smallest
    value of each bucket is all that the rows need: a table of at most ``k`` values per
    metric and group is broadcast, and neither ``df`` nor its values are shuffled as a
    whole. Values are cast to ``value_type`` so that they stack."""
    by, names = list(by), list(metrics)
    ks = {m: (k[m] if isinstance(k, Mapping) else k) for m in names}
    values = {m: metrics[m].cast(value_type) for m in names}
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in values.items()])
    long = (df if among is None else among).select(*by, F.inline(entries)).where(F.col("value").isNotNull())

    k_col = F.lit(0)
    for m in names:
        k_col = F.when(F.col("metric") == m, F.lit(ks[m])).otherwise(k_col)
    floors = _bucket_floors(long, [*by, "metric"], k_col, ranges)
    step = F.struct("floor", "bucket")
    steps = floors.groupBy(*by).agg(*[F.collect_list(F.when(F.col("metric") == m, step)).alias(f"_steps_{m}") for m in names])

    joined = df.join(F.broadcast(steps), on=by, how="left") if by else df.crossJoin(F.broadcast(steps))

    def bucket_of(m: str) -> Column:
        reached = F.filter(f"_steps_{m}", lambda s: s["floor"] <= values[m])
        return F.array_max(F.transform(reached, lambda s: s["bucket"]))

    return joined.withColumns({m: bucket_of(m) for m in names}).drop(*[f"_steps_{m}" for m in names])


def midrank_buckets(
    df: DataFrame,
    key: Sequence[str],
    metrics: Mapping[str, Column],
    k: int | Mapping[str, int],
    by: Sequence[str] = (),
    value_type: str = "decimal(38,4)",
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """``key`` and the mid-rank bucket of each metric, as :func:`add_midrank_buckets` finds them."""
    return add_midrank_buckets(df, metrics, k, by, value_type, ranges).select(*key, *metrics)
