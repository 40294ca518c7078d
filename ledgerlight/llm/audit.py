"""How text filters interact: what each removes in every possible order.

A document matters to the audit only through the set of filters that it fails, its
part and its labels. All documents are therefore counted into few cells first, one per
set of failed filters, and each cell then replays every order of the filters."""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerlight.llm.storage import Workspace

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
# The last filter is failed by copies of another document, the others by single texts.
FILTERS = "ABCDE"
COPY = 1 << len(FILTERS) - 1
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def failed_filters(text: str) -> int:
    """Which filters a text fails, as bits in the order of ``FILTERS``.

    Under 200 words; under half of the words distinct; over one character in fifty a
    capital; any code symbol. White space is ASCII white space."""
    raw = text.encode()
    words = raw.split()
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 2 * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    )
    return sum(fails << place for place, fails in enumerate(failed))


@F.arrow_udf(IntegerType())
def text_mask(texts: pa.Array) -> pa.Array:
    return pa.array([failed_filters(t or "") for t in texts.to_pylist()], pa.int32())


def failure_cells(df: DataFrame, labels: DataFrame, space: Workspace, key: str, text: str, part: str) -> DataFrame:
    """Documents, good ones and toxic ones for each ``part`` and set ``mask`` of failed filters.

    Of equal texts, all but the one with the smallest key fail as copies. One row per
    distinct text is enough to tell: its first document is moved from the copies to
    the originals, so that no group of copies ever meets in one place."""
    read = df.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
        text_mask(F.col(text)).alias("mask"),
    )
    marks = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col("quality").eqNullSafe(1).cast("int")).alias("good"),
        F.max(F.col("toxic").eqNullSafe(1).cast("int")).alias("toxic"),
    )
    marked = read.join(marks, "key", "left").fillna(0, ["good", "toxic"])
    first = F.min(F.struct(F.col("key").isNull(), "key")).alias("first")
    texts = space.keep(
        marked.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count("*").alias("n"), first), "texts"
    )
    originals = texts.groupBy("digest").agg(F.min(F.struct("first", "mask", "part", "good", "toxic")).alias("o")).select("o.*")
    cell = lambda mask, n: F.struct(mask.alias("mask"), n.alias("n"))
    moved = originals.select(
        "part", "good", "toxic",
        F.inline(F.array(cell(F.col("mask"), F.lit(1).cast("long")), cell(F.col("mask") + COPY, F.lit(-1).cast("long")))),
    )
    counted = texts.select("part", "good", "toxic", F.col("mask") + COPY, "n").union(moved.select("part", "good", "toxic", "mask", "n"))
    return counted.toDF("part", "good", "toxic", "mask", "n").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def replay(cell: Column, orders: Column) -> Column:
    """Counts of one cell after each step of each order, all steps in one array."""
    nothing = F.lit(0).cast("long")

    def step(done: Column, place: Column) -> Column:
        fails = F.getbit(cell.mask, place) == 1
        gone = done.gone
        counts = F.struct(
            place.alias("filter"),
            F.when(~gone & ~fails, cell.n).otherwise(nothing).alias("kept"),
            F.when(~gone & fails, cell.n).otherwise(nothing).alias("removed"),
            F.when(gone & fails, cell.n).otherwise(nothing).alias("redundant"),
            F.when(fails & (F.bit_count(cell.mask) == 1), cell.n).otherwise(nothing).alias("unique_fails"),
            F.when(~gone & fails, cell.good).otherwise(nothing).alias("good_lost"),
            F.when(~gone & fails, cell.toxic).otherwise(nothing).alias("toxic_lost"),
        )
        return F.struct((gone | fails).alias("gone"), F.concat(done.steps, F.array(counts)).alias("steps"))

    steps = "array<struct<filter:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(steps).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda done: done.steps)))


def audit_filters(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What each filter keeps and removes in every order of the filters, by part of the table.

    Filters A to D are those of :func:`failed_filters`; E fails texts that are equal to
    one with a smaller key. Returns for each part, ``filter_order`` and
    ``step`` the counts ``kept`` (after the step), ``removed``, ``redundant`` (failing,
    but removed earlier), ``unique_fails`` (failing this filter alone), ``good_lost``
    and ``toxic_lost`` (removed ones with that label), and ``shapley``, what the step's
    filter removes over all orders together.

    A null text is empty, a null part the empty string; an empty part and a null one
    are counted together. A row without a key has no labels and comes after all
    others; of rows that repeat both key and text, all but one are copies. A key
    labelled twice is good or toxic if any of its labels says so. An empty table gives
    no rows."""
    places = range(len(FILTERS))
    orders = F.lit([list(order) for order in permutations(places)])
    cells = failure_cells(df, labels, Workspace(df.sparkSession, "audit"), key, text, part)
    # A part has at most one cell for each set of filters, so its cells fit one array.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def add(total: Column, more: Column) -> Column:
        return F.zip_with(total, more, lambda a, b: F.struct(a["filter"].alias("filter"), *((a[c] + b[c]).alias(c) for c in COUNTS)))

    empty = F.struct(*(F.lit(0).cast(t).alias(c) for c, t in (("mask", "int"), ("n", "long"), ("good", "long"), ("toxic", "long"))))
    summed = parts.withColumn("steps", F.aggregate("cells", replay(empty, orders), lambda total, cell: add(total, replay(cell, orders))))
    by_filter = F.transform(
        F.lit(list(places)),
        lambda place: F.aggregate(
            F.filter("steps", lambda s: s["filter"] == place), F.lit(0).cast("long"), lambda total, s: total + s.removed
        ),
    )
    rows = summed.withColumn("by_filter", by_filter).select("part", "by_filter", F.posexplode("steps").alias("at", "s"))
    names = F.lit(["".join(order) for order in permutations(FILTERS)])
    return rows.select(
        "part",
        F.get(names, F.expr(f"at div {len(FILTERS)}").cast("int")).alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"),
        *(F.col(f"s.{c}") for c in COUNTS),
        F.get("by_filter", F.col("s.filter")).alias("shapley"),
    )
