"""Mid-rank buckets and exact quantiles against brute force on small made-up values."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlight.functions.ranking import add_midrank_buckets, midrank_bucket, midrank_buckets


def brute_bucket(values, k):
    vals = [v for v in values if v is not None]
    n = len(vals)
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        lt = sum(1 for x in vals if x < v)
        le = sum(1 for x in vals if x <= v)
        out.append((k * (lt + le) + 2 * n - 1) // (2 * n))
    return out


@pytest.mark.parametrize("k", [4, 5, 10])
def test_bucket_equals_brute_force(spark, k):
    rng = random.Random(k)
    values = [rng.choice([None, *range(30)]) for _ in range(400)] + [7] * 50
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.b for r in midrank_bucket(df, "v", k, "b", ranges=7).collect()}
    want = brute_bucket(values, k)
    assert [got[i] for i in range(len(values))] == want


def test_single_value_and_constant(spark):
    one = spark.createDataFrame([(1, 3.5)], "id int, v double")
    assert midrank_bucket(one, "v", 5, "b").first().b == 3
    const = spark.createDataFrame([(i, 2.0) for i in range(9)], "id int, v double")
    assert {r.b for r in midrank_bucket(const, "v", 4, "b").collect()} == {2}


def test_grouped_multi_metric(spark):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 9), rng.randint(-5, 5)) for g in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, id int, a int, b int")
    got = midrank_buckets(df, ["g", "id"], {"a": F.col("a"), "b": F.col("b")}, 4, by=["g"], ranges=5).collect()
    got = {(r.g, r.id): (r.a, r.b) for r in got}
    for g in range(3):
        part = [r for r in rows if r[0] == g]
        wa = brute_bucket([r[2] for r in part], 4)
        wb = brute_bucket([r[3] for r in part], 4)
        for r, x, y in zip(part, wa, wb):
            assert got[(g, r[1])] == (x, y)


def test_buckets_are_added_without_shuffling_the_rows(spark):
    rows = [(g, i, i % 7 if i % 5 else None) for g in range(2) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, id int, a int").repartition(3, "id").withColumn("part", F.spark_partition_id())
    added = add_midrank_buckets(df, {"b": F.col("a")}, 4, by=["g"]).withColumn("now", F.spark_partition_id()).collect()
    assert len(added) == len(rows) and all(r.part == r.now for r in added)
    for g in range(2):
        part = sorted((r for r in added if r.g == g), key=lambda r: r.id)
        assert [r.b for r in part] == brute_bucket([r.a for r in part], 4)


def test_many_distinct_values_in_uneven_groups_get_their_exact_buckets(spark):
    draw = np.random.default_rng(8)
    frame = pd.DataFrame({"day": draw.choice([1, 2, 3], 5000, p=[0.9, 0.09, 0.01])})
    frame["value"] = (draw.normal(size=5000) * 10.0 ** frame["day"]).round(2)
    frame.loc[::3, "value"] = 0.25  # a third of all rows share one value
    found = add_midrank_buckets(spark.createDataFrame(frame), {"bucket": F.col("value")}, 4, by=["day"], ranges=8).toPandas()
    for _, rows in found.groupby("day"):
        values = np.sort(rows["value"])
        both = np.searchsorted(values, rows["value"]) + np.searchsorted(values, rows["value"], side="right")
        assert ((4 * both + 2 * len(rows) - 1) // (2 * len(rows)) == rows["bucket"]).all()
