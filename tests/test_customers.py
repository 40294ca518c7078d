"""Customer features, snapshots, draws and statistics against pandas and plain Python."""

import datetime as dt
import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.ml.features import fit_scaler, scaled_long
from ledgerlight.operators import customers, snapshots
from ledgerlight.plans import core, reports


def test_scaler_gives_zero_mean_and_unit_deviation(spark):
    table = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 6.0, 5.0)], "id long, a double, b double")
    rows = scaled_long(table, fit_scaler(table, ["a", "b"]), ["id"], ["a", "b"]).collect()
    a = np.array([r.z for r in sorted(rows) if r.feature == "a"])
    np.testing.assert_allclose(a, (np.array([1, 2, 6]) - 3) / np.std([1, 2, 6]))
    assert {r.z for r in rows if r.feature == "b"} == {0.0}


def digest(*parts):
    return hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()


def test_accuracy_and_confusion(spark):
    rows = [(1, "r", 1, 1), (2, "r", 2, 1), (1, "c", 3, 3), (2, "c", 3, 3)]
    table = spark.createDataFrame(rows, "customer_id long, target string, actual int, predicted int")
    assert {r.target: r.accuracy for r in snapshots.accuracy_report(table).collect()} == {"r": 0.5, "c": 1.0, "mean": 0.75}
    cells = {tuple(r[:3]): r.rows for r in snapshots.confusion_matrix(table).collect()}
    assert len(cells) == 4 * 16 + 9 and {k: n for k, n in cells.items() if n} == {("r", 1, 1): 1, ("r", 2, 1): 1, ("c", 3, 3): 2}


def test_pair_density_counts_every_customer_once_per_pair(spark, sf0001):
    scored = core.scores_of(core.invoice_rows(spark, sf0001)).select("m", "recency", "frequency").toPandas()
    place = lambda v: np.minimum(((v - v.min()) / ((v.max() - v.min()) / 10)).astype(float).apply(np.floor).astype(int) + 1, 10)
    want = Counter(zip(scored.m, place(scored.recency), place(scored.frequency)))
    cells = reports.pair_density(spark, sf0001).collect()
    assert {(r.m, r.x_bin, r.y_bin): r.customers for r in cells if (r.x, r.y) == ("recency", "frequency")} == want
    assert set(Counter((r.x, r.y) for r in cells)) == {(r.y, r.x) for r in cells} and sum(r.customers for r in cells) == 12 * len(scored)


def test_purchase_history_shows_the_latest_invoices(spark, sf0001):
    summary = reports.invoice_summary(spark, sf0001).toPandas().sort_values(["invoice_ts", "invoice_no"], ascending=False)
    got = reports.purchase_history(spark, sf0001).toPandas().set_index("customer_id")
    assert len(got.columns) == 125 and len(got) == summary.customer_id.nunique()
    for customer, mine in summary.groupby("customer_id", sort=False):
        row, latest = got.loc[customer], mine.head(5)
        padded = lambda values: list(values) + [0.0] * (5 - len(latest))
        np.testing.assert_allclose([row[f"inv{j}_total"] for j in range(1, 6)], padded(latest.total), atol=1e-6)
        assert [row[f"inv{j}_hour"] for j in range(1, 6)] == padded(latest.invoice_ts.dt.hour)
        spread = [sum(row[f"inv{j}_spend_decile_{i}"] for i in range(1, 11)) for j in range(1, 6)]
        np.testing.assert_allclose(spread, padded(latest.total), atol=1e-6)


def test_profiles_at_many_moments_equal_those_taken_one_by_one(spark):
    draw, day = np.random.default_rng(4), dt.timedelta(days=1)
    start = dt.datetime(2023, 1, 1)
    # Made-up invoices of nine customers over 400 days; some land late, some were there from the start.
    rows = []
    for _ in range(300):
        at = start + int(draw.integers(0, 400)) * day
        landed = None if at < start + 60 * day else at + int(draw.choice([1, 2, 90])) * day
        rows.append((int(draw.integers(0, 9)), at, landed, float(draw.integers(-5, 50)), float(draw.integers(-9, 1)), 0.0))
    schema = "customer_id long, invoice_ts timestamp_ntz, landed timestamp_ntz, total double, savings double, cancelled_amount double"
    invoices, times = spark.createDataFrame(rows, schema), [start + d * day for d in (0, 70, 71, 200, 330, 600)]
    known = {m: [r for r in rows if r[2] is None or r[2] <= m] for m in times}
    moments = spark.createDataFrame([(m, max(r[1] for r in known[m])) for m in times], "moment timestamp_ntz, anchor timestamp_ntz")
    want = set()
    for m, held in known.items():
        anchor = max(r[1] for r in held)
        for c in range(9):
            mine = [r for r in held if r[0] == c and r[1] > anchor - 150 * day]
            if mine:
                want.add((m, c, (anchor - max(r[1] for r in mine)).days, len(mine), sum(r[3] for r in mine), sum(r[4] for r in mine)))
    found = customers.profiles_at(invoices, moments).collect()
    assert {(r.moment, r.customer_id, r.recency, r.frequency, float(r.spent_x), float(r.savings_x)) for r in found} == want
    assert len(found) == len(want)
