"""Tuning on small invented tables."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from ledgerlight.plans import models


def _table(spark):
    # The class depends on four signs at once, which a single split cannot tell.
    x = np.random.default_rng(0).normal(size=(400, 3))
    label = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(int) + 1
    rows = [(Vectors.dense(v.tolist()), int(y), i % 3) for i, (v, y) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, ["features", "m", "fold_m"]).coalesce(1).cache()


def test_prediction_is_refused_before_training(spark, tmp_path):
    with pytest.raises(RuntimeError, match="no trained score models"):
        models.load_score_models(spark, str(tmp_path))


def test_requests_are_refused_before_training_and_answered_in_published_tables(spark, sf0001):
    folder = f"{sf0001}/."  # a name of its own, so no other test's models are found
    with pytest.raises(RuntimeError, match="no trained score models"):
        models.predict_requested_scores(spark, folder)
    models.fit_score_models(spark, folder, [])
    told = models.predict_requested_scores(spark, folder)
    scores, missing = models.published_predictions(spark, folder)
    asked = {tuple(r) for r in models.requested_ids(models.read_customer_requests(spark, folder)).collect()}
    answered = {(r.request_file, r.customer_id) for r in told.collect()}
    assert answered == {(r.request_file, r.customer_id) for r in scores.collect()}
    left = {(r.request_file, r.customer_id) for r in missing.collect()}
    assert answered and left and answered | left == asked and not answered & left


def test_decay_counts_right_answers_by_day(spark):
    class Fixed:
        trained_at = dt.datetime(2023, 1, 2)

        def predict(self, rows, weekday):
            assert weekday == 0 and "r" not in rows.columns
            return rows.selectExpr("*", *(f"2 as {t}" for t in "rfmdc"))

    day = dt.date(2023, 1, 5)
    rows = [(day, None, 2, 1, 4, 3, 1), (day, None, 2, 2, 4, 3, 2), (day, None, 1, 2, 4, 2, 2), (dt.date(2023, 1, 6), None, 2, 2, 2, 2, 2)]
    snaps = spark.createDataFrame(rows, "snapshot_date date, last_invoice timestamp, r int, f int, m int, d int, c int")
    found = {(r.target, r.snapshot_date.day): (r.customers, round(r.accuracy * 3), round(r.majority_share * 3)) for r in models.decay_of(Fixed(), snaps).collect()}
    assert {t: found[t, 5] for t in "rfmdc"} == {"r": (3, 2, 2), "f": (3, 2, 2), "m": (3, 0, 3), "d": (3, 1, 2), "c": (3, 2, 2)}
    assert found["r", 6] == (1, 3, 3) and len(found) == 10
