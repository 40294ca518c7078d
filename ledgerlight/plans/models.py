"""Model jobs: train the score classifiers, persist them, predict requested
customers, and the alternative model families of the exploration work."""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight import config
from ledgerlight.ml import bagging, boosting, classify
from ledgerlight.ml.features import MODEL_FEATURES
from ledgerlight.operators import snapshots as snap_ops
from ledgerlight.plans import core, snapshots
from ledgerlight.session import checkpoint_root, materialize
from ledgerlight.sources import state, tables

REPORT_SCHEMA = "target string, test_accuracy double, majority_share double, train_rows bigint, test_rows bigint"
TRAIN_SCHEMA = REPORT_SCHEMA + ", trained_at timestamp_ntz"
PREDICT_OUTPUT = ["request_file", "customer_id", "r", "f", "m", "d", "c", "trained_at"]


def prepared(spark: SparkSession, root: str, targets=config.SCORE_TARGETS, k: int = 3) -> classify.Prepared:
    """Training snapshots split by customer, with stratified folds and the scaler."""
    return prepared_rows(snapshots.training_snapshot_rows(spark, root), targets, k)


def prepared_rows(snaps: DataFrame, targets=config.SCORE_TARGETS, k: int = 3) -> classify.Prepared:
    """The given snapshots made ready for training."""
    split = snapshots.split_rows(snaps)
    folds = snap_ops.stratified_folds(split.where(F.col("split") == "train"), k=k, targets=targets)
    return classify.prepare(split, folds)


def model_path(spark: SparkSession, root: str) -> str:
    """Where the score models trained on the tables under ``root`` are kept."""
    digest = hashlib.md5(root.rstrip("/").encode()).hexdigest()
    return f"{checkpoint_root(spark)}/ledgerlight-models/{digest}"


def fit_models(spark: SparkSession, prep: classify.Prepared, stages=classify.STAGES[:1]) -> classify.ScoreModels:
    """Tune and fit the five boosted score models.

    Depth and leaf weight are chosen by default; ``classify.STAGES`` tunes everything."""
    data, targets = classify.binned(prep), {t: classify.n_classes(t) for t in config.SCORE_TARGETS}
    best, _ = boosting.search(spark, data.first(classify.SEARCH_ROWS), targets, stages)
    fitted = boosting.fit_all(spark, data, [(t, n, best[t], None) for t, n in targets.items()])
    return classify.ScoreModels({t: trees for t, (_, trees) in zip(targets, fitted)}, prep.stats, prep.trained_at)


def fit_score_models(spark: SparkSession, root: str, stages=classify.STAGES[:1]):
    """Fit the score models and save them with their scaler, feature order and training date.

    Every training gets a folder of its own, whose marker is written last: readers
    keep the models they have, and later ones find the newest complete set."""
    prep = prepared(spark, root)
    bundle = fit_models(spark, prep, stages)
    reports = [classify.test_report(m, prep.test, t, prep.train_rows, prep.test_rows) for t, m in bundle.models.items()]
    folder = model_path(spark, root)
    version = (state.latest_version(spark, folder) or 0) + 1
    bundle.save(state.version_path(folder, version))
    state.commit_version(spark, folder, version, {})
    return bundle, reports, prep


def answers_depend_on(spark: SparkSession, root: str) -> tuple:
    """Changes when newer models are saved or the order lines are written again or added to."""
    return state.latest_version(spark, model_path(spark, root)), state.stamp(spark, tables.table_path(root, "order_lines"))


def load_score_models(spark: SparkSession, root: str) -> classify.ScoreModels:
    """The saved models; refuses when none have been trained."""
    folder = model_path(spark, root)
    version = state.latest_version(spark, folder)
    if version is None:
        raise RuntimeError("no trained score models: run train_score_models first")
    return classify.ScoreModels.load(spark, state.version_path(folder, version))


def score_models(spark: SparkSession, root: str) -> classify.ScoreModels:
    """Saved models if present, else trained now."""
    try:
        return load_score_models(spark, root)
    except RuntimeError:
        return fit_score_models(spark, root)[0]


def train_score_models(spark: SparkSession, root: str) -> DataFrame:
    """One tuned boosted classifier per score with test accuracy and training date."""
    bundle, reports, _ = fit_score_models(spark, root)
    rows = [(r["target"], r["test_accuracy"], r["majority_share"], r["train_rows"], r["test_rows"], bundle.trained_at) for r in reports]
    return spark.createDataFrame(rows, TRAIN_SCHEMA)


def staged_search(spark: SparkSession, root: str, stages=classify.STAGES) -> DataFrame:
    """Greedy staged tuning of all five scores; one row per (target, stage, candidate).

    Every candidate is compared by 3-fold accuracy with all its boosting rounds."""
    targets = {t: classify.n_classes(t) for t in config.SCORE_TARGETS}
    data = classify.binned(prepared(spark, root)).first(classify.SEARCH_ROWS)
    _, tried = boosting.search(spark, data, targets, stages)
    rows = [(r["target"], r["stage"], json.dumps(r["settings"], sort_keys=True), r["cv_accuracy"]) for r in tried]
    return spark.createDataFrame(rows, "target string, stage int, params string, cv_accuracy double")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance per input feature per score model, their mean, and ranks."""
    bundle = score_models(spark, root)
    rows = []
    per = {t: m.importances(len(bundle.features)).tolist() for t, m in bundle.models.items()}
    mean = [sum(per[t][i] for t in per) / len(per) for i in range(len(bundle.features))]
    for t, vals in [*per.items(), ("mean", mean)]:
        order = sorted(range(len(vals)), key=lambda i: (-vals[i], bundle.features[i]))
        for rank, i in enumerate(order, start=1):
            rows.append((t, bundle.features[i], float(vals[i]), rank))
    return spark.createDataFrame(rows, "target string, feature string, importance double, rank int")


def save_and_load_models(spark: SparkSession, root: str) -> DataFrame:
    """Save the trained models to a new folder, reload them and compare
    predictions on every snapshot row."""
    import uuid

    bundle = score_models(spark, root)
    path = f"{checkpoint_root(spark)}/ledgerlight-models-copy/{uuid.uuid4().hex}"
    bundle.save(path)
    loaded = classify.ScoreModels.load(spark, path)
    snaps = snapshots.training_snapshot_rows(spark, root)
    inputs = snaps.select("customer_id", "snapshot_date", *[c for c in MODEL_FEATURES if c != "weekday"])
    weekday = bundle.trained_at.weekday()
    a = bundle.predict(inputs, weekday).select("customer_id", "snapshot_date", *[F.col(t).alias(f"a_{t}") for t in config.SCORE_TARGETS])
    b = loaded.predict(inputs, weekday).select("customer_id", "snapshot_date", *[F.col(t).alias(f"b_{t}") for t in config.SCORE_TARGETS])
    both = a.join(b, ["customer_id", "snapshot_date"], "full")
    same = both.agg(
        *[F.min((F.col(f"a_{t}").eqNullSafe(F.col(f"b_{t}"))).cast("int")).alias(t) for t in config.SCORE_TARGETS]
    ).first()
    rows = [(t, bundle.trained_at, len(loaded.features), bool(same[t])) for t in config.SCORE_TARGETS]
    return spark.createDataFrame(rows, "target string, trained_at timestamp_ntz, feature_count int, identical boolean")


def requested_ids(requests: DataFrame) -> DataFrame:
    """Non-null requested ids, once per (request_file, customer_id)."""
    return requests.where(F.col("customer_id").isNotNull()).select("request_file", "customer_id").distinct()


def predict_for(spark: SparkSession, root: str, requests: DataFrame, bundle: classify.ScoreModels) -> DataFrame:
    """Predicted scores of requested customers from features over the whole
    table (the anchor is the latest invoice of all customers)."""
    ids = requested_ids(requests)
    feats = snapshots.customer_features(spark, root)
    wanted = feats.join(ids.select("customer_id").distinct(), "customer_id", "left_semi")
    pred = bundle.predict(wanted.drop("last_invoice"), bundle.trained_at.weekday())
    trained = F.lit(str(bundle.trained_at)).cast("timestamp_ntz")
    return ids.join(pred.select("customer_id", *config.SCORE_TARGETS), "customer_id").select(
        "request_file", "customer_id", *config.SCORE_TARGETS, trained.alias("trained_at")
    )


def customer_answers(spark: SparkSession, root: str, bundle: classify.ScoreModels) -> DataFrame:
    """The answer to a request for each customer who ever bought, stored once for many requests.

    Predicted scores and their training date; the scores of an inactive customer are null."""
    feats = snapshots.customer_features(spark, root).drop("last_invoice")
    pred = bundle.predict(feats, bundle.trained_at.weekday()).select("customer_id", *config.SCORE_TARGETS)
    known = core.cleaned(spark, root).select("customer_id").distinct()
    trained = F.lit(str(bundle.trained_at)).cast("timestamp_ntz").alias("trained_at")
    return materialize(known.join(pred, "customer_id", "left").select("customer_id", *config.SCORE_TARGETS, trained), "answers")


def look_up(requests: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predictions of the requested customers, and the requested ids without one with the reason."""
    ids = requested_ids(requests)
    found = ids.join(answers, "customer_id", "left")
    reason = F.when(F.col("trained_at").isNull(), "unknown").otherwise("inactive").alias("reason")
    return found.where("r is not null").select(*PREDICT_OUTPUT), found.where("r is null").select("request_file", "customer_id", reason)


def predictions_path(spark: SparkSession, root: str) -> str:
    """Where the answers to the requests under ``root`` are published."""
    return model_path(spark, root).replace("ledgerlight-models", "ledgerlight-predictions")


def predict_requested_scores(spark: SparkSession, root: str) -> DataFrame:
    """Predicted r, f, m, d, c of each requested customer and the training date.

    Refuses when no models have been trained. Publishes two tables under
    :func:`predictions_path`: ``scores`` with the rows returned, and ``missing`` with
    the requested ids that get none and the reason. A new run replaces both at once."""
    bundle, folder = load_score_models(spark, root), predictions_path(spark, root)
    scores = predict_for(spark, root, tables.customer_requests(spark, root), bundle).select(*PREDICT_OUTPUT)
    version = (state.latest_version(spark, folder) or 0) + 1
    state.commit_version(spark, folder, version, {"scores": scores, "missing": missing_customers(spark, root)})
    return published_predictions(spark, root)[0]


def published_predictions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The latest published scores and missing ids."""
    folder = predictions_path(spark, root)
    version = state.latest_version(spark, folder)
    if version is None:
        raise RuntimeError("no published predictions: run predict_requested_scores first")
    return tuple(spark.read.parquet(f"{state.version_path(folder, version)}/{name}") for name in ("scores", "missing"))


def model_decay(spark: SparkSession, root: str, days: int = 28, months: int = 5) -> DataFrame:
    """Accuracy of the score models on each trading day after their training, to decide when to retrain.

    The models learn from the invoices up to ``days`` days before the latest one and
    stay as they are. On each later day they score the customers of the ``months``
    months before it, whose true scores are known by then."""
    invoices = core.invoice_rows(spark, root)
    latest = invoices.agg(F.date_sub(F.to_date(F.max("invoice_ts")), days).cast("timestamp_ntz").alias("cut"))
    before = invoices.crossJoin(F.broadcast(latest)).where("invoice_ts <= cut").drop("cut")
    bundle = fit_models(spark, prepared_rows(snapshots.training_rows_of(before)))
    later = snap_ops.rolling_snapshots(invoices, months, days, full=True)
    return decay_of(bundle, later)


def decay_of(bundle: classify.ScoreModels, snaps: DataFrame) -> DataFrame:
    """Share of right predictions and of the commonest class for each score and snapshot date."""
    true = {t: f"true_{t}" for t in config.SCORE_TARGETS}
    inputs = snaps.withColumnsRenamed(true).drop("last_invoice")
    found = bundle.predict(inputs, bundle.trained_at.weekday())
    pairs = F.inline(F.array(*(F.struct(F.lit(t).alias("target"), F.col(t).alias("told"), F.col(c).alias("true")) for t, c in true.items())))
    shares = [F.count_if(F.col("true") == k) for k in range(1, config.SCORE_CLASSES + 1)]
    return found.select("snapshot_date", pairs).groupBy("target", "snapshot_date").agg(
        F.count("*").alias("customers"),
        F.avg((F.col("told") == F.col("true")).cast("double")).alias("accuracy"),
        (F.greatest(*shares) / F.count("*")).alias("majority_share"),
    )


def missing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Requested ids without a score: 'unknown' if never bought, else 'inactive'."""
    return missing_for(spark, root, tables.customer_requests(spark, root))


def missing_for(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Missing ids of the given request rows, with the reason."""
    ids = requested_ids(requests)
    scored = core.score_customers(spark, root).select("customer_id")
    known = core.cleaned(spark, root).select("customer_id").distinct().withColumn("_known", F.lit(True))
    return (
        ids.join(scored, "customer_id", "left_anti")
        .join(known, "customer_id", "left")
        .select("request_file", "customer_id", F.when(F.col("_known"), "inactive").otherwise("unknown").alias("reason"))
    )


def read_customer_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request rows as typed columns, every row kept."""
    return tables.customer_requests(spark, root)


# ---- other model families ---------------------------------------------------------


def _rows(spark: SparkSession, reports: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["target"], r["test_accuracy"], r["majority_share"], r["train_rows"], r["test_rows"]) for r in reports], REPORT_SCHEMA
    )


def forest_classifier(spark: SparkSession, root: str, grid: dict | None = None) -> DataFrame:
    """30-tree random forests per score, tuned over split size, depth and feature sampling."""
    prep = prepared(spark, root)
    _, reports = classify.train_targets(prep, classify.forest, grid or classify.FOREST_GRID)
    return _rows(spark, reports)


def adaboost_classifier(spark: SparkSession, root: str, rounds=(5, 20), k: int = 5) -> DataFrame:
    """Boosted decision stumps on the spend score; rounds chosen by 5-fold accuracy."""
    prep = prepared(spark, root, targets=("m",), k=k)
    data = prep.train.withColumn("label", (F.col("m") - 1).cast("double"))
    classes = classify.n_classes("m")

    def fold_scores(fold):
        # One run of the most rounds per fold; fewer rounds are its prefix.
        fit = classify.fit_stump_boost(data.where(F.col("fold_m") != fold), max(rounds), classes)
        held = data.where(F.col("fold_m") == fold)
        out = []
        for n in rounds:
            pred = fit.prefix(n).transform(held)
            out.append(pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0)
        return out

    with ThreadPoolExecutor(max_workers=k) as pool:
        per_fold = list(pool.map(fold_scores, range(k)))
    scores = [sum(f[i] for f in per_fold) / k for i in range(len(rounds))]
    best = rounds[max(range(len(rounds)), key=lambda i: scores[i])]
    model = classify.fit_stump_boost(data, best, classes)
    report = classify.test_report(model, prep.test, "m", prep.train_rows, prep.test_rows)
    return _rows(spark, [report])


def _code_report(prep: classify.Prepared, predict_code, name: str = "segment_code") -> dict:
    pred = predict_code(prep.test)
    acc = pred.agg(F.avg((F.col("_code_pred") == F.col("segment_code")).cast("double"))).first()[0]
    counts = prep.test.groupBy("segment_code").count().agg(F.max("count"), F.sum("count")).first()
    return {
        "target": name,
        "test_accuracy": float(acc) if acc is not None else None,
        "majority_share": counts[0] / counts[1] if counts[1] else None,
        "train_rows": prep.train_rows,
        "test_rows": prep.test_rows,
    }


def gradient_boosting_on_code(spark: SparkSession, root: str, depths=(6, 10), rounds: int = 10) -> DataFrame:
    """The whole segment code from boosted trees, one class for each code; the depth is chosen by 3-fold accuracy."""
    prep, name = prepared(spark, root), "segment_code"
    data = classify.binned(prep, [name])
    codes, data.labels[name] = np.unique(data.labels[name], return_inverse=True)
    start = boosting.Settings(rounds=rounds)
    best, _ = boosting.search(spark, data.first(classify.SEARCH_ROWS), {name: len(codes)}, [{"depth": depths}], start)
    ((_, trees),) = boosting.fit_all(spark, data, [(name, len(codes), best[name], None)])
    code = F.get(F.lit(codes.tolist()), F.col("prediction").cast("int"))
    return _rows(spark, [_code_report(prep, lambda rows: trees.transform(rows).withColumn("_code_pred", code))])


def bagged_classifier(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The segment code from five full-depth trees on bootstrap samples."""
    prep, name = prepared(spark, root), "segment_code"
    data = classify.binned(prep, [name])
    codes, data.labels[name] = np.unique(data.labels[name], return_inverse=True)
    trees = bagging.fit(spark, data, name, len(codes), n)
    code = F.get(F.lit(codes.tolist()), F.col("prediction").cast("int"))
    return _rows(spark, [_code_report(prep, lambda rows: trees.transform(rows).withColumn("_code_pred", code))])
