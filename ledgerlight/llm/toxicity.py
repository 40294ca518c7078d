"""Toxicity classifier: a linear model on character n-grams.

Each n-gram that tells toxic from clean texts is scaled by its naive Bayes
log-count ratio, and a logistic regression learns the weights of the scaled
features. A text's length plays no part: an n-gram counts once however often it
occurs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.storage import Workspace

TRAIN_ROWS = 12_000
GRAMS = (4, 5)
BUCKETS = 1 << 20
FEATURES = 1024
TOXIC_SCORE = 0.5


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of the lower-cased text, with repeats."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes, found = points, []
    for n in range(2, max(GRAMS) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) ^ points[n - 1 :]
        if n in GRAMS:
            found.append((hashes * np.uint32(0x9E3779B1)) >> np.uint32(12))
        if len(hashes) < 2:
            break
    return np.concatenate(found) if found else points[:0]


class Model(NamedTuple):
    """Feature number (from 1) of each bucket, the features' weights, and the bias."""

    number: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, text: str) -> np.ndarray:
        """The features that the text has."""
        found = self.number[gram_buckets(text)]
        return np.unique(found[found > 0]) - 1

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.present(text)].sum())))


def _count(labelled: DataFrame) -> pa.Table:
    """In how many toxic and clean texts each bucket occurs, for buckets of three texts or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                held[label, np.unique(gram_buckets(text))] += 1
        some = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *held[:, some])], ["bucket", "clean", "toxic"])

    parts = labelled.mapInArrow(count, "bucket long, clean long, toxic long")
    summed = parts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    return summed.where("clean + toxic > 2").orderBy("bucket").toArrow()


def fit_toxicity(labelled: DataFrame) -> Model:
    """Train on ``text`` and ``label`` (1: toxic), whose rows the caller bounds.

    The driver gets counts for at most ``BUCKETS`` buckets and ``FEATURES`` bits per row."""
    space = Workspace(labelled.sparkSession, "toxicity")
    rows = space.keep(labelled.select("text", F.col("label").cast("int")), "labelled")
    bucket, clean, toxic = (column.to_numpy() for column in _count(rows).columns)
    n_toxic, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    n_clean = n - n_toxic
    prior = Model(np.zeros(BUCKETS, np.int16), np.zeros(0), float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    if not (n_toxic and n_clean and len(bucket)):
        space.drop("labelled")
        return prior
    share = (clean + toxic) / n
    apart = np.abs(toxic / n_toxic - clean / n_clean) / np.sqrt(np.maximum(share * (1 - share), 1 / n))
    best = np.sort(np.argsort(-apart, kind="stable")[:FEATURES])
    ratio = np.log((toxic[best] + 1) / (n_toxic + 2)) - np.log((clean[best] + 1) / (n_clean + 2))
    number = prior.number.copy()
    number[bucket[best]] = np.arange(1, len(best) + 1)
    chosen = prior._replace(number=number)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((batch.num_rows, FEATURES), bool)
            for row, text in zip(bits, batch.column(0).to_pylist()):
                row[chosen.present(text)] = True
            packed = [row.tobytes() for row in np.packbits(bits, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["bits", "label"])

    seen = sorted(rows.mapInArrow(describe, "bits binary, label int").collect())
    space.drop("labelled")
    packed = np.frombuffer(b"".join(r.bits for r in seen), np.uint8).reshape(len(seen), -1)
    x = np.unpackbits(packed, axis=1)[:, : len(best)] * ratio.astype(np.float32)
    weights, bias = _logistic(x, np.array([r.label for r in seen], np.float32), prior.bias)
    return Model(number, weights * ratio, bias)


def _logistic(x: np.ndarray, y: np.ndarray, bias: float, ridge: float = 1.0, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps."""
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        direction = x.T @ (x @ (direction / np.linalg.norm(direction)))
    step = 1 / (np.linalg.norm(direction) / 4 + len(y) / 4 + ridge)
    weights = ahead = np.zeros(x.shape[1] + 1)
    weights[-1] = bias
    for k in range(rounds):
        miss = 1 / (1 + np.exp(-(x @ ahead[:-1].astype(np.float32)) - ahead[-1])) - y
        slope = np.append(x.T @ miss.astype(np.float32) + ridge * ahead[:-1], miss.sum())
        new = ahead - step * slope
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights[:-1], float(weights[-1])


def score_toxicity(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic is likelier) and ``toxic`` (score at least 0.5).

    A null text counts as empty; an empty text has no n-gram of the model and gets
    the bias alone. Repeated rows stay; columns of the two names are replaced."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t or "") for t in texts.to_pylist()], pa.float64())

    scored = df.withColumn("score", score.asNondeterministic()(F.col(text)))
    return scored.withColumn("toxic", F.col("score") >= TOXIC_SCORE)
