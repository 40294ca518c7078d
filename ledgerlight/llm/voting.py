"""Quality classifier: labelled neighbours vote in a latent-semantic space.

Texts are described by the character trigrams they use and by how often a word
follows itself. A truncated singular
value decomposition of the labelled sample turns those counts into a short
vector; every document is compared with all labelled vectors, and the most
similar ones vote with their similarity as weight."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds of everything that is trained and sent to the executors.
TRAIN_ROWS = 4000
BUCKETS = 4096
TERMS = BUCKETS + 1  # the last one: share of words that repeat the word before, squared, in percent
REPEAT_WEIGHT = 15.0
SHORT_WORDS = 20  # added to a text's words, so that one repeat in a short text says little
DIMENSIONS = 48
NEIGHBOURS = 25
KEEP_SCORE = 0.7
BLOCK_ROWS = 256
_MIX = np.array([1, 0x9E3779B1, 0x85EBCA77], np.uint32)


def term_counts(texts: list[str]) -> np.ndarray:
    """How often each text has the terms: trigrams by bucket, then repeated words (one row per text)."""
    counts = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(counts, texts):
        points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        hashes = points[:-2] * _MIX[0] ^ points[1:-1] * _MIX[1] ^ points[2:] * _MIX[2]
        row[:BUCKETS] = np.bincount((hashes * np.uint32(0xC2B2AE35)) >> np.uint32(20), minlength=BUCKETS)
        words = text.split()
        row[BUCKETS] = 100 * (sum(map(eq, words, words[1:])) / (len(words) + SHORT_WORDS)) ** 2
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


class Voters(NamedTuple):
    """Labelled vectors and what takes a text into their space."""

    weights: np.ndarray  # of each term: how rare it is among the labelled texts
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float  # of label 1, the score where nothing is similar

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.axes)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled texts."""
        found = np.full(len(texts), self.share)
        if not len(self.labels):
            return found
        near = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), BLOCK_ROWS):
            cosine = self.embed(term_counts(texts[at : at + BLOCK_ROWS])) @ self.vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, best, 1), 0).astype(float) ** 4
            total = weight.sum(1)
            votes = (weight * self.labels[best]).sum(1) / np.where(total > 0, total, 1)
            found[at : at + BLOCK_ROWS] = np.where(total > 0, votes, self.share)
        return np.clip(found, 0, 1)


def fit_voters(labelled: DataFrame) -> Voters:
    """Describe the labelled texts (``text``, ``label``), whose rows the caller bounds.

    Executors count the terms, so what reaches the driver does not depend on how
    long the texts are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = term_counts(batch.column(0).to_pylist())
            rows = [np.minimum(row, 65535).astype("<u2").tobytes() for row in found]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["counts", "label"])

    texts = labelled.select("text", F.col("label").cast("int"))
    rows = sorted(texts.mapInArrow(count, "counts binary, label int").collect())
    labels = np.array([r.label for r in rows], float)
    share = float((labels.sum() + 1) / (len(labels) + 2))
    if not rows:
        nothing = np.zeros((TERMS, 1), np.float32)
        return Voters(nothing[:, 0], nothing, nothing[:0], labels, share)
    counts = np.frombuffer(b"".join(r.counts for r in rows), "<u2").reshape(len(rows), TERMS).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weights[BUCKETS] = REPEAT_WEIGHT
    described = _unit(np.log1p(counts) * weights)
    axes = _leading_axes(described, DIMENSIONS)
    return Voters(weights, axes, _unit(described @ axes), labels, share)


def _leading_axes(x: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The right singular vectors of the largest singular values, by subspace iteration."""
    axes = np.random.default_rng(0).normal(size=(x.shape[1], min(2 * dimensions, *x.shape))).astype(np.float32)
    for _ in range(rounds):
        axes = np.linalg.qr(x.T @ (x @ axes))[0]
    _, turn = np.linalg.eigh((x @ axes).T @ (x @ axes))
    return np.ascontiguousarray((axes @ turn[:, ::-1])[:, :dimensions], np.float32)


def score_quality(df: DataFrame, voters: Voters, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: good quality is likelier) and ``good`` (score at least 0.7).

    A null text counts as empty and gets the score of the labelled texts most like it.
    Repeated rows stay; columns of the two names in ``df`` are replaced. The labelled
    vectors sent to the executors are at most ``TRAIN_ROWS`` times ``DIMENSIONS`` numbers."""
    sent = df.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores([t or "" for t in texts.to_pylist()]), pa.float64())

    scored = df.withColumn("score", vote.asNondeterministic()(F.col(text)))
    return scored.withColumn("good", F.col("score") >= KEEP_SCORE)
