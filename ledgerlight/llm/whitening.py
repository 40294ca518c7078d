"""Whitening of embeddings with exact principal components.

Components count as whole numbers, so the scatter of all distinct vectors is a
whole-number matrix without any rounding. Its characteristic polynomial gives the
variances to any precision, however close two of them lie, and each component is the
direction that the scatter matrix less its variance sends to zero."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.polynomials import characteristic_polynomial, largest_roots
from ledgerlight.llm.storage import Workspace
from ledgerlight.llm.vectors import exact_type, largest, matrix, whole_vectors

COMPONENTS = 16
STEPS = 64
DIGITS = 100


@dataclass
class Whitener:
    """Scales centred vectors so that their leading components have unit variance and no correlation.

    ``sums`` are the totals of ``count`` distinct vectors, ``axes`` the unit
    components as rows, ``variances`` and ``explained`` (share of the whole
    variance) belong to them."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whitened components of each vector, and its exact squared distance from the mean, times ``count`` squared."""
        reach = self.count * largest(vectors) + largest(self.sums)
        kind = exact_type(max(vectors.shape[1], 1) * reach**2)
        away = vectors.astype(kind) * self.count - self.sums.astype(kind)
        centred = away.astype(float) / self.count
        return centred @ self.axes.T / np.sqrt(self.variances), (away * away).sum(1)


def solve(equations: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of linear equations whose numbers are decimals."""
    rows = np.column_stack([equations, right])
    for k in range(len(rows)):
        pivot = k + int(np.abs(rows[k:, k]).argmax())
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k + 1 :, k:] -= np.outer(rows[k + 1 :, k] / rows[k, k], rows[k, k:])
    found = rows[:, -1].copy()
    for k in range(len(rows) - 1, -1, -1):
        found[k] = (found[k] - rows[k, k + 1 : -1] @ found[k + 1 :]) / rows[k, k]
    return found


def principal_axes(scatter: np.ndarray, roots: list[int], shift: int) -> np.ndarray:
    """Unit eigenvectors of a whole-number matrix as rows, given its eigenvalues times ``2**shift``.

    Solving with the matrix less an eigenvalue turns any start towards the vectors
    that it sends to zero; with roots this close, one solution is exact beyond double
    precision. Axes of equal eigenvalues come out at right angles."""
    axes = np.zeros((0, len(scatter)), object)
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(x) << shift) for x in row] for row in scatter], object)
        for rank, root in enumerate(roots):
            # Rounded roots lie up to one above the true ones, which are whole or irrational: never a half.
            less = exact - np.diag([Decimal(root) - Decimal("0.5")] * len(scatter))
            axis = np.array([Decimal(int(x)) for x in np.random.default_rng(rank).integers(1, 1000, len(scatter))], object)
            axis = solve(less, axis)
            axis = axis / np.abs(axis).max()
            if rank:
                axis = axis - axes.T @ (axes @ axis)
            axes = np.vstack([axes, axis / (axis @ axis).sqrt()])
    return axes.astype(float)


def _totals(vectors: DataFrame, number: str, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of a square matrix of ``products`` over all vectors; each task sends one matrix of totals."""
    kind = pa.float64() if number == "double" else pa.decimal128(38, 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (products(matrix(b.column(0))).ravel() for b in batches if b.num_rows)
        total = next(blocks, np.zeros(0))
        for block in blocks:
            total = total + block
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), kind)], ["cell", "total"])

    cells = vectors.select("vector").mapInArrow(add, f"cell int, total {number}").groupBy("cell").agg(F.sum("total"))
    sums = np.array([total for _, total in sorted(map(tuple, cells.collect()))], object)
    side = int(len(sums) ** 0.5)
    return sums.reshape(side, side)


def scatter_products(vectors: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns, a column of ones first."""
    wide = np.column_stack([np.ones(len(vectors), vectors.dtype), vectors])
    wide = wide.astype(exact_type(len(wide) * largest(wide) ** 2))
    return np.array([int(x) for x in (wide.T @ wide).ravel()], object)


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Learn the leading components from whole-number vectors in the column ``vector``.

    Directions without any variance are no components. None if no vector varies."""
    totals = _totals(vectors, "decimal(38,0)", scatter_products)
    if not len(totals):
        return None
    whole = np.array([[int(x) for x in row] for row in totals], object)
    count, sums = whole[0, 0], whole[0, 1:]
    scatter = count * whole[1:, 1:] - np.outer(sums, sums)
    trace = sum(scatter.diagonal())
    if not trace:
        return None
    roots, shift = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    exact = [Fraction(root, 1 << shift) for root in roots]
    variances = np.array([float(root / count**2) for root in exact])
    return Whitener(count, sums, principal_axes(scatter, roots, shift), variances, np.array([float(root / trace) for root in exact]))


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""

    def products(block: np.ndarray) -> np.ndarray:
        white = whitener.apply(block)[0]
        wide = np.column_stack([np.ones(len(white)), white])
        return wide.T @ wide

    totals = _totals(vectors, "double", products).astype(float) / whitener.count
    covariance = totals[1:, 1:] - np.outer(totals[0, 1:], totals[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(
    df: DataFrame, components: int = COMPONENTS, steps: int = STEPS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Whitened leading components of every vector, fitted on all distinct vectors.

    Every component ``x`` counts as the whole number ``floor(steps * x)``. Returns the
    key column, ``n`` (distinct vectors), ``deviation`` (exact squared distance from
    the mean, times ``n`` squared, decimal), ``whitened`` and ``explained`` (arrays,
    largest variance first) and ``identity_error``, which measures how far the whitened
    fit vectors are from uncorrelated unit variance.

    Rows whose vector is null or holds a null or non-finite component are left out, as
    are vectors of another length than most. Repeated rows are returned each but
    fitted once; a null key stays. If fewer directions vary than ``components``, the
    arrays are shorter; if none does, or the table is empty, there are no rows."""
    space = Workspace(df.sparkSession, "whitening")
    rows = space.keep(whole_vectors(df, key, vector, steps), "rows")
    distinct = space.keep(rows.select("vector").distinct(), "distinct")
    whitener = fit_whitener(distinct, components)
    kind = df.schema[key].dataType.simpleString()
    if whitener is None:
        rows, error = rows.limit(0), 0.0
    else:
        error = identity_error(distinct, whitener)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                white, away = whitener.apply(matrix(batch.column("vector")))
                exact = pa.array([int(x) for x in away], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), exact, pa.array(list(white), pa.list_(pa.float64()))], ["key", "deviation", "whitened"]
                )

    white = rows.mapInArrow(apply, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return white.select(
        F.col("key").alias(key),
        F.lit(whitener.count if whitener else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(whitener.explained.tolist() if whitener else []).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
