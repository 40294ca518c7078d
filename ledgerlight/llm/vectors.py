"""Vectors rounded to whole numbers, and exact arithmetic on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(df: DataFrame, key: str, vector: str, steps: int) -> DataFrame:
    """``key`` and ``vector`` with every component ``x`` as the whole number ``floor(steps * x)``.

    Rows whose vector is null or holds a null or non-finite component are left out,
    and so are vectors of another length than the most common one (the longer one
    of two that are equally common), which cannot be compared with the others."""
    numbers = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where(numbers.isNotNull() & F.forall(numbers, finite))
    lengths = rows.groupBy(F.size("vector").alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("vector") == (usual.width if usual else 0))
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps)))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    numbers = vectors.flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(vectors), len(numbers) // max(len(vectors), 1))


def largest(*numbers: np.ndarray) -> int:
    """The largest absolute value in any of the matrices."""
    return max((max(int(x.max()), -int(x.min())) for x in numbers if x.size), default=0)


def exact_type(bound: int) -> type:
    """The fastest number type that holds every whole number up to ``bound`` exactly."""
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
