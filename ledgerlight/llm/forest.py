"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives a vector a long string of bits, one per random hyperplane, and
keeps the strings of all vectors in sorted order, so that the vectors sharing a
prefix with a query stand side by side. A query descends to its longest matching
prefixes and then ascends in all trees at once, one bit at a time, until it has met
enough candidates, whose exact distances decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.samples import draw
from ledgerlight.llm.storage import Workspace

TREES = 24
BITS = 24
NEIGHBOURS = 10
SAMPLE_ROWS = 4000
TARGET_RECALL = 0.97
# Queries sent to the executors at once, and rows of one forest: both bound memory.
QUERY_BLOCK = 10_000
INDEX_BLOCK = 20_000


class Forest:
    """Sorted hash strings of a block of vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, planes: np.ndarray, middle: np.ndarray):
        self.vectors, self.planes, self.middle = vectors, planes, middle
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Bit string of each vector in each tree as a number (one row per tree)."""
        bits = ((vectors - self.middle) @ self.planes > 0).reshape(len(vectors), -1, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def candidates(self, queries: np.ndarray, share: float) -> Iterator[np.ndarray]:
        """For each query, the rows met when at least ``share`` of all rows have been."""
        enough, n = share * len(self.vectors), len(self.vectors)
        asked = self._strings(queries)
        # Borders of the rows that share the first BITS, BITS-1, ... 0 bits with each query.
        low = np.empty((BITS + 1, *asked.shape), np.int64)
        high = np.empty_like(low)
        for cut in range(BITS + 1):
            first = asked >> cut << cut
            for tree, strings in enumerate(self.sorted):
                low[cut, tree] = np.searchsorted(strings, first[tree], side="left")
                high[cut, tree] = np.searchsorted(strings, first[tree] + (1 << cut), side="left")
        most = (high - low).sum(1)
        for q in range(len(queries)):
            # Below this cut even candidates that are all distinct would be too few.
            cut = int(np.argmax(most[:, q] >= enough))
            while True:
                met = np.zeros(n, bool)
                for tree, order in enumerate(self.order):
                    met[order[low[cut, tree, q] : high[cut, tree, q]]] = True
                if cut == BITS or met.sum() >= enough:
                    break
                cut += 1
            yield np.flatnonzero(met)


def nearest(found: np.ndarray, keys: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and Euclidean distances of the ``k`` nearest rows of ``found``, ties to the smaller key."""
    found = found[keys[found] != own]
    distance = np.sqrt(((vectors[found].astype(float) - query.astype(float)) ** 2).sum(1))
    if len(found) > k:
        near = distance <= np.partition(distance, k - 1)[k - 1]
        found, distance = found[near], distance[near]
    order = np.lexsort((keys[found], distance))[:k]
    return keys[found[order]], distance[order]


def fit_share(sample: np.ndarray, planes: np.ndarray, middle: np.ndarray, k: int) -> float:
    """The smallest share of rows to meet that finds enough of the true neighbours within the sample."""
    if len(sample) <= 10 * k:
        return 1.0
    forest, keys = Forest(sample, planes, middle), np.arange(len(sample))
    asked = keys[:: max(1, len(sample) // 100)]
    true = [set(nearest(keys, keys, sample, sample[q], q, k)[0].tolist()) for q in asked]
    for share in (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8):
        met = forest.candidates(sample[asked], share)
        if np.mean([len(t & set(m.tolist())) / k for t, m in zip(true, met)]) >= TARGET_RECALL:
            return share
    return 1.0


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``vector`` of the rows whose vector has a direction and only finite components."""
    numbers = F.col("vector")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.forall(numbers, finite) & F.exists(numbers, lambda x: x != 0) & F.col("key").isNotNull())


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each row of ``queries``, its own key left out.

    Returns ``query_id``, ``rank`` (from 1), the key column and ``score``, the exact
    Euclidean distance in double precision; ties go to the smaller key. Rows whose
    vector is null, zero or has a null or non-finite component take no part, and
    neither do vectors of another length than the most common one of a sample. A key
    that occurs twice is searched and found once for each of its distinct vectors.
    Queries travel to all rows in blocks of ``QUERY_BLOCK``; every block of rows
    builds its own forest, so all rows are indexed. An empty table gives no rows."""
    spark = df.sparkSession
    space = Workspace(spark, "neighbours")
    rows = space.keep(usable_vectors(df, key, vector).distinct(), "rows")
    vectors = [r.vector for r in draw(rows, "key", SAMPLE_ROWS).collect()]
    lengths = [len(v) for v in vectors]
    width = max(sorted(set(lengths)), key=lengths.count, default=1)
    sample = np.array([v for v in vectors if len(v) == width], float).reshape(-1, width)
    planes = np.random.default_rng(0).normal(size=(width, TREES * BITS))
    middle = sample.mean(0) if len(sample) else np.zeros(width)
    share = fit_share(sample, planes, middle, k)

    same = F.size("vector") == width
    asked = usable_vectors(queries, key, vector).where(same).distinct()
    blocks = F.ceil(F.count("*") / QUERY_BLOCK)
    number = int(asked.agg(F.greatest(blocks, F.lit(1))).first()[0])
    parts = []
    for block in range(number):
        some = asked.where(F.pmod(F.xxhash64("key"), F.lit(number)) == block).toArrow()
        sent = spark.sparkContext.broadcast((some.column("key").to_numpy(), _matrix(some.column("vector").combine_chunks(), width)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, wanted = sent.value
            for keys, block in _index_blocks(batches, width):
                forest = Forest(block, planes, middle)
                out = []
                for name, query, met in zip(names, wanted, forest.candidates(wanted, share)):
                    near, distance = nearest(met, keys, block, query, name, k)
                    out.append((np.full(len(near), name), near, distance))
                if out:
                    columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "key", "score"])

        found = rows.where(same).mapInArrow(search, "query_id long, key long, score double")
        first = Window.partitionBy("query_id").orderBy("score", "key")
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
        parts.append(space.keep(ranked, f"found-{block}"))
        sent.unpersist()
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result.select("query_id", "rank", F.col("key").alias(key), "score")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _index_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors of the incoming rows, ``INDEX_BLOCK`` at a time."""
    held, count = [], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), width)))
        count += batch.num_rows
        if count >= INDEX_BLOCK:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))
