"""Exact search for the largest inner products with ball trees.

All rows are searched where they lie: each shard sorts its vectors into a tree of
balls. No vector in a ball can score more with a query than the ball's centre does
plus the query's length times the ball's radius, so a ball whose bound is below the
query's current k-th score is passed over whole. That score goes on from tree to tree
in a shard, and all shards start from the one that a sample of the rows reaches."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.samples import draw
from ledgerlight.llm.storage import Workspace
from ledgerlight.llm.vectors import exact_type, largest, matrix, whole_vectors

NEIGHBOURS = 10
STEPS = 1024
SAMPLE_ROWS = 4000
LEAF_ROWS = 256
CLUSTER_STEPS = 6
# Queries sent to the executors at once, and rows of one tree: both bound memory.
QUERY_BLOCK = 10_000
TREE_ROWS = 20_000


@dataclass
class Ball:
    """Some rows of a matrix, the ball that holds them and the two balls that its rows are dealt to."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, ...] = ()


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Part the rows into two clusters, and those again, until ``LEAF_ROWS`` or fewer are left.

    Each part gets at least one row in 64, which bounds the depth of the tree."""
    some = vectors[rows].astype(float)
    centre = some.mean(0)
    away = ((some - centre) ** 2).sum(1)
    ball = Ball(rows, centre, float(np.sqrt(away.max())))
    if len(rows) > LEAF_ROWS:
        first = some[away.argmax()]
        second = some[((some - first) ** 2).sum(1).argmax()]
        for _ in range(CLUSTER_STEPS):
            along = some @ (second - first)
            near = 2 * along <= (first + second) @ (second - first)
            if near.all() or not near.any():
                break
            first, second = some[near].mean(0), some[~near].mean(0)
        cut = int(np.clip(near.sum(), len(rows) // 64 + 1, len(rows) - len(rows) // 64 - 1))
        ball.parts = tuple(ball_tree(vectors, rows[part]) for part in np.split(np.argpartition(along, cut), [cut]))
    return ball


class Best:
    """The ``k`` best rows found so far for each of some queries, and the score a new one must reach."""

    def __init__(self, keys: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int):
        self.keys, self.queries, self.reach, self.k = keys, queries, reach.copy(), k
        self.norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        self.found = [np.zeros(0, np.int64)] * 3

    def search(self, keys: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the best rows of a block, opening the balls with the highest bounds first."""
        kind = exact_type(vectors.shape[1] * largest(vectors) * largest(self.queries))
        vectors, queries = vectors.astype(kind), self.queries.astype(kind)
        order, everyone = 0, np.full(len(queries), np.inf)
        waiting = [(-np.inf, order, ball_tree(vectors, np.arange(len(vectors))), everyone)]
        while waiting:
            _, _, ball, bound = heapq.heappop(waiting)
            open_ = np.flatnonzero(bound >= self.reach)
            if not len(open_):
                continue
            if not ball.parts:
                self._take(open_, keys[ball.rows], queries[open_] @ vectors[ball.rows].T)
            for part in ball.parts:
                order, bound = order + 1, np.full(len(queries), -np.inf)
                reached = self.queries[open_].astype(float) @ part.centre + self.norms[open_] * part.radius
                # The bound is rounded; scores are whole numbers.
                bound[open_] = reached + 1 + 1e-9 * np.abs(self.norms[open_] * (part.radius + np.abs(part.centre).sum()))
                heapq.heappush(waiting, (-bound.max(), order, part, bound))

    def _take(self, asked: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= self.reach[asked, None]) & (keys != self.keys[asked, None])
        query, row = np.nonzero(good)
        if not len(query):
            return
        new = asked[query], keys[row], scores[query, row].astype(np.int64)
        query, key, score = map(np.concatenate, zip(self.found, new))
        order = np.lexsort((key, -score, query))
        query, key, score = query[order], key[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        # Rounded down: a tie with a large score must still pass.
        self.reach[query[last]] = np.maximum(self.reach[query[last]], np.nextafter(score[last].astype(float), -np.inf))
        self.found = [x[rank < self.k] for x in (query, key, score)]


def query_groups(queries: np.ndarray) -> list[np.ndarray]:
    """Queries that point the same way, together: they open the same balls."""
    groups, waiting = [], [ball_tree(queries, np.arange(len(queries)))] if len(queries) else []
    while waiting:
        ball = waiting.pop()
        waiting += ball.parts
        if not ball.parts:
            groups.append(ball.rows)
    return groups


def highest_products(
    df: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, steps: int = STEPS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``df`` with the highest inner products for each row of ``queries``.

    Components count as the whole numbers ``floor(steps * x)``, so scores are exact.
    Returns ``query_id``, ``rank`` (from 1), the key column and ``score`` (long); ties
    go to the smaller key. Rows that share the query's key are no candidates; with
    fewer than ``k`` candidates all are returned. Rows without a key and vectors that
    are null or hold null or non-finite components take no part, nor do vectors of
    another length than most. Repeated rows are found once each; a repeated query is
    answered once for each distinct vector. An empty table gives no rows. Components
    so large that a score has more than 63 bits raise an error.

    Queries travel to all rows in blocks of ``QUERY_BLOCK``; no row is left out."""
    spark = df.sparkSession
    space = Workspace(spark, "products")
    keyed = F.col("key").isNotNull()
    rows = space.keep(whole_vectors(df, key, vector, steps).where(keyed), "rows")
    asked = space.keep(whole_vectors(queries, key, vector, steps).where(keyed).distinct(), "queries")
    sample = draw(rows, "key", SAMPLE_ROWS).toArrow()
    number = max(1, -(-asked.count() // QUERY_BLOCK))
    parts = []
    for block in range(number):
        some = asked.where(F.pmod(F.xxhash64("key", "vector"), F.lit(number)) == block).toArrow()
        names, wanted = _columns(some)
        start = []
        for group in query_groups(wanted):
            best = Best(names[group], wanted[group], np.full(len(group), -np.inf), k)
            if sample.num_rows and len(group):
                best.search(*_columns(sample))
            start.append((group, names[group], wanted[group], best.reach))
        sent = spark.sparkContext.broadcast(start)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            groups = [(group, Best(names, wanted, reach, k)) for group, names, wanted, reach in sent.value]
            for keys, vectors in _blocks(batches):
                for _, best in groups:
                    best.search(keys, vectors)
            for group, best in groups:
                query, key, score = best.found
                columns = [group[query], best.keys[query], key, score]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query", "query_id", "key", "score"])

        found = rows.mapInArrow(search, "query long, query_id long, key long, score long")
        first = Window.partitionBy("query").orderBy(F.desc("score"), "key")
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
        parts.append(space.keep(ranked, f"found-{block}"))
        sent.unpersist()
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result.select("query_id", "rank", F.col("key").alias(key), "score")


def _columns(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.column("vector")
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return rows.column("key").to_numpy(), matrix(vectors)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors of the incoming rows, about ``TREE_ROWS`` at a time."""
    held, count = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(_columns(batch))
            count += batch.num_rows
        if count >= TREE_ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))
