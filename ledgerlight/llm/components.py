"""Connected components of a graph given as links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.storage import Workspace


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 and links ``a[i]``-``b[i]``: one node of each component, for all its nodes."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root[high[apart]] = low[apart]  # every higher root hangs under one lower root
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def _to_lowest(edges: DataFrame, keep_lower: bool) -> DataFrame:
    """Tie the neighbours ``v`` of each ``u`` to the lowest among them and ``u``.

    With ``keep_lower`` the edges lead from each node to lower ones, and ``u`` is
    tied to the lowest too; otherwise only neighbours above ``u`` are tied."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    tied = edges.join(lowest, "u")
    if keep_lower:
        return tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select("u", F.col("m").alias("v"))
        )
    return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """The lowest node of the component of every linked node.

    ``links`` has two columns of comparable nodes. Returns ``node`` and ``root``;
    the root itself is left out, and so are nodes without a link to another node.
    Turns between tying higher neighbours and tying lower neighbours to the lowest
    one until every component is a star, which takes a number of turns that grows
    with the logarithm of the component's size. No node's neighbours are gathered:
    each turn is an aggregate and a join, whose hot keys Spark splits."""
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, turn, seen = space.keep(edges, "links-0"), 0, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen, turn = state, turn + 1
        both = edges.union(edges.select("v", "u"))
        upper = _to_lowest(both, keep_lower=False).distinct()
        stars = _to_lowest(upper, keep_lower=True).where("u != v").distinct()
        edges = space.keep(stars, f"links-{turn}")
        space.drop(f"links-{turn - 1}")
