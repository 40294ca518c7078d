"""Near-duplicate documents by 64-bit similarity fingerprints.

Similar texts get fingerprints that differ in few bits. Counting the set bits of
each two-bit segment embeds a fingerprint in a grid of 32 dimensions, where the
Manhattan distance of two points is never more than the number of bits in which
their fingerprints differ. Close fingerprints therefore lie in the same or in
neighbouring cells of the grid; those candidates are compared bit by bit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlight.llm.components import connected_components, roots
from ledgerlight.llm.storage import Workspace

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS = 32
# Cells with more members are compared in blocks of this size, by several tasks.
CELL_BLOCK = 20_000
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the shingles' hashes in each of 64 bits; 0 without a word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def add_fingerprint(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``fingerprint`` (long). A null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return df.withColumn("fingerprint", of.asNondeterministic()(F.col(text)))


def grid_cells(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Cells in which each fingerprint meets all others within ``max_bits``: (row, cell).

    The segments are dealt into groups, so many that two close fingerprints differ
    by a Manhattan distance of at most one in some group. A fingerprint enters its
    own cell of each group and every cell one count higher in one segment."""
    bits = prints.view(np.uint64)
    counts = bits - (bits >> np.uint64(1) & np.uint64(0x5555555555555555))  # two bits hold each segment's count
    rows, cells, all_rows = [], [], np.arange(len(prints))
    for number, group in enumerate(np.array_split(np.arange(SEGMENTS), max_bits // 2 + 1)):
        low, width = np.uint64(2 * group[0]), 2 * len(group)
        own = counts >> low & np.uint64((1 << width) - 1)
        name = np.uint64(number << 58)
        places = [(all_rows, own)]
        for i in range(len(group)):
            below = np.flatnonzero((own >> np.uint64(2 * i) & np.uint64(3)) < 2)
            places.append((below, own[below] + np.uint64(1 << 2 * i)))
        rows += [r for r, _ in places]
        # A group of all segments leaves no room for its number, but is then the only one.
        cells += [c ^ name for _, c in places]
    return np.concatenate(rows), np.concatenate(cells).view(np.int64)


def close_links(block: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a block that differ in at most ``max_bits`` bits.

    ``block`` is sorted. Row i is compared with row i+1, then i+2 and so on while the
    block lasts, all rows at once. Links that join nothing new are left out."""
    n = len(prints)
    ends = np.searchsorted(block, block, side="right")
    bits, left, step = prints.view(np.uint64), np.arange(n), 1
    a, b, held = [], [], 0
    while len(left := left[left + step < ends[left]]):
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= max_bits]
        a.append(near)
        b.append(near + step)
        held, step = held + len(near), step + 1
        if held > 2_000_000:
            root = roots(np.concatenate(a), np.concatenate(b), n)
            a, b = [np.flatnonzero(root != np.arange(n))], [root[root != np.arange(n)]]
            held = len(a[0])
    if not held:
        return prints[:0], prints[:0]
    root = roots(np.concatenate(a), np.concatenate(b), n)
    joined = np.flatnonzero(root != np.arange(n))
    return prints[joined], prints[root[joined]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            rows, cells = grid_cells(own, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(own[rows])], ["cell", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        for batch in batches:
            kept = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not kept.shape[1]:
                continue
            # The last block may go on in the next batch.
            same = (kept[0] == kept[0, -1]) & (kept[1] == kept[1, -1])
            yield links(kept[:, ~same])
            kept = kept[:, same]
        yield links(kept)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
        found = close_links(np.cumsum(new), rows[2], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    cells = prints.mapInArrow(enter, "cell long, print long")
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / CELL_BLOCK), F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks)
    # Every two blocks of a large cell meet in one task.
    pair = lambda other: F.least(other, own) * 2**31 + F.greatest(other, own)
    meet = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), pair))
    dealt = cells.join(large, "cell", "left").select("cell", meet.alias("blocks"), "print")
    return dealt.repartition("cell", "blocks").sortWithinPartitions("cell", "blocks").mapInArrow(compare, "a long, b long")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group the rows whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns the key column, ``fingerprint`` and ``component_id``, the smallest key in
    the row's group (its own if it has no near copy). Texts without a word share the
    fingerprint 0 and are linked like any others. Repeated rows stay; other columns
    are left out; an empty table gives no rows."""
    space = Workspace(df.sparkSession, "near-duplicates")
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = space.keep(add_fingerprint(rows, "text", shingle_words).select("key", "fingerprint"), "prints")
    lowest = space.keep(prints.groupBy("fingerprint").agg(F.min("key").alias("lowest")), "lowest")
    stars = connected_components(fingerprint_links(lowest.select("fingerprint"), max_bits), space)
    member = stars.union(stars.select("root", "root").distinct()).toDF("fingerprint", "root")
    linked = lowest.join(member, "fingerprint")
    groups = linked.groupBy("root").agg(F.min("lowest").alias("first"))
    first = linked.join(groups, "root").select("fingerprint", "first")
    component = F.coalesce("first", "lowest").alias("component_id")
    named = lowest.join(first, "fingerprint", "left").select("fingerprint", component)
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
