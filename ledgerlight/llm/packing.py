"""Packing of tokenised documents into windows of a fixed length.

A document's full windows stand alone; what remains of it is one piece shorter
than a window. Only the number of pieces of each length matters for the filling,
so the search for good fillings works on that short list of counts, whatever the
size of the corpus, and the pieces then find their places by length and rank."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.storage import Workspace
from ledgerlight.llm.words import word_codec

WINDOW = 2048


def closest_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the remaining lengths whose sum comes closest to ``room`` from below.

    Subset sums are bits of one integer; each length enters in lots of 1, 2, 4, ...
    copies. Going back through the lots yields how many copies the best sum uses."""
    sums, full, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left:
            lot = min(lot, left)
            steps.append((sums, length, lot))
            sums |= sums << (length * lot) & full
            left, lot = left - lot, lot * 2
        if sums >> room & 1:
            break
    best, used = sums.bit_length() - 1, {}
    for before, length, lot in reversed(steps):
        if not before >> best & 1:
            used[length] = used.get(length, 0) + lot
            best -= length * lot
    return used


def plan_windows(counts: dict[int, int], window: int) -> np.ndarray:
    """Where the pieces of each length go.

    Each row says: pieces of ``length`` from rank ``first`` on, ``each`` per window,
    start at ``offset`` of window ``sequence``. A filling that leaves no slack is
    repeated while its pieces last. Pieces that no filling completes are laid end
    to end and cut at the windows' borders (``each`` 0, ``offset`` from the first
    of those windows), so at most one window stays part empty."""
    counts = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(counts, 0)
    rows, rest, sequence = [], [], 0
    while counts:
        longest = max(counts)
        others = counts | {longest: counts[longest] - 1}
        used = closest_filling({x: n for x, n in others.items() if n}, window - longest)
        if sum(x * n for x, n in used.items()) + longest < window:
            # What is left only shrinks, so this length finds no exact partners later either.
            rest.append((longest, counts.pop(longest)))
            continue
        used[longest] = used.get(longest, 0) + 1
        times, offset = min(counts[x] // n for x, n in used.items()), 0
        for x, n in used.items():
            rows.append((x, ranks[x], sequence, n, offset))
            ranks[x] += n * times
            offset += x * n
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
        sequence += times
    laid = 0
    for length, n in rest:
        rows.append((length, ranks[length], sequence, 0, laid))
        laid += length * n
    kinds = [(name, np.int64) for name in ("length", "first", "sequence", "each", "offset")]
    return np.sort(np.array(rows, kinds), order=["length", "first"])


def places(plan: np.ndarray, window: int, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; a piece that runs over its window goes on in the next."""
    span = 1 + max(int(plan["first"].max()), int(rank.max()))
    row = plan[np.searchsorted(plan["length"] * span + plan["first"], length * span + rank, side="right") - 1]
    since, each = rank - row["first"], np.maximum(row["each"], 1)
    laid = row["offset"] + since * length
    cut = row["each"] == 0
    sequence = row["sequence"] + np.where(cut, laid // window, since // each)
    return sequence, np.where(cut, laid % window, row["offset"] + since % each * length)


def pack_documents(
    df: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all ids into windows.

    Returns one row per piece: the key column, ``start`` (ids of the document before
    it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every id lies in one piece, and
    all sequences but one are full. A null or empty text is its end id alone;
    repeated rows are packed each; other columns of ``df`` are left out. An empty
    table gives no rows."""
    space = Workspace(df.sparkSession, "packing")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part = word_codec(tokenizer_file), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            flat, borders = codec.encode([t or "" for t in batch.column(1).to_pylist()])
            rows = []
            for row, (a, b) in enumerate(zip(borders.tolist(), borders[1:].tolist())):
                ids = np.append(flat[a:b], end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((row, len(ids), start, len(piece), seen[len(piece)], piece.tobytes()))
                    seen[len(piece)] += 1
            at, tokens, start, length, ordinal, ids = zip(*rows)
            numbers = [pa.array(x, pa.int64()) for x in (tokens, start, length, ordinal, [part] * len(rows))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), *numbers, pa.array(ids, pa.binary())],
                ["key", "doc_tokens", "start", "length", "ordinal", "part", "ids"],
            )

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, doc_tokens long, start long, length long, ordinal long, part long, ids binary"
    pieces = space.keep(df.select(F.col(key).alias("key"), text).mapInArrow(cut, schema), "pieces")

    # The rank of a piece among all of its length: those of earlier parts, then its own place in its part.
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(counts, window)

    @F.arrow_udf("struct<sequence: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        if not len(length):
            return pa.array([], pa.struct([("sequence", pa.int64()), ("offset", pa.int64())]))
        found = places(plan, window, length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence", "offset"])

    placed = pieces.join(ranks, ["length", "part"]).withColumn(
        "at", place.asNondeterministic()("length", F.col("ordinal") + F.col("before"))
    )
    fits = F.least("length", window - F.col("at.offset"))
    first = F.struct(F.lit(0).cast("long").alias("skip"), fits.alias("size"), "at.sequence", "at.offset")
    second = F.struct(
        fits.alias("skip"), (F.col("length") - fits).alias("size"),
        (F.col("at.sequence") + 1).alias("sequence"), F.lit(0).cast("long").alias("offset"),
    )
    lain = F.explode(F.when(fits < F.col("length"), F.array(first, second)).otherwise(F.array(first)))
    return placed.withColumn("lain", lain).select(
        F.col("key").alias(key),
        (F.col("start") + F.col("lain.skip")).alias("start"),
        F.col("lain.size").alias("length"),
        F.expr("substring(ids, cast(4 * lain.skip + 1 as int), cast(4 * lain.size as int))").alias("ids"),
        "doc_tokens",
        F.col("lain.sequence").alias("sequence_id"),
        F.col("lain.offset").alias("offset"),
    )
