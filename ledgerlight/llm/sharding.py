"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Each starts in a shard drawn from its key;
in every round, linked documents wish to join the shard that holds most of their
group. A shard has a quota of rows, so wishes are granted in circles: as many rows
leave a shard as enter it, less its free places. The rounds end when no wish can be
granted. A last step moves as few documents as it takes to make the shards equal in rows.

The documents of one group that started in the same part of a shard move together, so
the rounds work on a bounded number of rows per group, however large a group is."""

from __future__ import annotations

import itertools
import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.llm.storage import Workspace

SHARDS = 40
# Parts of a shard whose documents move together.
PARTS = 64
# Moves between two shards are granted in lots, drawn anew in every round.
LOTS = 1024
# Rows that one task numbers.
RANK_ROWS = 50_000
# Added to every text's bytes: what a record takes besides its text.
RECORD_BYTES = 16


def grant_moves(wishes: dict[tuple[int, int, bool], int], free: list[int]) -> list[tuple[int, int, bool, int, int]]:
    """How many rows may move between shards without taking one above its quota.

    ``wishes`` holds rows by shard, wished shard and whether the rows of the wished
    shard could as well come over instead. ``free`` is what each shard lacks to its
    quota, negative above it. Returns shard, wished shard, that mark, and the rows
    granted there and back. Its work depends on the number of shards alone."""
    size = len(free)
    one, either = np.zeros((2, size + 1, size + 1), np.int64)
    for (a, b, both), n in wishes.items():
        (either if both else one)[a, b] += n
    either += either.T
    granted = np.zeros((2, size + 1, size + 1), np.int64)
    # The last node stands for free places: rows end there, and any shard may lose rows to it.
    one[:size, size] = np.maximum(free, 0)
    one[size, :size] = one.sum() + either.sum() + 1

    def move(a: int, b: int, n: int) -> None:
        own = min(n, one[a, b])
        one[a, b] -= own
        granted[0, a, b] += own
        either[a, b] -= n - own
        either[b, a] -= n - own
        granted[1, a, b] += n - own

    def path(start: int, end: int, barred: bool) -> list[tuple[int, int]]:
        """The shortest way over open wishes; ``barred`` leaves out the direct one."""
        came, queue = {start: start}, [start]
        for node in queue:
            for after in np.flatnonzero(one[node] + either[node]).tolist():
                if after in came or (barred and node == start and after == end):
                    continue
                came[after] = node
                queue.append(after)
                if after == end:
                    steps = [(came[end], end)]
                    while steps[-1][0] != start:
                        steps.append((came[steps[-1][0]], steps[-1][0]))
                    return steps
        return []

    def send(steps: list[tuple[int, int]], most: int) -> int:
        n = min(most, *(int(one[step] + either[step]) for step in steps))
        for step in steps:
            move(*step, n)
        return n

    for shard in range(size):  # shards above their quota give rows away first
        over, own = -free[shard], one[shard, size]
        one[shard, size] = 0
        while over > 0 and (steps := path(shard, size, False)):
            over -= send(steps, over)
        one[shard, size] = own
    for a in range(size):
        for b in range(a):
            there, back, shared = one[a, b], one[b, a], either[a, b]
            n = int(min(there + shared, back + shared, (there + back + shared) // 2))
            move(a, b, n)
            move(b, a, n)
    for a in range(size):
        for b in range(size):
            while a != b and (left := int(one[a, b] + either[a, b])) and (steps := path(b, a, True)):
                send([(a, b), *steps], left)
    there, swapped = granted.tolist()
    return [(a, b, both, *((swapped[a][b], swapped[b][a]) if both else (there[a][b], 0))) for a, b, both in wishes]


def _wishes(cells: DataFrame, quota: list[int], free: list[int], turn: int, gather: bool) -> DataFrame:
    """Cells that would rather be in another shard: a, b, home, n, shard, to, lot, both, other, makes_way.

    A group belongs in the shards that hold most of it, as many as it needs. Where two
    cells of equal size make up a group, either may join the other: ``both`` is true,
    ``shard`` is the smaller of the two and ``other`` is the home of the cell in ``to``.

    With ``gather``, a group that fits in a shard belongs where there is room for all of
    it now, even if a full shard holds more of it. Groups that lie whole in a
    shard of a larger group then make way for it (``makes_way``), to where its other rows are."""
    group = ["a", "b"]
    held = cells.groupBy(*group, "shard").agg(F.sum("n").alias("held"), F.count("*").alias("cells"), F.max("home").alias("home"))
    place = F.struct("held", F.xxhash64(*group, "shard", F.lit(turn)).alias("tie"), "shard", "cells", "home")
    groups = held.groupBy(*group).agg(F.sort_array(F.collect_list(place), asc=False).alias("places"), F.sum("held").alias("all"))
    needs = F.ceil(F.col("all") / max(1, quota[-1])).cast("int")
    numbers = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    quotas = numbers(quota)
    best = F.slice("places", 1, needs)
    room = F.filter(best, lambda p: p["held"] < quotas[p["shard"]])
    if gather:
        roomy = F.filter("places", lambda p: numbers(free)[p["shard"]] >= F.col("all") - p["held"])
        best = F.when(needs == 1, F.slice(roomy, 1, 1)).otherwise(best)
        room = F.when(needs == 1, best).otherwise(room)
    x, y = F.col("places")[0], F.col("places")[1]
    spread = groups.where(F.size("places") > needs).select(
        *group,
        F.transform(best, lambda p: p["shard"]).alias("best"),
        room.alias("open"),
        ((F.size("places") == 2) & (x["held"] == y["held"]) & (x["cells"] == 1) & (y["cells"] == 1) & F.lit(not gather)).alias("both"),
        (needs == 1).alias("whole"),
    )
    apart = cells.join(spread.where(F.size("open") > 0), group).where(~F.array_contains("best", F.col("shard")))
    aim = F.col("open")[F.pmod(F.xxhash64("home", F.lit(turn)), F.size("open")).cast("int")]
    aimed = apart.withColumn("aim", aim)
    turned = F.col("both") & (F.col("shard") > F.col("aim.shard"))
    pick = lambda own, far: F.when(turned, F.col(far)).otherwise(F.col(own))
    wishes = aimed.select(
        *group, "n", "both",
        # The cells of a group that fits in a shard move together or not at all.
        F.pmod(F.xxhash64(*group, F.when(~F.col("whole"), F.col("home")), F.lit(turn)), F.lit(LOTS)).alias("lot"),
        pick("home", "aim.home").alias("home"), pick("shard", "aim.shard").alias("shard"),
        pick("aim.home", "home").alias("other"), pick("aim.shard", "shard").alias("to"), F.lit(False).alias("makes_way"),
    )
    if not gather:
        return wishes
    # Fewer groups than shards are larger than a shard, so this list has at most one row per shard.
    rest = F.transform(F.filter("places", lambda p, i: i >= needs), lambda p: p["shard"])
    large = groups.where((needs > 1) & (F.size("places") > needs))
    taken = large.select(F.explode(F.transform(best, lambda p: p["shard"])).alias("shard"), rest.alias("rest"))
    taken = taken.groupBy("shard").agg(F.max("rest").alias("rest"))
    settled = groups.where((needs == 1) & (F.size("places") == 1)).select(*group)
    asked = cells.join(F.broadcast(taken), "shard").join(settled, group, "left_semi")
    drawn = F.xxhash64(*group, F.lit(turn))
    to = F.col("rest")[F.pmod(drawn, F.size("rest")).cast("int")]
    return wishes.unionByName(asked.select(
        *group, "n", F.lit(False).alias("both"), F.pmod(drawn, F.lit(LOTS)).alias("lot"), "home", "shard",
        F.col("home").alias("other"), to.alias("to"), F.lit(True).alias("makes_way"),
    ))


def _propagate(cells: DataFrame, quota: list[int], space: Workspace) -> DataFrame:
    """Move ``cells`` (a, b: the group; home, n, shard) until no wish can be granted.

    Every move but those that make way puts more links inside shards than it cuts, and rounds
    without such moves are the last ones, so the rounds come to an end."""
    way, idle, last = ["shard", "to", "both"], 0, "cells"
    for turn in itertools.count():
        if idle == 3:
            return cells
        load = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [q - load.get(s, 0) for s, q in enumerate(quota)]
        wishes = space.keep(_wishes(cells, quota, free, turn, gather=idle > 0), f"wishes-{turn}")
        lots = wishes.groupBy(*way, "lot").agg(F.sum("n").alias("n"))
        asked = {(r.shard, r.to, r.both): r.n for r in lots.groupBy(*way).agg(F.sum("n").alias("n")).collect()}
        granted = [g for g in grant_moves(asked, free) if g[3] + g[4]]
        if not granted:
            idle += 1
            continue
        # At most two rows for each two shards.
        listed = json.dumps([dict(zip((*way, "there", "back"), g)) for g in granted])
        kinds = "array<struct<shard: int, to: int, both: boolean, there: long, back: long>>"
        allowed = cells.sparkSession.range(1).select(F.inline(F.from_json(F.lit(listed), kinds)))
        until = F.sum("n").over(Window.partitionBy(*way).orderBy("lot"))
        ranked = lots.withColumn("until", until).join(F.broadcast(allowed), way)
        there = F.col("until") <= F.col("there")
        back = (F.col("until") - F.col("n") >= F.col("there")) & (F.col("until") <= F.col("there") + F.col("back"))
        let = ranked.where(there | back).select(*way, "lot", there.alias("forward"))
        moves = wishes.join(let, [*way, "lot"]).select(
            "a", "b",
            F.when(F.col("forward"), F.col("home")).otherwise(F.col("other")).alias("home"),
            F.when(F.col("forward"), F.col("to")).otherwise(F.col("shard")).alias("new"),
            "makes_way",
        )
        moved = cells.join(moves, ["a", "b", "home"], "left").select(
            "a", "b", "home", "n", F.coalesce("new", "shard").alias("shard"), (~F.col("makes_way")).alias("moved")
        )
        after = space.keep(moved, f"cells-{turn}")
        space.drop(f"wishes-{turn}")
        space.drop(last)
        cells, last = after.drop("moved"), f"cells-{turn}"
        idle = idle + 1 if after.where("moved").isEmpty() else 0


def _even_out(rows: DataFrame, total: int, quota: list[int]) -> DataFrame:
    """Give every row of ``rows`` (key, shard, linked, ...) its final ``shard`` and a ``slot`` in it.

    Rows beyond a shard's quota, unlinked ones first, fill the shards that lack some.
    Ranks come from counts per bucket, so no task numbers a whole shard."""
    shards = len(quota)
    buckets = max(1, -(-total // (shards * RANK_ROWS)))
    part = ["shard", "linked", "bucket"]
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("key", "tie"), F.lit(buckets)))
    counts = dealt.groupBy(*part).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy(F.desc("linked"), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*part).orderBy("key", "tie"))
    ranked = dealt.withColumn("inside", inside).join(before, part).withColumn("rank", F.col("before") + F.col("inside") - 1)

    held = {r.shard: r.n for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    stay = [min(held.get(s, 0), quota[s]) for s in range(shards)]
    over = [sum(max(0, held.get(x, 0) - quota[x]) for x in range(s)) for s in range(shards)]
    gaps = [sum(quota[x] - stay[x] for x in range(s)) for s in range(shards + 1)]
    list_of = lambda numbers: F.array(*[F.lit(x).cast("long") for x in numbers])
    shard = F.col("shard")
    # The n-th row beyond the quotas takes the n-th gap.
    excess = F.col("rank") - list_of(quota)[shard]
    number = excess + list_of(over)[shard]
    target = (F.size(F.filter(list_of(gaps), lambda first: first <= F.col("number"))) - 1).cast("int")
    numbered = ranked.withColumn("number", F.when(excess >= 0, number))
    placed = numbered.withColumn("new", F.when(F.col("number").isNull(), shard).otherwise(target))
    slot = F.when(F.col("number").isNull(), F.col("rank")).otherwise(
        F.col("number") - list_of(gaps)[F.col("new")] + list_of(stay)[F.col("new")]
    )
    return placed.withColumn("slot", slot).withColumn("shard", F.col("new"))


def balanced_shards(df: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all rows into ``shards`` shards whose row counts differ by at most one.

    Returns the key column, ``size`` (UTF-8 bytes of the text plus ``RECORD_BYTES``),
    ``text_crc32``, ``shard`` and ``slot``, which counts a shard's rows from 0 without
    gaps. Rows with equal texts share a shard where their number allows it. A null
    text counts as empty; repeated rows are dealt each; an empty table gives no rows."""
    space = Workspace(df.sparkSession, "shards")
    words = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(
        F.col(key).alias("key"),
        (F.octet_length(words) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(words).alias("text_crc32"),
        F.xxhash64(words).alias("a"),
        F.xxhash64(F.lit(1), words).alias("b"),
        F.monotonically_increasing_id().alias("tie"),  # tells repeated rows apart once written
    )
    rows = space.keep(rows.withColumn("home", F.pmod(F.xxhash64("key"), F.lit(shards * PARTS)).cast("int")), "rows")
    total = rows.count()
    linked = rows.groupBy("a", "b", "home").agg(F.count("*").alias("n"))
    groups = linked.groupBy("a", "b").agg(F.sum("n").alias("all")).where(F.col("all") > 1)
    first = F.col("home") % shards
    cells = space.keep(linked.join(groups, ["a", "b"], "left_semi").withColumn("shard", first), "cells")
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    moved = _propagate(cells, quota, space).drop("n")
    named = rows.join(moved, ["a", "b", "home"], "left").select(
        "key", "tie", "size", "text_crc32",
        F.coalesce("shard", first).alias("shard"), F.col("shard").isNotNull().alias("linked"),
    )
    dealt = _even_out(space.keep(named, "named"), total, quota)
    return dealt.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
