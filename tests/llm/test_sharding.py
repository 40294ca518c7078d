from collections import Counter

import pytest

from ledgerlight.llm import sharding
from tests.llm.texts import no_documents, odd_documents, odd_texts


def check_slots(rows, shards):
    held = Counter(r.shard for r in rows)
    sizes = [held[s] for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in range(shards) for i in range(sizes[s])}


@pytest.mark.parametrize("rank_rows", [50_000, 20])
def test_equal_texts_share_a_shard_and_shards_are_even(spark, monkeypatch, rank_rows):
    monkeypatch.setattr(sharding, "RANK_ROWS", rank_rows)
    texts = [f"single {i}" for i in range(300)] + [f"copied {i % 30}" for i in range(150)] + ["large group"] * 250
    rows = sharding.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 7).collect()
    check_slots(rows, 7)
    shards = {}
    for row in rows:
        shards.setdefault(texts[row.doc_id], set()).add(row.shard)
    # 700 rows make 100 a shard: the large group needs three shards, and hardly any other is cut.
    assert len(shards["large group"]) <= 5
    assert sum(len(s) > 1 for t, s in shards.items() if t != "large group") <= 4


def spread(spark, texts, shards):
    """The shards of each text."""
    rows = sharding.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards).collect()
    check_slots(rows, shards)
    found = {}
    for row in rows:
        found.setdefault(texts[row.doc_id], set()).add(row.shard)
    return found


def test_full_shards_swap_rows(spark):
    found = spread(spark, [f"text {i}" for i in range(2000)] * 2, 8)
    assert sum(len(s) > 1 for s in found.values()) <= 7


def test_a_third_of_all_rows_takes_a_third_of_the_shards(spark):
    texts = ["large group"] * 2000 + [f"copied {i % 1000}" for i in range(2000)] + [f"single {i}" for i in range(2000)]
    found = spread(spark, texts, 40)
    assert len(found.pop("large group")) <= 15
    assert sum(len(s) > 1 for s in found.values()) <= 1


def test_moves_are_granted_in_circles_and_into_free_places():
    # Two full shards swap what both can give; three make a circle; one free place takes one row.
    assert sharding.grant_moves({(0, 1, False): 5, (1, 0, False): 3}, [0, 0]) == [(0, 1, False, 3, 0), (1, 0, False, 3, 0)]
    circle = {(0, 1, False): 2, (1, 2, False): 2, (2, 0, False): 1}
    assert [g[3] for g in sharding.grant_moves(circle, [0, 0, 0])] == [1, 1, 1]
    assert sharding.grant_moves({(0, 1, False): 5}, [0, 1]) == [(0, 1, False, 1, 0)]
    assert sharding.grant_moves({(0, 1, True): 5}, [0, 0]) == [(0, 1, True, 2, 2)]
    assert sharding.grant_moves({(0, 1, True): 1}, [1, -1]) == [(0, 1, True, 0, 1)]


def test_odd_documents(spark):
    rows = sharding.balanced_shards(odd_documents(spark), 4).collect()
    check_slots(rows, 4)
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 16 for i, t in enumerate(odd_texts())}
    assert sharding.balanced_shards(no_documents(spark), 4).count() == 0


def test_main_path_runs_no_python(spark):
    plan = sharding.balanced_shards(odd_documents(spark), 4)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
