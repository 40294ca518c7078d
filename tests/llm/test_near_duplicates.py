import re

import numpy as np
import pytest
import xxhash

from ledgerlight.llm import fingerprints
from ledgerlight.llm.components import connected_components, roots
from ledgerlight.llm.storage import Workspace
from tests.llm.texts import no_documents, odd_documents, odd_texts


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs if run]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def partition(a, b, n):
    names = {}
    return [names.setdefault(r, i) for i, r in enumerate(roots(np.asarray(a, int), np.asarray(b, int), n).tolist())]


def test_groups_of_odd_documents(spark):
    want = [slow_fingerprint(t) for t in odd_texts()]
    near = [(i, j) for i, x in enumerate(want) for j, y in enumerate(want) if i < j and (x ^ y).bit_count() <= 3]
    group = partition(*zip(*near), len(want))
    rows = fingerprints.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == len(want) + 1
    for row in rows:
        assert row.fingerprint % 2**64 == want[row.doc_id]
        assert row.component_id == group[row.doc_id]
    assert fingerprints.near_duplicates(no_documents(spark)).count() == 0


@pytest.mark.parametrize("block", [20_000, 5])
@pytest.mark.parametrize("bits", [1, 3, 4])
def test_links_join_all_close_fingerprints(spark, monkeypatch, block, bits):
    monkeypatch.setattr(fingerprints, "CELL_BLOCK", block)
    draw, chain = np.random.default_rng(0), [np.random.default_rng(1).integers(0, 2**63, 60, dtype=np.uint64)]
    for _ in range(5):
        flips = [sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 6), replace=False)) for _ in range(60)]
        chain.append(chain[-1] ^ np.array(flips, np.uint64))
    prints = np.unique(np.concatenate(chain))
    at = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    links = fingerprints.fingerprint_links(spark.createDataFrame([(x,) for x in at], "p long"), bits).collect()
    close = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= bits)
    assert partition([at[r.a] for r in links], [at[r.b] for r in links], len(prints)) == partition(*close, len(prints))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(150)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    found = connected_components(spark.createDataFrame(links[::-1], "x long, y long"), Workspace(spark, "test"))
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(1, 151)} | {(i, 1000) for i in range(1001, 1100)}
