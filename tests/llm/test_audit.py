"""The filter audit against a plain replay of every order, document by document."""

import re
from collections import Counter
from itertools import permutations

from ledgerlight.llm import audit, queries


def fails(doc, docs):
    key, text, _ = doc
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other < key and (t or "") == text for other, t, _ in docs),
    }
    return {letter for letter, failed in found.items() if failed}


def replay(docs, good, toxic):
    counts, shapley = Counter(), Counter()
    for doc in docs:
        key, _, part = doc
        part, failed = part or "", fails(doc, docs)
        for order in map("".join, permutations("ABCDE")):
            left = True
            for step, letter in enumerate(order, 1):
                where, hit = (part, order, step), letter in failed
                counts[where, "redundant"] += hit and not left
                counts[where, "unique_fails"] += failed == {letter}
                for name, true in (("removed", True), ("good_lost", key in good), ("toxic_lost", key in toxic)):
                    counts[where, name] += hit and left and true
                shapley[part, letter] += hit and left
                left = left and not hit
                counts[where, "kept"] += left
    return counts, shapley


def test_equals_plain_replay(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(200))
    texts = [long, long, long, long + " A|B", "CAPS " * 250, "caps " * 250, "", None, "É é", "a\x0bb\x0cc", long + "\x1fx", "#", "#"]
    docs = [(i, t, ("web", None, "", "mail")[i % 4]) for i, t in enumerate(texts * 2)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 20)] + [(21, None, 1)]
    spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, source string, n int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    counts, shapley = replay(docs, {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1})
    found = queries.filter_orders(spark, str(tmp_path)).collect()
    assert len(found) == 3 * 600
    for row in found:
        where = (row.part, row.filter_order, row.step)
        assert {c: row[c] for c in audit.COUNTS} == {c: counts[where, c] for c in audit.COUNTS}
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, part string, mask int"
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    # Row 1 comes twice; a row without an id follows all others.
    df = spark.createDataFrame([(1, "x", "s", "clash", 9), (1, "x", "s", "clash", 9), (None, "x", "s", "clash", 9)], schema)
    rows = [r for r in audit.audit_filters(df, labels).collect() if r.filter_order == "EABCD"]
    first = min(rows, key=lambda r: r.step)
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 2, 1, 0)
    assert audit.audit_filters(df.limit(0), labels).count() == 0
    assert audit.audit_filters(df, labels.limit(0)).count() == 600
