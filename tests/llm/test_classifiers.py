"""Held-out accuracy on invented labelled texts, and odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlight.llm import rules, toxicity, voting
from ledgerlight.llm.boosting import fit_trees
from ledgerlight.llm.samples import draw, fold, labelled_texts
from tests.llm.texts import no_documents, odd_documents, odd_texts, prose

LABELLED = "doc_id long, text string, label int"


def quality_texts(seed, n=300):
    """Prose (label 1) and texts in capitals, with symbols or with one word repeated (label 0)."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        text = prose(seed * 10_000 + i, pick.randint(25, 120))
        bad = [text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join(w for w in text.split()[:6] for _ in range(15))]
        label = int(pick.random() < 0.6)
        rows.append((i, text if label else pick.choice(bad), label))
    return rows


def toxic_texts(seed, n=300):
    """Prose, into a third of which invented insults are strewn (label 1)."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        words, label = prose(seed * 10_000 + i, pick.randint(20, 100)).split(), int(pick.random() < 0.3)
        for _ in range(3 * label):
            words.insert(pick.randrange(len(words)), "blork" + pick.choice(["", "ish", "er", "ing"]))
        rows.append((i, " ".join(words), label))
    return rows


def accuracy(rows, column):
    return sum(r[column] == bool(r.label) for r in rows) / len(rows)


def test_voting_on_held_out_texts(spark):
    voters = voting.fit_voters(spark.createDataFrame(quality_texts(1), LABELLED))
    assert accuracy(voting.score_quality(spark.createDataFrame(quality_texts(2), LABELLED), voters).collect(), "good") > 0.95


def test_toxicity_on_held_out_texts(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame(toxic_texts(1), LABELLED))
    assert accuracy(toxicity.score_toxicity(spark.createDataFrame(toxic_texts(2), LABELLED), model).collect(), "toxic") > 0.95


def test_rules_on_held_out_texts(spark):
    trees = rules.fit_rules(spark.createDataFrame(quality_texts(1), LABELLED))
    assert accuracy(rules.apply_rules(spark.createDataFrame(quality_texts(2), LABELLED), trees).collect(), "kept") > 0.95


@pytest.mark.parametrize("trained", [True, False])
def test_odd_documents(spark, trained):
    # Without a labelled row every model falls back to a constant score.
    labelled = spark.createDataFrame(quality_texts(3, 50) if trained else [], LABELLED)
    voters, model, trees = voting.fit_voters(labelled), toxicity.fit_toxicity(labelled), rules.fit_rules(labelled)
    for apply in (
        lambda df: voting.score_quality(df, voters),
        lambda df: toxicity.score_toxicity(df, model),
        lambda df: rules.apply_rules(df, trees).withColumn("score", rules.F.col("good")),
    ):
        rows = apply(odd_documents(spark)).collect()
        assert len(rows) == len(odd_texts()) + 1
        assert all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id == 5}) == 1
        assert apply(no_documents(spark)).count() == 0


def slow_statistics(text):
    words, seen, copies = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def test_statistics_equal_plain_counting():
    pick = random.Random(4)
    texts = ["".join(pick.choices(["a ", "b ", "é#\n", "a b\n", " \x0b", "| ", " "], k=pick.randint(0, 60))) for _ in range(500)]
    for text in [*texts, *(t or "" for t in odd_texts())]:
        assert rules.statistics(text)[:5] == slow_statistics(text)


def test_trees_keep_to_the_direction_of_a_feature():
    make = np.random.default_rng(0)
    x = make.normal(size=(3000, 3))
    y = (make.random(3000) < 1 / (1 + np.exp(-(np.sin(3 * x[:, 0]) + x[:, 0] + x[:, 1] * x[:, 2])))).astype(float)
    trees = fit_trees(x, y, np.array([1, 0, 0]))
    line = np.linspace(-3, 3, 200)
    for other in make.normal(size=(20, 2)):
        steps = np.diff(trees.probability(np.column_stack([line, np.tile(other, (200, 1))])))
        assert (steps >= -1e-12).all()
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.65


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    drawn = [r.doc_id for r in draw(rows, "doc_id", 100).collect()]
    assert len(drawn) == 100 and drawn == [r.doc_id for r in draw(rows.repartition(7), "doc_id", 100).collect()]
    labels = rows.selectExpr("doc_id", "cast(doc_id % 3 as int) quality")
    texts = rows.selectExpr("doc_id", "if(doc_id % 2 = 0, concat('t', doc_id), null) text")
    found = labelled_texts(texts, labels, "quality", 5000, fold("doc_id", 4) != 2).collect()
    usable = {f"t{r.doc_id}" for r in rows.where((fold("doc_id", 4) != 2) & rules.F.expr("doc_id % 2 = 0 and doc_id % 3 < 2")).collect()}
    assert {r.text for r in found} == usable and len(found) == len(usable)
