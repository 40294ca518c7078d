"""Quality rules over document statistics: two fixed rules, then boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.boosting import Trees, fit_trees

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A text is dropped if the trees find it this unlikely to be good.
MIN_GOOD = 0.3
TRAIN_ROWS = 8000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Further counts that only the trees use.
MORE_COUNTS = ("n_upper_words", "n_digits", "n_marks", "n_lines", "n_distinct_words")
# Direction in which the chance of good quality may move with each feature of ``features``.
MONOTONIC = np.array([-1, -1, -1, 0, 0, -1, 0, 0, 0])
_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(WINDOW_WORDS)], np.uint64)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words which the text has at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs += hashes[i : i + n] * _POWERS[i]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    steps[starts] += 1
    np.add.at(steps, starts + window, -1)
    return int((np.cumsum(steps) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` and ``MORE_COUNTS``; all 0 for a null or empty text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(str.isupper, text.split())),
        len(raw) - len(raw.translate(None, b"0123456789")),
        len(raw) - len(raw.translate(None, b"!?.,;:")),
        len(lines),
        len(set(words)),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios of a text's counts, one row per text."""
    words, chars, symbols, dup, repeat, upper, digits, marks, lines, distinct = counts.T.astype(float)
    per = lambda a, b: a / np.maximum(b, 1)
    return np.stack(
        [per(symbols, chars), per(dup, lines), per(repeat, words), per(digits, chars), per(chars, words),
         per(upper, words), per(marks, words), per(words, lines), np.log1p(words)],
        axis=1,
    )


def fit_rules(labelled: DataFrame) -> Trees:
    """Train the trees on ``text`` and ``label``; the caller bounds the rows (``TRAIN_ROWS``)."""
    names = [*COUNTS, *MORE_COUNTS]
    rows = with_statistics(labelled).select(*names, "label").toPandas().sort_values([*names, "label"])
    x = features(rows[names].to_numpy(np.int64))
    return fit_trees(x, rows["label"].to_numpy(float), MONOTONIC)


def with_statistics(df: DataFrame, text: str = "text", trees: Trees | None = None) -> DataFrame:
    """Add the counts of ``COUNTS`` and ``MORE_COUNTS`` (long) to every row, and ``good`` if ``trees`` are given.

    One Python worker per task does both: a second one would hold another copy of the texts' batch."""
    names = (*COUNTS, *MORE_COUNTS)
    added = [*names, "good"] if trees else list(names)
    kinds = [f"{name}: long" for name in names] + ["good: double"] * (trees is not None)

    @F.arrow_udf(f"struct<{', '.join(kinds)}>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([statistics(t) for t in batch.to_pylist()], np.int64).reshape(-1, len(names))
            columns = [pa.array(column.copy()) for column in found.T]
            if trees:
                columns.append(pa.array(trees.probability(features(found)), pa.float64()))
            yield pa.StructArray.from_arrays(columns, added)

    made = df.withColumn("_counts", count.asNondeterministic()(F.col(text)))
    return made.withColumns({name: F.col(f"_counts.{name}") for name in added}).drop("_counts")


def apply_rules(df: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS``, ``base_failed``, ``good`` and ``kept`` to every row.

    ``base_failed``: under 20 words, or over 30 % of the words lie in repeated runs of
    eight. ``good`` is the trees' probability of good quality; ``kept`` is false for
    rows that fail the base rules or are below ``MIN_GOOD``. A null or empty text has
    no words and fails. Repeated rows stay; columns of these names are replaced."""
    judged = with_statistics(df, text, trees).drop(*MORE_COUNTS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("good") >= MIN_GOOD)
    return judged.withColumn("base_failed", failed).withColumn("kept", kept)
