"""Secrets in texts: passwords, access keys and long hexadecimal strings.

A trigram index over each block of texts tells which of them can match a rule at
all; only those are searched with the rule's regular expression. A rule whose
matches share no trigram is searched for in every text."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.trigrams import TrigramIndex, candidates, trigram_query


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 0  # fewest characters of ``group``
    group: int = 0
    any_case: bool = False


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8, group=2, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
    Rule("private", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
)


class Scanner:
    """Finds the matches of all rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [
            (rule, re.compile(self._pattern(rule), re.ASCII | (re.IGNORECASE if rule.any_case else 0)), trigram_query(rule.pattern))
            for rule in rules
        ]
        self.index = TrigramIndex(sorted({t for *_, query in self.rules if query for together in query for t in together}))

    @staticmethod
    def _pattern(rule: Rule) -> str:
        # One repeated class matches whole runs, so short runs can be passed over at once.
        alone = re.fullmatch(r"(\[[^]^]+\])\+", rule.pattern)
        return f"{alone[1]}{{{rule.least},}}" if alone and rule.least else rule.pattern

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Per text: kind, start and end (code points, end exclusive), by start, then in the rules' order."""
        found: list[list] = [[] for _ in texts]
        postings = self.index.postings([t.encode().lower() for t in texts])
        for number, (rule, regex, query) in enumerate(self.rules):
            for i in candidates(query, postings, len(texts)).tolist():
                for m in regex.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), number, m.end()))
        return [[(self.rules[k][0].kind, a, b) for a, k, b in sorted(spans)] for spans in found]


@functools.cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with every stretch that spans cover replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """Add ``secrets`` and ``clean_text`` to every row.

    ``secrets`` lists kind, start and end of each match; ``clean_text`` has the
    matches replaced by ``mark``. A null text has no secrets and stays null.
    Repeated rows stay; columns of the two names in ``df`` are replaced."""

    @F.arrow_udf("struct<spans: array<struct<kind: string, start: int, end: int>>, text: string>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _scanner(rules)
        for batch in batches:
            texts = batch.to_pylist()
            spans = scanner.scan([t or "" for t in texts])
            flat = [span for one in spans for span in one]
            kinds, starts, ends = zip(*flat) if flat else ((), (), ())
            each = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["kind", "start", "end"],
            )
            borders = np.concatenate([[0], np.cumsum([len(one) for one in spans])])
            clean = [redact(t, one, mark) if one else t for t, one in zip(texts, spans)]
            lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), each)
            yield pa.StructArray.from_arrays([lists, pa.array(clean, pa.string())], ["spans", "text"])

    made = df.withColumn("_scan", scan.asNondeterministic()(F.col(text)))
    return made.withColumns({"secrets": F.col("_scan.spans"), "clean_text": F.col("_scan.text")}).drop("_scan")
