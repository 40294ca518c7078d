"""Trigram index of a block of texts, and the trigram queries of regular expressions."""

from __future__ import annotations

import re
from itertools import product
from re import _constants as kinds
from re import _parser as parser

import numpy as np

# Alternatives of a literal longer than this are no longer multiplied out.
MAX_READINGS = 64

Query = frozenset[frozenset[str]]  # any of these sets of trigrams, each set in full


def trigram_query(pattern: str) -> Query | None:
    """Trigrams that a lower-cased text must have to match ``pattern``: one of several sets.

    None if some way to match the pattern has no mandatory trigram."""
    sets = {frozenset(_trigrams(run)) for run in _runs(parser.parse(pattern))}
    return None if frozenset() in sets else frozenset(sets)


def _trigrams(runs: tuple[str, ...]) -> set[str]:
    return {run[i : i + 3] for run in runs for i in range(len(run) - 2)}


def _join(before: tuple[str, ...], after: tuple[str, ...]) -> tuple[str, ...]:
    """One reading after another: the last run goes on in the first. Inner runs without a trigram are left out."""
    first, *inner, last = (*before[:-1], before[-1] + after[0], *after[1:], None)
    inner, last = (inner[:-1], inner[-1]) if inner else (inner, last)
    return (first,) if last is None else (first, *(run for run in inner if len(run) > 2), last)


def _runs(items) -> set[tuple[str, ...]]:
    """The ways to read a pattern, each as runs of literal text with anything between two runs."""
    ways = {("",)}
    for kind, value in items:
        if kind is kinds.LITERAL:
            next_ways = {(chr(value).lower(),)}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            next_ways = {(chr(c).lower(),) for _, c in value}
        elif kind is kinds.SUBPATTERN:
            next_ways = _runs(value[3])
        elif kind is kinds.BRANCH:
            next_ways = set().union(*map(_runs, value[1]))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT):
            least, most, inner = value
            once = _runs(inner)
            next_ways = {("",)} | once if (least, most) == (0, 1) else {(*way, "") for way in once} if least else {("", "")}
            if least and most > 1:
                next_ways = {(way[0], "", *way[1:]) if len(way) == 1 else way for way in next_ways}
        elif kind is kinds.AT:
            continue
        else:
            next_ways = {("", "")}
        ways = {_join(a, b) for a, b in product(ways, next_ways)}
        if len(ways) > MAX_READINGS:
            ways = {("", "")}
    return ways


class TrigramIndex:
    """Postings of the trigrams in ``wanted`` over a block of lower-cased texts in bytes."""

    def __init__(self, wanted: list[str]):
        self.wanted = {t: i + 1 for i, t in enumerate(wanted)}
        if len(wanted) > 255:
            raise ValueError("more than 255 trigrams")
        self.number = np.zeros(1 << 24, np.uint8)
        for t, i in self.wanted.items():
            a, b, c = t.encode("latin-1")
            self.number[a << 16 | b << 8 | c] = i

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """For each wanted trigram, the sorted positions of the texts that have it."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        held = np.frombuffer(b"\n".join([*texts, b""]), np.uint8).astype(np.int32)
        found = self.number[held[:-2] << 16 | held[1:-1] << 8 | held[2:]]
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) * len(texts) + np.searchsorted(ends, at, side="right"))
        which, text = np.divmod(pairs, max(len(texts), 1))
        return {t: text[slice(*np.searchsorted(which, [i, i + 1]))] for t, i in self.wanted.items()}


def candidates(query: Query | None, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """Positions of the texts that may match: all of them without a query."""
    if query is None:
        return np.arange(n)
    found = [np.zeros(0, np.int64)]
    for together in query:
        rarest, *others = sorted((postings[t] for t in together), key=len)
        for other in others:
            rarest = np.intersect1d(rarest, other, assume_unique=True)
        found.append(rarest)
    return np.unique(np.concatenate(found))
