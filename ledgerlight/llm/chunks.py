"""Token ids by way of distinct chunks.

A tokenizer whose pieces never reach across certain borders gives a text the
same ids as its chunks one after another. Words repeat a lot, so each distinct
chunk is segmented once and its ids are joined back by position."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


class _Slots(dict):
    """Slot number of each chunk; unseen chunks get the next number."""

    def __init__(self):
        super().__init__()
        self.unseen: list = []

    def __missing__(self, chunk):
        slot = self[chunk] = len(self)
        self.unseen.append(chunk)
        return slot


class ChunkTable:
    """Ids of every distinct chunk met so far.

    ``encode`` returns the ids of many chunks, as lists or as the bytes of 32-bit integers. The table starts anew when it
    holds more than ``limit`` chunks, which bounds its memory, not its results."""

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int] | bytes]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.slots = _Slots()
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def ids(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each given as its chunks, in one array, and the texts' borders in it."""
        if len(self.slots) > self.limit:
            self._clear()
        count = np.fromiter(map(len, texts), np.int64, len(texts))
        find = self.slots.__getitem__
        slot = np.fromiter((find(c) for chunks in texts for c in chunks), np.int64, int(count.sum()))
        self._segment_unseen()
        size = self.sizes[slot]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        # Position k of the result reads the chunk's own ids at k less the chunk's place in the result.
        read = np.repeat(self.starts[slot] - (ends - size), size)
        read += np.arange(total)
        borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(count)])]
        return self.flat[read], borders

    def _segment_unseen(self) -> None:
        new = self.slots.unseen
        if not new:
            return
        found = self.encode(new)
        sizes = np.fromiter(map(len, found), np.int64, len(new))
        if isinstance(found[0], bytes):
            sizes //= 4
            flat = np.frombuffer(b"".join(found), np.int32)
        else:
            flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat])
        new.clear()
