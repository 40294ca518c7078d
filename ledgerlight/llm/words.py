"""Token ids of a tokenizer that drops white space, word by word."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from ledgerlight.llm.chunks import ChunkTable

WORDS_PER_CALL = 1000
PARTS_KEPT = 200_000

# Words of printable ASCII and accented Latin letters. Lower-casing changes each of these
# characters by itself, and composing leaves them as they are.
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
# The split pattern that a tokenizer file must hold, and what it amounts to on plain words in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")


class WordCodec:
    """Encodes texts as the tokenizers library does, each distinct word once.

    Words are what ASCII white space separates. Plain words are cut into the parts
    that the tokenizer merges within, and each distinct part is segmented once. Other
    words go to the library many at a time; the tokens' character offsets tell which
    word they belong to."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_word = self._whole(["A b,\n c.  d"]) == [[i for ids in self._whole(["A", "b,", "c.", "d"]) for i in ids]]
        self.table = ChunkTable(self._segment if self.by_word else self._whole)
        self.parts: dict[str, bytes] = {}
        self.by_part = self.by_word and self._splits_parts()

    def _splits_parts(self) -> bool:
        """Whether the file lower-cases texts, splits them by ``SPLIT`` and merges the bytes of each part."""
        rules = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
        cuts = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            return False
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)")
        to_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {c: "".join(p for p, _ in to_bytes(chr(c))) for c in range(0xDF, 0x180)}
        return cuts[0]["pattern"] == {"Regex": SPLIT} and not cuts[1]["use_regex"] and not cuts[1]["add_prefix_space"]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _part(self, part: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.letters))
        ids = self.parts[part] = array("i", [t.id for t in tokens]).tobytes()
        return ids

    def _segment(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        if not self.by_part:
            return self._offsets(texts)
        if len(self.parts) > PARTS_KEPT:
            self.parts.clear()
        known, found, rest = self.parts.get, [], []
        for place, text in enumerate(texts):
            if text.isascii() and text.isalpha():
                part = text.lower()
                found.append(known(part) or self._part(part))
            elif PLAIN.fullmatch(text) and not self.special.search(text):
                found.append(b"".join([known(p) or self._part(p) for p in PARTS.findall(text.lower())]))
            else:
                found.append(b"")
                rest.append(place)
        for place, ids in zip(rest, self._offsets([texts[place] for place in rest])):
            found[place] = ids
        return found

    def _offsets(self, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), WORDS_PER_CALL):
            some = texts[at : at + WORDS_PER_CALL]
            ends = np.cumsum([len(w) + 1 for w in some])
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(encoding.ids, np.int32)
            begins = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(ids))
            cuts = [0, *np.searchsorted(begins, ends).tolist()]
            found += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the texts' borders in it."""
        return self.table.ids([t.encode().split() if self.by_word else [t] for t in texts])


@functools.cache
def word_codec(tokenizer_file: str) -> WordCodec:
    return WordCodec(tokenizer_file)
