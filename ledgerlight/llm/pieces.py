"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.llm.chunks import ChunkTable

MARK = "▁"  # the white-space marker in pieces
# A border between marked words: a marker after anything but a marker.
_BORDER = re.compile(f"(?<=[^ {MARK}])[ {MARK}]")


def pieces_stay_in_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece has a marker after another character, so that words can be segmented alone."""
    inner = re.compile(f"[^{MARK}]{MARK}")
    return not any(inner.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))


class PieceCodec:
    """Encodes and decodes as the library does, word by word where the model allows it."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.by_word = pieces_stay_in_words(self.model) and self._keeps_text()
        self.lone_mark = [self.model.piece_to_id(MARK)]
        self.table = ChunkTable(self._segment)

    def _keeps_text(self) -> bool:
        # The model must put one marker before a text and change nothing else in it.
        return all(
            "".join(self.model.encode(text, out_type=str)) == MARK + text.replace(" ", MARK)
            for text in ("a", " a", "a  b ", "Aä")
        )

    def _segment(self, words: list[str]) -> list[list[int]]:
        # The library adds the marker that the border took; only an empty rest needs it put back.
        found = self.model.encode(words, num_threads=1)
        return [ids if word else self.lone_mark for word, ids in zip(words, found)]

    def encode(self, texts: list[str]) -> tuple[list | object, object]:
        """All ids in one array and the texts' borders in it."""
        if self.by_word:
            return self.table.ids([_BORDER.split(t) if t else [] for t in texts])
        return ChunkTable(lambda whole: self.model.encode(whole, num_threads=1)).ids([[t] for t in texts])

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids) if ids else ""


@functools.cache
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array<int>) and ``piece_text`` (those ids decoded) to every row.

    The ids are those of the SentencePiece library without begin and end ids, on
    the whole text. A null or empty text has no ids and decodes to an empty text.
    Repeated rows stay; columns of the two names in ``df`` are replaced.
    ``model_file`` must be readable on every executor."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model_file)
        for batch in batches:
            flat, borders = codec.encode([t or "" for t in batch.to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(flat, pa.int32()))
            decoded = pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip(borders, borders[1:])], pa.string())
            yield pa.StructArray.from_arrays([lists, decoded], ["ids", "text"])

    made = df.withColumn("_pieces", encode.asNondeterministic()(F.col(text)))
    return made.withColumns({"piece_ids": F.col("_pieces.ids"), "piece_text": F.col("_pieces.text")}).drop("_pieces")
