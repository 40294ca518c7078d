import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from ledgerlight.llm.packing import closest_filling, pack_documents, places, plan_windows
from ledgerlight.llm.pieces import PieceCodec, encode_pieces
from ledgerlight.llm.words import WordCodec
from tests.llm.texts import no_documents, odd_documents, odd_texts, tokenizer

PIECES, WORDS = "piece_bpe_32k.model", "word_bpe_49k.json"


def test_piece_ids_equal_those_of_the_library_on_random_texts():
    model, codec, draw = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES)), PieceCodec(tokenizer(PIECES)), random.Random(0)
    parts = [" ", "  ", "the", "a", "▁", "\n", "é", "中", "😀", "\x00", "́", "<s>", "<0x0A>", "."]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]
    assert codec.by_word
    ids, borders = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(borders, borders[1:])] == model.encode(texts)


def test_word_ids_equal_those_of_the_library_on_random_texts():
    library, codec, draw = Tokenizer.from_file(tokenizer(WORDS)), WordCodec(tokenizer(WORDS)), random.Random(0)
    parts = [
        *map(chr, range(33, 0x180)), " ", " ", "\n", "the", "'S", "'ll", "'re", "DON'T", "12", "é", "\u0301", "Σ", "中", "😀",
        "\x00", "\x1c", "\u2028", "<|endoftext|>", "<|startoftext|>", "<|", "ﬁ", "K", "½",
    ]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(6000)]
    assert codec.by_part
    ids, borders = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(borders, borders[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pieces_of_odd_documents(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES))
    rows = encode_pieces(odd_documents(spark), tokenizer(PIECES)).collect()
    assert len(rows) == len(odd_texts()) + 1
    for row in rows:
        ids = model.encode(row.text or "")
        assert row.piece_ids == ids
        assert row.piece_text == (model.decode(ids) if ids else "")
    assert encode_pieces(no_documents(spark), tokenizer(PIECES)).count() == 0


def test_packing_places_every_id_once(spark):
    library = Tokenizer.from_file(tokenizer(WORDS))
    want = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(odd_texts())}
    rows = pack_documents(odd_documents(spark), tokenizer(WORDS), window=64).collect()
    copies = {i: 2 if i == 5 else 1 for i in want}
    seen, sequences = dict.fromkeys(want, 0), {}
    for row in rows:
        piece = np.frombuffer(row.ids, "<u4").tolist()
        assert piece == want[row.doc_id][row.start : row.start + row.length]
        assert row.doc_tokens == len(want[row.doc_id])
        seen[row.doc_id] += row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert seen == {i: copies[i] * len(ids) for i, ids in want.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    fills = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        fills.append(end)
    assert sum(fill < 64 for fill in fills) <= 1 and max(fills) <= 64
    assert pack_documents(no_documents(spark), tokenizer(WORDS)).count() == 0


def test_closest_filling_equals_trying_everything():
    draw = random.Random(1)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(5)}
        room, sums = draw.randint(1, 60), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = closest_filling(counts, room)
        assert all(0 < n <= counts[x] for x, n in used.items())
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= room)


def test_plan_gives_every_piece_its_own_room():
    counts, window = {7: 50, 60: 40, 64: 3, 33: 21, 1: 2}, 64
    plan = plan_windows(dict(counts), window)
    length = np.repeat(list(counts), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()])
    sequence, offset = places(plan, window, length, rank)
    used = np.sort(np.concatenate([np.arange(s * window + o, s * window + o + n) for s, o, n in zip(sequence, offset, length)]))
    assert (used == np.arange(len(used))).all()
