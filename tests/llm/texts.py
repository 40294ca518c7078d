"""Small invented documents for the corpus operators, odd ones included."""

import os
import random

SCHEMA = "doc_id long, text string, score string, good string, fingerprint string, length string, key string, a string"
WORDS = "the old mill stands by a slow green river and its wheel turns all day long while rain falls on the hills".split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ly", "."]) for _ in range(n))


def odd_texts():
    """Null, empty and blank texts, a very long one, repeated ones and unusual characters."""
    return [
        None, "", " ", "\n\t ", "x", prose(1), prose(1), prose(2), prose(2) + " again", prose(3, 30_000),
        "a  b \n c ", "▁marked ▁▁ text▁", "Ünïcode 中文 😀 é \x00   end", "word" * 5000, "<|endoftext|> <s>",
    ]


def odd_documents(spark):
    """The odd texts with ids, one row twice, and columns named like the operators' own."""
    rows = [(i, text, *"stuvwx") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
