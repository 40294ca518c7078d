import random
import re

import numpy as np

from ledgerlight.llm.secrets import RULES, Scanner, redact, scan_secrets
from ledgerlight.llm.trigrams import TrigramIndex, candidates, trigram_query
from tests.llm.texts import no_documents, odd_documents, odd_texts

# All secrets here are made up for the tests.
PARTS = ["password", "PASSWD", "api_key", "apikey", "Token", "secret", "=", ":", " ", '"', "abcdefgh", "12", "AKIA", "ABCDEFGH1234",
         "0123456789abcdef" * 2, "ſ", "é", "\n", "."]


def search_everything(text):
    found = []
    for number, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), number, m.end()))
    return [(RULES[k].kind, a, b) for a, k, b in sorted(found)]


def test_scan_finds_what_searching_every_text_finds():
    draw = random.Random(0)
    texts = ["".join(draw.choices(PARTS, k=12)) for _ in range(5000)]
    texts += ["x -----BEGIN RSA PRIVATE KEY----- y", "ghp_" + "a1B2" * 10, "xoxb-1234567890-abcdefghij"]
    found = Scanner(RULES).scan(texts)
    assert found == [search_everything(t) for t in texts]
    assert {kind for spans in found for kind, *_ in spans} == {rule.kind for rule in RULES}


def test_secrets_leave_the_clean_text(spark):
    rows = [(1, "use password=hunter2hunter2 or token: abcdefgh12 now", "x"), (2, "my password is safe", "y"), (3, None, "z")]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()}
    assert found[1].clean_text == "use [secret] or [secret] now" and [s.kind for s in found[1].secrets] == ["assign"] * 2
    assert found[2].clean_text == rows[1][1] and found[2].secrets == []
    assert found[3].clean_text is None and found[3].secrets == []
    assert redact("abcdef", [("a", 1, 3), ("b", 2, 5)], "-") == "a-f"


def test_odd_documents(spark):
    rows = scan_secrets(odd_documents(spark)).collect()
    assert len(rows) == len(odd_texts()) + 1 and not any(r.secrets for r in rows)
    assert scan_secrets(no_documents(spark)).count() == 0


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") is None
    assert trigram_query("abcd|xyz") == {frozenset({"abc", "bcd"}), frozenset({"xyz"})}
    assert trigram_query("ab?cde") == {frozenset({"abc", "bcd", "cde"}), frozenset({"acd", "cde"})}
    assert trigram_query("(?:abc){2,}z*def") == {frozenset({"abc", "def"})}
    postings = TrigramIndex(["abc", "bcd", "xyz"]).postings([b"abcd", b"", b"abc xyz", b"zabc", b"bcd"])
    assert candidates(trigram_query("abcd|xyz"), postings, 5).tolist() == [0, 2]
    assert candidates(None, postings, 5).tolist() == np.arange(5).tolist()
