"""Credential search against single patterns tried by hand, and on strings made up for the test."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from demandkit.llm.credentials import Novelty, find_secrets, identifier_dictionary, known_spans, masked, suspects

SCHEMA = "doc_id long, text string, secrets int, dictionary string"


def _walked(text: str) -> list[tuple[int, str, int]]:
    """Known spans by trying every position in turn."""
    tests = {
        "assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[1]) >= 12),
        "access": ("AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 18),
        "hex": ("[0-9a-f]+", 0, lambda m: len(m[0]) >= 16),
    }
    found = []
    for order, (kind, (pattern, flags, valid)) in enumerate(tests.items()):
        at = 0
        while at < len(text):
            match = re.compile(pattern, flags).match(text, at)
            if match and valid(match):
                found.append((match.start(), order, kind, match.end()))
            at = match.end() if match else at + 1
    return [(s, kind, e) for s, _, kind, e in sorted(found)]


def _texts() -> list[str | None]:
    """Made-up credentials, whole and broken, between random pieces that look like parts of them."""
    draw = random.Random(2)
    parts = ["token", "TOKEN", "api_key", "apikey", "Secret", "password", ":", "=", " ", "  ", '"', "'", "AKIA", "0a1b2c3d4e5f", "deadbeef", "ABCDEF123", "é", "\n", "x", "ſecret", "K"]
    mixed = ["".join(draw.choices(parts, k=60)) for _ in range(300)]
    return [None, "", *mixed, "token = secret: abcdefghijklmnop", "a" * 50_000, "key" * 20_000, "token" + " " * 20_000 + "!"]


def test_known_forms_equal_a_search_by_position(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    assert set(found) == set(range(len(texts))) and find_secrets(docs).columns == ["doc_id", "text", "dictionary", "secrets"]
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i].secrets if s.kind != "novel"] == (_walked(text) if text else []), text


@pytest.fixture(scope="module")
def prose() -> list[str]:
    draw = random.Random(4)
    words = ["".join(draw.choice(string.ascii_lowercase) for _ in range(draw.randint(3, 9))) for _ in range(600)]
    return [" ".join(draw.choices(words, k=120)) for _ in range(120)]


def test_random_strings_beside_sensitive_words_are_novel(spark, prose):
    draw = random.Random(9)
    letters = string.ascii_letters + string.digits
    names = [w for w in " ".join(prose).split() if len(w) > 6]
    made_up = ["".join(draw.choices(letters, k=36)) for _ in range(40)]
    rows = [f"{p[:300]} bearer {s}\n{p[300:]}" for p, s in zip(prose, made_up)]
    rows += [f"{p[:300]} bearer {'_'.join(draw.choices(names, k=4))}\n{p[300:]}" for p in prose[40:80]]
    rows += [f"{p[:300]} {s}\n{p[300:]}" for p, s in zip(prose[80:], made_up)]
    docs = spark.createDataFrame([(i, t, 0, None) for i, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: [rows[r.doc_id][s.start : s.end] for s in r.secrets] for r in find_secrets(docs).collect()}
    assert sum(found[i] == [made_up[i]] for i in range(40)) >= 36
    assert sum(bool(found[i]) for i in range(40, 80)) <= 4
    assert not any(found[i] for i in range(80, 120))


def test_dictionary_holds_what_different_texts_share(spark):
    texts = ["shared_name alpha"] * 2 + ["shared_name beta", "shared_name gamma"] + ["copied_secret"] * 50 + [None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert identifier_dictionary(docs) == b"shared_name"
    assert identifier_dictionary(docs.limit(0)) == b"" and find_secrets(docs.limit(0)).count() == 0
    assert 0 < Novelty(b"")("a key 0123456789abcdefXYZ here", 6, 25) < 2


def test_suspects_start_near_a_sensitive_word_on_its_line():
    text = "key: short, abcdefghijklmnopqrst\nzyxwvutsrqponmlkjihg and monkeysinthelongestnames"
    assert [text[a:b] for a, b in suspects(text)] == ["abcdefghijklmnopqrst"]
    assert known_spans("") == []


def test_masked_text_keeps_the_rest(spark):
    row = spark.createDataFrame([("my password=abcdef012345abcdef ok",)], "text string")
    assert find_secrets(row).select(masked(F.col("text"), F.col("secrets"))).first()[0] == "my [ASSIGN] ok"
