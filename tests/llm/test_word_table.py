"""The table of known words, and encoding through it, against a dictionary and the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from demandkit.llm import bpe
from demandkit.llm.word_table import WordTable


def test_table_equals_a_dictionary_while_it_grows():
    draw = np.random.default_rng(1)
    table, known = WordTable(8), {}
    # Every second number shares its lowest 20 bits with others.
    words = np.unique(np.concatenate([draw.integers(1, 1 << 60, 3000), draw.integers(1, 1 << 40, 3000) << 20]).astype(np.uint64))
    draw.shuffle(words)
    for part in np.array_split(words, 9):
        counts = draw.integers(0, 4, len(part)).astype(np.int32)
        tokens = draw.integers(0, 1 << 31, counts.sum()).astype(np.uint32)
        assert (table.keys[table.find(part)] == 0).all()
        table.add(part, tokens, counts)
        known |= dict(zip(part.tolist(), np.split(tokens, np.cumsum(counts)[:-1])))
    asked = draw.choice(words, 5000)
    flat, ends = table.tokens_at(table.find(asked))
    assert flat.tolist() == [t for w in asked.tolist() for t in known[w].tolist()]
    assert np.diff(ends).tolist() == [len(known[w]) for w in asked.tolist()]


def test_encoder_starts_anew_when_it_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 2_000_000)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 500)
    content = bpe.tokenizer_content()
    library, rules = Tokenizer.from_str(content), bpe.Rules(content)
    encoder = bpe.TextEncoder(rules, bpe.SpeculativeEncoder(rules))
    draw = random.Random(3)
    odd = ["T̈ ẗ H̱ ẖ", "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b", "ΟΔΟΣ οδος", "x y z", None, "", " \n "]
    for _ in range(12):
        texts = odd + [" ".join("".join(draw.choices("aeiourstlnéA.,", k=draw.randint(1, 12))) for _ in range(400)) for _ in range(10)]
        ids, counts = encoder(pa.array(texts))
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
