"""Vector compression against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from demandkit.llm.vector_codes import choose_pivots, compress, compressed_embeddings, nearest_entries, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, code int, row string, numbers int"


def _plain(vectors: list[tuple[int, list[float]]], parts: int, entries: int, rounds: int, scale: int = 256):
    """Codes and errors by id, and the digest, by Python's own whole numbers."""
    whole = sorted((i, [math.floor(scale * x) for x in v]) for i, v in vectors)
    width = len(whole[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v in whole]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def assign():
        return [
            [min((sum((x - y) ** 2 for x, y in zip(c[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for c in cut
        ]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, f in zip(cut, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    codes = [(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(whole, assign())]
    return codes, hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()


def test_codes_equal_those_of_a_plain_search(spark):
    draw = random.Random(3)
    good = [(i, np.float32([draw.choice([-0.5, 0.25, draw.gauss(0, 0.3)]) for _ in range(12)]).tolist()) for i in range(150)]
    good += good[20:40] + [(500, [0.0] * 12), (501, [0.0] * 12)]
    bad = [(3, None), (4, []), (5, [None] * 12), (6, [math.nan] * 12), (7, [math.inf] * 12), (8, [1e30] * 12), (900, [0.5] * 8)]
    rows = [(i, v, i % 3, 7, "x", 1) for i, v in [*bad, *good]]
    coded, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(5), "embedding", "vec_id", parts=4, entries=16)
    expected, digest = _plain(good, 4, 16, 2)
    assert coded.columns == ["vec_id", "label", "row", "numbers", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == sorted(expected)
    assert books.digest() == digest


def test_bounds_never_rule_out_the_nearest_entry():
    draw = np.random.default_rng(1)
    for spread in (2, 40, 1 << 25):
        parts, entries = draw.integers(-spread, spread, (300, 4)), draw.integers(-spread, spread, (64, 4))
        pivots = choose_pivots(entries, 4)
        index, best = nearest_entries(parts, squared_distances(parts, pivots), entries, pivots)
        every = squared_distances(parts, entries)
        assert (index == every.argmin(1)).all() and (best == every.min(1)).all()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], None, 0, "x", 0)], SCHEMA)
    assert [(r.code, r.error) for r in compress(one, "embedding", "vec_id", parts=2)[0].collect()] == [("0000", 0)]
    none, books = compress(one.limit(0), "embedding", "vec_id", parts=2)
    assert none.columns == ["vec_id", "label", "row", "numbers", "code", "error"] and none.count() == 0
    assert books.digest() == hashlib.sha256(b"").hexdigest()


def test_errors_of_a_label_add_up(spark, sf0001):
    rows = compressed_embeddings(spark, sf0001).collect()
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    expected, digest = _plain([(v.vec_id, v.embedding) for v in vectors if v.embedding], 16, 64, 2)
    labels = {v.vec_id: v.label for v in vectors}
    sums: dict = {}
    for i, _, error in expected:
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert sorted(tuple(r) for r in rows) == sorted((i, c, e, sums[labels[i]], digest) for i, c, e in expected)
