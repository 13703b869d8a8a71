"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from demandkit.llm.spelling import near_words, spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(texts: list[str | None], least_length: int, least_count: int, ratio: int) -> list[tuple]:
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(r.translate(upper) for t in texts for r in RUN.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), words[form[w]] if w in form else 0) for w, n in words.items())


def _invented() -> list[str | None]:
    draw = random.Random(11)
    stems = ["".join(draw.choice("abé×") for _ in range(draw.randint(5, 9))) for _ in range(25)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([4, 30, 160])
        for _ in range(12):
            i = draw.randrange(len(stem) + 1)
            words += [draw.choice([stem[:i] + stem[i + 1 :], stem[:i] + draw.choice("aböz") + stem[i:], stem[:i] + "a" + stem[i + 1 :]])] * draw.choice([1, 5, 6])
    draw.shuffle(words)
    long = "a" * 3000
    texts: list[str | None] = [" ".join(w.upper() if draw.random() < 0.1 else w for w in words[i::9]) for i in range(9)]
    return [*texts, None, "", "Šaaaaaa中aaaaaa", " ".join([long] * 5 + [long + "b"] * 25 + [long + "bc"] * 130)]


def test_variants_equal_those_of_all_pairs(spark):
    texts = _invented()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    expected = _plain(texts, 6, 5, 5)
    assert any(form and root != form for _, form, root, *_ in expected)
    for block in (2_000, 7):
        got = spelling_variants(docs, block=block).collect()
        assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == expected


def test_no_texts_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short",)], "text string")
    assert spelling_variants(docs).count() == spelling_variants(docs.limit(0)).count() == 0


def test_ties_go_to_the_first_word_in_code_point_order(spark):
    words = spark.createDataFrame([("zebras", 9), ("zebraé", 50), ("zebrat", 50), ("zebra", 2)], "word string, n long")
    found = {r.word: (r.n_near, r.form, r.form_n) for r in near_words(words).collect()}
    assert found["zebras"] == found["zebra"] == (3, "zebrat", 50)
