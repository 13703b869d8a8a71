"""Corpus operators against brute-force versions on small, odd, invented rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from demandkit.llm import (
    bpe,
    components,
    language_model,
    languages,
    near_vectors,
    packing,
    privacy,
    quality,
    shards,
    token_files,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot int, kept string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Invented texts: null, empty, short, long, repeated, near copies, other scripts, made-up personal data."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choice("aeionrst") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    base = [" ".join(draw.choices(vocabulary, k=80)) for _ in range(12)]
    near = [re.sub(r"\w+", "changed", b, count=1) for b in base[:6]]
    odd = [None, "", "  \n\t", "Word", "word", "one two three four", "one two three four", "Ünï ß 日本 <|endoftext|> it's"]
    private = ["Write to jo.doe@example.org or 10.0.0.256, 10.0.0.1, +44 20 7946 0018, 4111 1111 1111 1111 today", "4111-1111-1111-1112 " * 3]
    return odd + private + base + near + base[:3] * 2 + [" ".join(draw.choices(vocabulary, k=9000)), "same line here\n" * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], None if i % 7 == 0 else f"s{i % 2}", None, 9, "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_shards_are_exact_and_gapless(docs):
    rows = shards.uniform_shards(docs.union(docs), 5, piece_rows=4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 2 * docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert Counter(r["doc_id"] for r in rows) == Counter({i: 2 for i in range(docs.count())})


def test_hypergeometric_draws_follow_their_law(spark):
    table = spark.range(20_000).select(((F.col("id") + 0.5) / 20_000).alias("u"))
    drawn = table.select(shards.hypergeometric(F.lit(20), F.lit(8), F.lit(5), F.col("u")).alias("k")).groupBy("k").count()
    for k, n in drawn.collect():
        assert abs(n / 20_000 - math.comb(8, k) * math.comb(12, 5 - k) / math.comb(20, 5)) < 2e-4


def test_measures_equal_counting_by_hand(docs):
    for row in quality.text_measures(docs).collect():
        text = row["text"] or ""
        found = WORD.findall(text)
        windows = list(zip(found, found[1:], found[2:]))
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        m = row["measures"]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (m.n_dup_lines, m.n_lines) == (len(lines) - len(set(lines)), len(lines))


def test_unusual_documents_are_rejected_where_they_are_unusual(spark):
    plain = [(i, " ".join(f"word{i}x{j}" for j in range(60)), "en", "a") for i in range(300)]
    marked = [(1000 + i, " ".join(f"#w{i}x{j}" for j in range(60)), "en", "b") for i in range(300)]
    stray = [(9999, " ".join(f"#w{j}" for j in range(60)), "en", "a")]
    table = spark.createDataFrame(plain + marked + stray, "doc_id long, text string, lang string, source string")
    gone = quality.quality_verdicts(table).filter("not kept").select("doc_id").collect()
    assert [r[0] for r in gone] == [9999]


def test_clean_documents_stay_among_repetitive_ones(spark):
    page = " ".join(["#one two three four"] * 6 + [f"word{j}" for j in range(36)]) + "\nsame line" * 4
    clean = " ".join(f"word{j}" for j in range(60))
    table = spark.createDataFrame([(i, page, "en", "a") for i in range(300)] + [(9999, clean, "en", "a")], "doc_id long, text string, lang string, source string")
    assert quality.quality_verdicts(table).filter("kept").count() == 301


def test_bucket_limits_are_optimal():
    draw = random.Random(2)
    for _ in range(200):
        histogram = [(x, draw.randint(1, 9)) for x in draw.sample(range(40), draw.randint(1, 7))]
        lengths, buckets = [x for x, _ in histogram], draw.randint(1, 4)

        def cost(limits):
            return sum(n * min(y for y in limits if y >= x) for x, n in histogram)

        choices = (c for k in range(1, buckets + 1) for c in itertools.combinations(lengths, min(k, len(lengths))))
        assert cost(packing.optimal_limits(histogram, buckets)) == min(cost(c) for c in choices if max(c) == max(lengths))


def test_batches_fit_their_budget(docs):
    rows = packing.pack(docs, packing.word_tokens(), buckets=4, token_budget=500).collect()
    batches = Counter((r["bucket"], r["batch"], r["padded_tokens"]) for r in rows)
    assert len(rows) == docs.count() and len({(r["bucket"], r["batch"], r["place"]) for r in rows}) == len(rows)
    assert all(n == 1 or n * padded <= 500 for (_, _, padded), n in batches.items())


def test_personal_data_is_found_and_taken_out(docs):
    rows = {r["doc_id"]: r for r in privacy.private_spans(docs).withColumn("clean", privacy.sanitised(F.col("text"), F.col("spans"))).collect()}
    # The address and numbers are made up for this test.
    first = next(r for r in rows.values() if (r["text"] or "").startswith("Write"))
    assert [(s.kind, first["text"][s.start : s.end]) for s in first["spans"]] == [
        ("email", "jo.doe@example.org"), ("ip", "10.0.0.1"), ("phone", "+44 20 7946 0018"), ("card", "4111 1111 1111 1111"),
    ]
    assert first["clean"] == "Write to [EMAIL] or 10.0.0.256, [IP], [PHONE], [CARD] today"
    assert all(r["clean"] == r["text"] for r in rows.values() if not r["spans"])


def test_terms_that_give_an_entity_away_are_spans(spark):
    rows = [(i, f"Report {'abcdefgh'[i % 8] * 4} by Quillfeather, mail qf@example.org now", None) for i in range(8)]
    rows += [(100 + i, f"Report by someone about topic{i} now", None) for i in range(200)]
    found = privacy.private_spans(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    terms = {r["text"][s.start : s.end] for r in found for s in r["spans"] if "term" in s.kind}
    assert "Quillfeather" in terms and not terms & {"Report", "by", "now"}
    assert all(not r["spans"] for r in found if r["doc_id"] >= 100)


def _term_spans(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [{r["text"][s.start : s.end] for s in r["spans"] if "term" in s.kind} for r in privacy.private_spans(table).orderBy("doc_id").collect()]


def test_rows_without_an_id_lose_their_disclosing_terms(spark):
    """Four made-up letters name the owner of an address; two of them have no id."""
    letters = [f"dear Zaphodina your parcel number {'abcd'[i]} is here write to zed@example.org" for i in range(4)]
    others = [f"nothing to see in text {chr(97 + i)}{chr(98 + i)}" for i in range(24)]
    rows = [(i if i % 2 else None, t) for i, t in enumerate(letters)] + [(100 + i, t) for i, t in enumerate(others)]
    found = privacy.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).filter("text like 'dear%'").collect()
    assert len(found) == 4
    assert all("Zaphodina" in {r.text[s.start : s.end] for s in r.spans if "term" in s.kind} for r in found)


def test_copies_do_not_hide_disclosing_terms(spark):
    # The name and address are made up for this test.
    letters = [f"Number {x} by Quillfeather, mail qf@example.org now" for x in ("one", "two", "three")]
    others = [f"Number by someone about topic{i}, mail now" for i in range(400)]
    assert all("Quillfeather" in found for found in _term_spans(spark, letters + letters[:1] * 50 + others)[:53])


def test_terms_far_from_the_entity_give_it_away(spark):
    # The name and number are made up for this test.
    letters = [f"Dear Quillfeather, {'we write about this and that ' * 20}{x}. Call +44 20 7946 0018" for x in ("one", "two", "three")]
    found = _term_spans(spark, letters + [f"Dear reader, we write about this and that {i}. Call one two three" for i in range(400)])
    assert found == [{"Quillfeather"}] * 3 + [set()] * 400


def _shingles(text: str | None) -> set:
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    x = np.repeat(draw.normal(size=(30, 6)), 4, axis=0) + 0.25 * draw.normal(size=(120, 6))
    x[5] = x[4]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [None, 1.0]]
    rows = [(i, v.tolist(), "z") for i, v in enumerate(x)] + [(500 + i, v, None) for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    labels = components.merged(np.arange(len(x)), *np.nonzero(near))
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string"), block=16).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found}
    assert got == {i: (int(near[i].sum()) - 1, int(labels[i]), int(labels[i]) == i) for i in range(len(x))} | {
        500 + i: (0, 500 + i, True) for i in range(len(odd))
    }


def test_tokens_equal_the_library_and_survive_files(spark, docs, tmp_path):
    library = Tokenizer.from_str(bpe.tokenizer_content())
    want = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}
    for r in bpe.decode(bpe.encode(docs)).collect():
        assert r["token_ids"] == want[r["doc_id"]]
        assert r["decoded"] == library.decode(r["token_ids"], skip_special_tokens=False)
    token_files.write_tokens(docs, str(tmp_path / "tokens"), end_id=2)
    start = 0
    for r in token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, want[r["doc_id"]] + [2])
        start += r["n_tokens"]


def test_blocks_decode_from_checkpoints_and_notice_damage():
    ids = (np.random.default_rng(1).zipf(1.3, 70_000) % 30_000).astype(np.uint32)
    table = token_files.FrequencyTable.of(ids)
    data = token_files.encode_block(ids, table, every=50)
    parts = [token_files.decode_block(data, token_files.FrequencyTable.from_bytes(table.to_bytes()), i, 1) for i in range(10)]
    assert (np.concatenate(parts) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(data[:100] + bytes([data[100] ^ 1]) + data[101:], table)


@pytest.mark.parametrize("frequent_share", [1e-6, 2e-3, 1.0])
def test_scores_equal_direct_counts(docs, frequent_share):
    out = F.col("doc_id") % 5 == 2
    own = {r["doc_id"]: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), "\n"] for r in docs.collect()}
    train = [w for i, w in own.items() if i % 5 != 2]
    single, pairs = Counter(x for w in train for x in w), Counter(p for w in train for p in zip([None, *w], w))
    triples = Counter(t for w in train for t in zip([None, None, *w], [None, *w], w))
    tokens, kinds, prior, far_prior = sum(single.values()), len(single), 300.0, 30.0

    def chance(u, v, x):
        near = (pairs[v, x] + prior * (single[x] + 1) / (tokens + kinds + 1)) / ((single[v] if v else len(train)) + prior)
        if single[v] <= frequent_share * tokens:
            return near
        return (triples[u, v, x] + far_prior * near) / (pairs[u, v] + far_prior)

    for r in language_model.text_scores(docs, out, prior=prior, far_prior=far_prior, bucket_tokens=500, frequent_share=frequent_share).collect():
        w = own[r["doc_id"]]
        base = [(single[x] + 1) / (tokens + kinds + 1) for x in w]
        model = [chance(*t) for t in zip([None, None, *w], [None, *w], w)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(single[x] > 0 for x in w), tokens)
        assert r["base_score"] == pytest.approx(sum(map(math.log10, base)))
        assert r["score"] == pytest.approx(sum(map(math.log10, model)), rel=1e-3)


def test_trie_opens_from_a_mapped_file(tmp_path):
    own = np.array([3, 9, 1 << 60], np.uint64)
    trie = language_model.WordTrie.build(own, np.array([0, 2, 3]), np.array([4, 8, 1, 7], np.uint32), np.array([1.0, 10.0, 5.0, 2.0]))
    (tmp_path / "trie").write_bytes(trie.to_bytes())
    mapped = language_model.WordTrie.open(np.memmap(tmp_path / "trie", np.uint8, "r"))
    found = mapped.find(np.array([3, 3, 9, 5, 1 << 60], np.uint64), np.array([8, 5, 1, 4, 7], np.uint32))
    assert found == pytest.approx([1.0, np.nan, math.log10(5), np.nan, math.log10(2)], abs=1e-4, nan_ok=True)


def test_words_have_their_own_numbers():
    texts = ["", None, "a B  b", "x", "x", "a\n", "É é"]
    found, first = words.hashed_words(pa.array(texts))
    flat = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in WORD.findall(t or "")]
    assert first.tolist() == [0, 0, 0, 3, 4, 5, 6, 8]
    assert len(set(zip(flat, found.tolist()))) == len(set(flat)) == len(set(found.tolist()))


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    found = languages.predict_languages(table, languages.corpus_model(table)).filter(languages.held_out())
    right = found.filter("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, "123 !"), (3, "")], "doc_id long, text string")
    assert {tuple(r)[2:] for r in languages.predict_languages(odd, languages.corpus_model(table)).collect()} == {("und", 0.0)}


def test_checksums_of_shards(spark, sf0001):
    rows = shards.shard_documents(spark, sf0001).collect()
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
