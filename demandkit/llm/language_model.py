"""Trigram language model of a corpus in compact tries, and the probability it gives every text.

The model smooths the counts of longer word runs with those of shorter ones (Dirichlet priors):

    P(w)       = (count(w) + 1) / (tokens + kinds + 1)
    P(w | v)   = (count(v, w) + prior * P(w)) / (count(v) + prior)
    P(w | u v) = (count(u, v, w) + far_prior * P(w | v)) / (count(u, v) + far_prior)

The last line holds where v is frequent; a rare v says enough by itself. The farther word u is known by
one of 65,536 classes, which saves half of its space. Numerator and denominator are separate terms of a text's
logarithm: the one belongs to w and the words before it, the other to v and the word before that, and each word is a
predecessor once. Tries are therefore rooted at the word itself, with its predecessors below, and one shuffle by
word brings counts and all questions about them together. Words that make up more than a millionth of the corpus (at
most a million words) are sent to all tasks with their counts, and their runs are spread by predecessor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import documents, mapped, stored
from demandkit.llm.words import hashed_words, mixed, pieces

#: The end of a text, which counts as a word, and its start, which is only a predecessor.
END, START = np.uint64(0x5E4D0FE4D), np.uint32(0x57A2)
#: Bytes of text that are dealt to buckets together; each bucket then gets a word of them once.
DEALT_BYTES = 4_000_000
_WORK = "bucket int, piece long, words binary, runs binary, before binary, farther binary, texts binary, copies binary, doc_ids array<long>, of_text array<int>, n_tokens array<long>, held_out array<boolean>"
_SUMS = "piece long, at binary, model binary, base binary, known binary, doc_ids array<long>, of_text array<int>, n_tokens array<long>, held_out array<boolean>"


class EliasFano:
    """A non-decreasing sequence in about 2 + log2(range / length) bits for each element.

    Low bits lie side by side in whole bytes; high bits are gaps in a bit vector. Both can be views of a
    memory-mapped file.
    """

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray) -> None:
        self.size, self.width, self.low, self.high = size, width, low, high

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype("<u8")
        top = int(values[-1]) if len(values) else 0
        width = min(7, -(-max(0, (top // max(1, len(values))).bit_length()) // 8))
        high = np.zeros((top >> 8 * width) + len(values) + 1, np.uint8)
        high[(values >> np.uint64(8 * width)).astype(np.int64) + np.arange(len(values))] = 1
        return cls(len(values), width, values.view(np.uint8).reshape(-1, 8)[:, :width].ravel(), np.packbits(high))

    def values(self) -> np.ndarray:
        low = np.zeros((self.size, 8), np.uint8)
        low[:, : self.width] = self.low.reshape(self.size, self.width)
        gaps = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        return low.view("<u8").ravel() | (gaps.astype(np.uint64) << np.uint64(8 * self.width))


def _quantised(values: np.ndarray, low: float, step: float) -> np.ndarray:
    return np.round((values - low) / step).astype(np.uint16)


@dataclass
class WordTrie:
    """Words, and below each the words that came before it, with logarithms in 16 bits.

    ``words`` and ``pointers`` are Elias-Fano sequences, ``before`` holds the predecessors' 32-bit numbers,
    sorted within the range that a word's pointers name, and ``codes`` their smoothed weights.
    """

    words: EliasFano
    pointers: EliasFano
    before: np.ndarray
    codes: np.ndarray
    low: float
    step: float

    @classmethod
    def build(cls, words: np.ndarray, starts: np.ndarray, before: np.ndarray, weights: np.ndarray) -> WordTrie:
        logs = np.log10(weights)
        low, high = (float(logs.min()), float(logs.max())) if len(logs) else (0.0, 0.0)
        step = max(high - low, 1e-9) / 65535
        ends = np.append(starts, len(before))
        return cls(EliasFano.of(words), EliasFano.of(ends), before, _quantised(logs, low, step), low, step)

    def to_bytes(self) -> bytes:
        parts = [self.words.low, self.words.high, self.pointers.low, self.pointers.high, self.before.astype("<u4"), self.codes.astype("<u2")]
        sizes = [self.words.size, self.words.width, self.pointers.size, self.pointers.width, *(p.nbytes for p in parts)]
        head = np.array(sizes, "<i8").tobytes() + np.array([self.low, self.step], "<f8").tobytes()
        return head + b"".join(p.tobytes() for p in parts)

    @classmethod
    def open(cls, data: bytes | np.ndarray) -> WordTrie:
        """A trie over a buffer or a memory-mapped file, without copying its levels."""
        sizes = np.frombuffer(data, "<i8", 10).tolist()
        low, step = np.frombuffer(data, "<f8", 2, 80).tolist()
        levels, at = [], 96
        for size, kind in zip(sizes[4:], ("u1", "u1", "u1", "u1", "<u4", "<u2")):
            levels.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
            at += size
        words = EliasFano(sizes[0], sizes[1], *levels[:2])
        return cls(words, EliasFano(sizes[2], sizes[3], *levels[2:4]), *levels[4:], low, step)

    def find(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 weight of each (word, predecessor); nan where the trie has none."""
        out = np.full(len(words), np.nan)
        own = self.words.values()
        if not len(own):
            return out
        at = np.minimum(np.searchsorted(own, words), len(own) - 1)
        ends = self.pointers.values().astype(np.int64)
        low, high = ends[at], np.where(own[at] == words, ends[at + 1], ends[at])
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            found = self.before[middle]
            hit = found == before[open_]
            out[open_[hit]] = self.low + self.step * self.codes[middle[hit]]
            less = found < before[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
            open_ = open_[~hit & (low[open_] < high[open_])]
        return out


@dataclass
class _Totals:
    """Counts that all tasks share: tokens and different words, texts, and frequent words with counts."""

    tokens: int
    kinds: int
    texts: int
    frequent: np.ndarray
    counts: np.ndarray
    buckets: int
    prior: float
    far_prior: float

    def frequent_counts(self, words: np.ndarray) -> np.ndarray:
        """Count of each frequent word, -1 for others."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.counts[at], -1)

    def predecessor_counts(self, before: np.ndarray) -> np.ndarray:
        """The same for predecessors, which are known by the upper 32 bits of their numbers."""
        if not len(self.frequent):
            return np.full(len(before), -1)
        numbers = (self.frequent >> np.uint64(32)).astype(np.uint32)
        at = np.minimum(np.searchsorted(numbers, before), len(numbers) - 1)
        return np.where(numbers[at] == before, self.counts[at], -1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts, each followed by the end mark, and where each text begins."""
    words, first = hashed_words(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words, counts = np.unique(_tokens(piece.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(counts)})


def _bytes(*arrays: np.ndarray) -> list[bytes]:
    return [a.tobytes() for a in arrays]


def _class(before: np.ndarray) -> np.ndarray:
    """The class by which a word two places ahead is known."""
    return (before >> np.uint32(16)).astype(np.uint16)


def _dealt(totals: Broadcast):
    """Cut each piece of the corpus into its words' buckets; equal texts of a piece go as one."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, schema = totals.value, None
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for piece in pieces(batch, "text", DEALT_BYTES):
                words, first = _tokens(piece.column("text"))
                sizes = np.diff(first)
                place = np.arange(len(words)) - np.repeat(first[:-1], sizes)
                content = np.add.reduceat(mixed(words + mixed(place.astype(np.uint64))), first[:-1])
                _, once, of_text = np.unique(content, return_index=True, return_inverse=True)
                held = piece.column("held_out").to_numpy(zero_copy_only=False)
                copies = np.bincount(of_text, weights=~held, minlength=len(once)).astype(np.uint32)
                chosen = np.zeros(len(sizes), bool)
                chosen[once] = True
                keep = np.repeat(chosen, sizes)
                before = np.empty(len(words), np.uint32)
                before[1:] = words[:-1] >> np.uint64(32)
                before[first[:-1]] = START
                farther = np.zeros(len(words), np.uint16)
                farther[1:] = _class(before[:-1])
                farther[first[:-1]] = 0
                texts = np.repeat(of_text, sizes)[keep].astype(np.uint32)
                words, before, farther = words[keep], before[keep], farther[keep]
                key = np.where(shared.frequent_counts(words) < 0, words, mixed(words ^ _class(before).astype(np.uint64)))
                bucket = (key % np.uint64(shared.buckets)).astype(np.int32)
                order = np.lexsort((words, bucket))
                words, before, farther, texts, bucket = (x[order] for x in (words, before, farther, texts, bucket))
                small = texts.astype(np.uint16) if len(once) < 1 << 16 else texts
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
                rows = []
                for a, b in zip(cuts, cuts[1:]):
                    starts = np.append(np.flatnonzero(np.diff(words[a:b], prepend=~words[a])), b - a)
                    parts = _bytes(words[a:b][starts[:-1]], np.diff(starts).astype(np.uint32), before[a:b], farther[a:b], small[a:b], copies)
                    rows.append((int(bucket[a]), number, *parts, None, None, None, None))
                known = (piece.column("doc_id").to_pylist(), of_text.tolist(), sizes.tolist(), held.tolist())
                rows.append((number % shared.buckets, number, *[None] * 6, *known))
                schema = schema or _arrow(_WORK)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                number += 1

    return deal


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [part.split(" ") for part in schema.split(", ")]
    return pa.schema([(n, pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]) for n, k in fields])


def _trie(roots: np.ndarray, of_root: np.ndarray, before: np.ndarray, counts: np.ndarray, smoothing: np.ndarray) -> WordTrie:
    """The trie of all runs that occur in training, opened from its stored form; runs are sorted by root and predecessor."""
    seen = np.flatnonzero(counts)
    own, starts = np.unique(of_root[seen], return_index=True)
    return WordTrie.open(WordTrie.build(roots[own], starts, before[seen], counts[seen] + smoothing[seen]).to_bytes())


def _scored(totals: Broadcast):
    """Build the trie of one bucket after another and ask it all questions about its words."""
    schema = _arrow(_SUMS)

    def answers(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        shared = totals.value
        copies = [np.frombuffer(r["copies"], np.uint32) for r in rows]
        texts = [np.frombuffer(r["texts"], np.uint16 if len(c) < 1 << 16 else np.uint32) for r, c in zip(rows, copies)]
        offsets = np.cumsum([0, *map(len, copies)])
        text = np.concatenate([t.astype(np.int64) + o for t, o in zip(texts, offsets)])
        heads = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows])
        runs = np.concatenate([np.frombuffer(r["runs"], np.uint32) for r in rows])
        words, of_head = np.unique(heads, return_inverse=True)
        before = np.concatenate([np.frombuffer(r["before"], np.uint32) for r in rows])
        key = (np.repeat(of_head, runs).astype(np.uint64) << np.uint64(32)) | before
        pairs, of_pair = np.unique(key, return_inverse=True)
        farther = np.concatenate([np.frombuffer(r["farther"], np.uint16) for r in rows])
        triples, of_triple = np.unique((of_pair.astype(np.uint64) << np.uint64(16)) | farther, return_inverse=True)
        del key, before, texts, farther
        weight = np.concatenate(copies)[text]
        pair_counts = np.bincount(of_pair, weights=weight, minlength=len(pairs))
        triple_counts = np.bincount(of_triple, weights=weight, minlength=len(triples))
        pair_word, near = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
        counts = shared.frequent_counts(words)
        counts = np.where(counts < 0, np.bincount(pair_word, weights=pair_counts, minlength=len(words)), counts)
        single = shared.prior * (counts + 1) / (shared.tokens + shared.kinds + 1)

        trie = _trie(words, pair_word, near, pair_counts, single[pair_word])
        found = trie.find(words[pair_word], near)
        found = np.where(np.isnan(found), np.log10(single)[pair_word], found)

        # Below each word and frequent predecessor, the classes of the words before them.
        near_counts = shared.predecessor_counts(near)
        smoothed = np.log10(shared.far_prior) + found - np.log10(np.maximum(near_counts, 0) + shared.prior)
        triple_pair, far = (triples >> np.uint64(16)).astype(np.int64), (triples & np.uint64(0xFFFF)).astype(np.uint32)
        deep = near_counts[triple_pair] >= 0
        places = np.arange(len(pairs), dtype=np.uint64)
        longer = _trie(places, triple_pair, far, triple_counts * deep, 10 ** smoothed[triple_pair]).find(places[triple_pair], far)
        longer = np.where(np.isnan(longer), np.where(deep, smoothed[triple_pair], found[triple_pair]), longer)

        # What divides the next word's weight: this word's count, for a frequent one with the class before it.
        starts = np.flatnonzero(np.diff(pairs >> np.uint64(16), prepend=~pairs[:1] >> np.uint64(16)))
        runs_before = np.repeat(np.add.reduceat(pair_counts, starts), np.diff(starts, append=len(pairs)))
        frequent = shared.predecessor_counts((words >> np.uint64(32)).astype(np.uint32)) >= 0
        follows = np.log10(np.where(frequent[pair_word], runs_before + shared.far_prior, counts[pair_word] + shared.prior))
        follows[words[pair_word] == END] = 0

        def summed(terms: np.ndarray) -> np.ndarray:
            return np.bincount(text, weights=terms, minlength=offsets[-1])

        sums = [
            summed(longer[of_triple] - follows[of_pair]),
            summed(np.log10(counts + 1)[pair_word][of_pair]),
            summed((counts > 0)[pair_word][of_pair]),
        ]
        asked = np.zeros(offsets[-1], bool)
        asked[text] = True
        for r, a, b in zip(rows, offsets, offsets[1:]):
            own = np.flatnonzero(asked[a:b])
            parts = _bytes(own.astype("<u4"), *(s[a:b][own].astype(k) for s, k in zip(sums, ("<f4", "<f8", "<u4"))))
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((r["piece"], *parts, None, None, None, None), schema)], schema=schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["words"] is None:
                    values = [row.get(f.name) for f in schema]
                    yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, schema)], schema=schema)
                    continue
                if row["bucket"] != current and rows:
                    yield from answers(rows)
                    rows = []
                current = row["bucket"]
                rows.append(row)
        if rows:
            yield from answers(rows)

    return score


def _added(totals: Broadcast):
    """Add up what all buckets say about the texts of a piece, and give each document its text's sums."""

    def finish(known: dict, sums: list[np.ndarray]) -> pa.RecordBatch:
        shared = totals.value
        of_text, sizes = np.array(known["of_text"], np.int64), np.array(known["n_tokens"], np.int64)
        model, base, seen = (s[of_text] for s in sums)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(known["doc_ids"], pa.int64()),
                "held_out": pa.array(known["held_out"], pa.bool_()),
                "n_tokens": pa.array(sizes),
                "n_known": pa.array(np.round(seen).astype(np.int64)),
                "train_tokens": pa.array(np.full(len(sizes), shared.tokens)),
                "base_score": pa.array(base - sizes * np.log10(shared.tokens + shared.kinds + 1)),
                "score": pa.array(model - np.log10(shared.texts + shared.prior)),
            }
        )

    def summed(known: dict, parts: list[dict]) -> pa.RecordBatch:
        at = np.concatenate([np.zeros(0, "<u4"), *(np.frombuffer(p["at"], "<u4") for p in parts)])
        size = max(known["of_text"], default=-1) + 1
        own = [np.concatenate([np.zeros(0), *(np.frombuffer(p[c], k) for p in parts)]) for c, k in (("model", "<f4"), ("base", "<f8"), ("known", "<u4"))]
        return finish(known, [np.bincount(at, weights=x, minlength=size) for x in own])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, parts = None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["piece"] != current:
                    if known:
                        yield summed(known, parts)
                    current, known, parts = row["piece"], None, []
                if row["doc_ids"] is not None:
                    known = row
                else:
                    parts.append(row)
        if known:
            yield summed(known, parts)

    return add


def text_scores(
    docs: DataFrame,
    held_out: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    prior: float = 300.0,
    far_prior: float = 30.0,
    bucket_tokens: int = 1_500_000,
    frequent_share: float = 1e-6,
) -> DataFrame:
    """Train on all texts but the held-out ones, and score every text.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by single words alone) and score (by the model). Words are runs between
    white space with A-Z lower-cased. A null text is an empty one: its end alone. A null ``held_out`` counts
    as false. Without any training text, words are unknown. Other columns are ignored.
    """
    spark = docs.sparkSession
    own = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counts = mapped(own.filter(~F.col("held_out")).select("text"), _counted, "word long, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    end = F.max(F.when(F.col("word") == int(END), F.col("n")))
    tokens, kinds, texts = (x or 0 for x in counts.agg(F.sum("n"), F.count(F.lit(1)), end).first())
    frequent = counts.filter(F.col("n") > frequent_share * tokens).toArrow()
    words = frequent.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    shared = _Totals(
        tokens, kinds, texts, words[order], frequent.column("n").to_numpy()[order], max(1, tokens // bucket_tokens), prior, far_prior
    )
    totals = spark.sparkContext.broadcast(shared)
    work = mapped(own, _dealt(totals), _WORK).repartition(max(shared.buckets, 1), "bucket").sortWithinPartitions("bucket")
    sums = mapped(work, _scored(totals), _SUMS).repartition("piece").sortWithinPartitions("piece")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return mapped(sums, _added(totals), schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of six sevenths of them, chosen by checksum of the id."""
    return text_scores(documents(spark, folder), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
