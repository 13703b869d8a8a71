"""Byte-pair encoding by speculation: propose tokens greedily, verify them all at once, merge what fails.

A sequence of tokens is the encoding of a word exactly if each token encodes itself and no merge joins
parts of two neighbours before those parts have merged into their own tokens. Both need only the merges'
ranks, so numpy tests all neighbours of many words together. Few words fail and are merged step by step.

Works with tokenizer files whose words end with a suffix and whose white space is dropped. Words that
white space separates don't influence each other, so each different one is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandkit.llm.frames import documents, mapped
from demandkit.llm.word_table import WordTable
from demandkit.llm.words import EXACT_CODES, pieces, placed_words

NEVER = 1 << 40
#: Parts from which on a merge is applied in all its places at once.
LONG_WORD = 200
#: Memory for the tokens of text parts that a worker has seen, and words beside it, before it starts anew.
REMEMBERED_BYTES = 160_000_000
REMEMBERED_WORDS = 150_000
#: Bytes of text that are encoded together.
PIECE_BYTES = 250_000
WHITE_SPACE = " \t\n\x0b\f\r"
#: Below this character, texts are in composed form and all versions of Unicode agree on letters.
LATIN_END = "\u0250"
WORD_FILE = "word_bpe_49k.json"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in vocabularies: itself if it is printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Rules:
    """What a tokenizer file says about cutting a text into words, and its vocabulary."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, splits = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        split = splits[0]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or split.get("behavior") != "Removed" or not split.get("invert"):
            raise ValueError("only BPE files whose words end with a suffix and whose white space is dropped are supported")
        self.words = regex.compile(split["pattern"]["Regex"].replace("\\s", "\\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        whole = Tokenizer.from_str(content)
        self.normalizer, self.cutter, self.model = whole.normalizer, whole.pre_tokenizer, whole.model
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]

    def cut(self, chunk: str) -> list[str | int]:
        """Words of a chunk without white space, spelled in byte letters; a special token is its id."""
        if self.special_parts and "<" in chunk and self.special_parts.search(chunk):
            parts = self.special_parts.split(chunk)
            return [x for p in parts if p for x in ([self.special[p]] if p in self.special else self.cut(p))]
        if chunk.isascii() and chunk.isprintable():
            return self.words.findall(chunk.lower())
        if max(chunk) < LATIN_END:
            return [w.encode().decode("latin-1").translate(self.letters) for w in self.words.findall(chunk.lower())]
        return [w for w, _ in self.cutter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]


class SpeculativeEncoder:
    """Encodes lists of words, spelled in byte letters."""

    def __init__(self, rules: Rules) -> None:
        vocab, suffix = rules.vocab, rules.suffix
        self.size = max(vocab.values()) + 1
        left, right, made = (np.zeros(len(rules.merges), np.int64) for _ in range(3))
        for i, (a, b) in enumerate(rules.merges):
            left[i], right[i], made[i] = vocab[a], vocab[b], vocab[a + b]
        codes = left * self.size + right
        self.order = np.argsort(codes, kind="stable")
        self.codes = codes[self.order]
        self.rank_of = dict(zip(zip(left.tolist(), right.tolist()), range(len(made))))
        self.made = made.tolist()
        self.born = np.full(self.size, -1, np.int64)
        self.born[made] = np.arange(len(made))
        #: Each token's outermost parts on one side, from its first symbol up to itself.
        self.last = self._edge(right, made)
        self.first = self._edge(left, made)
        sound = np.ones(self.size, bool)
        holds = self._apart(left, right, within=True)
        for a, b, c, ok in zip(left.tolist(), right.tolist(), made.tolist(), holds.tolist()):
            sound[c] = ok and sound[a] and sound[b]
        self.inner = {t: i for t, i in vocab.items() if sound[i] and not t.endswith(suffix)}
        self.final = {t[: -len(suffix)]: i for t, i in vocab.items() if sound[i] and t.endswith(suffix)}
        self.longest = max(map(len, [*self.inner, *self.final]))

    def _edge(self, part: np.ndarray, made: np.ndarray) -> np.ndarray:
        edges = {}
        for p, m in zip(part.tolist(), made.tolist()):
            edges[m] = [*edges.get(p, [p]), m]
        table = np.full((self.size, max(map(len, edges.values()), default=1) + 1), -1, np.int64)
        table[:, 0] = np.arange(self.size)
        for token, edge in edges.items():
            table[token, : len(edge)] = edge
        return table

    def _apart(self, a: np.ndarray, b: np.ndarray, within: bool = False) -> np.ndarray:
        """Whether no merge crosses the border between tokens a and b.

        Follows the border's two neighbours as they grow, always on the side that merges next. ``within``
        leaves out the last step, where a and b themselves meet.
        """
        i, j = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        apart, going = np.ones(len(a), bool), np.arange(len(a))
        while len(going):
            left, right, at_a, at_b = a[going], b[going], i[going], j[going]
            u, v = self.last[left, at_a], self.first[right, at_b]
            up_a, up_b = self.last[left, at_a + 1], self.first[right, at_b + 1]
            next_a = np.where(up_a < 0, NEVER, self.born[up_a])
            next_b = np.where(up_b < 0, NEVER, self.born[up_b])
            code = u * self.size + v
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            crossing = np.where(self.codes[at] == code, self.order[at], NEVER)
            top = (next_a == NEVER) & (next_b == NEVER)
            joins = (crossing < next_a) & (crossing <= next_b) & (crossing < NEVER)
            apart[going[joins & ~(top & within)]] = False
            grow_a = next_a <= next_b
            i[going] += grow_a
            j[going] += ~grow_a
            going = going[~top & ~joins]
        return apart

    def _greedy(self, word: str) -> list[int]:
        """The longest token that fits, again and again."""
        out, at, end = [], 0, len(word)
        while at < end:
            if end - at <= self.longest and (token := self.final.get(word[at:])) is not None:
                out.append(token)
                break
            for stop in range(min(end - 1, at + self.longest), at, -1):
                if (token := self.inner.get(word[at:stop])) is not None:
                    out.append(token)
                    at = stop
                    break
            else:
                raise ValueError(f"the vocabulary has no token for {word[at]!r}")
        return out

    def merged(self, word: str) -> list[int]:
        """Exact encoding: apply the merge of lowest rank, the leftmost first, until none is left."""
        parts = [self.inner[c] for c in word[:-1]] + [self.final[word[-1]]]
        rank_of, made = self.rank_of, self.made
        ranks = [rank_of.get(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) < NEVER:
            if len(ranks) > LONG_WORD:
                parts = self._all_merged(parts, ranks, rank)
                ranks = [rank_of.get(pair, NEVER) for pair in zip(parts, parts[1:])]
                continue
            i = ranks.index(rank)
            parts[i : i + 2] = [made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of.get((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of.get((parts[i], parts[i + 1]), NEVER)
        return parts

    def _all_merged(self, parts: list[int], ranks: list[int], rank: int) -> list[int]:
        """Apply one merge wherever it fits, from the left."""
        out, i = [], 0
        while i < len(parts):
            fits = i < len(ranks) and ranks[i] == rank
            out.append(self.made[rank] if fits else parts[i])
            i += 1 + fits
        return out

    def __call__(self, words: list[str]) -> list[list[int]]:
        proposed = [self._greedy(w) for w in words]
        counts = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        beside = np.flatnonzero(owner[1:] == owner[:-1])
        code, which = np.unique(flat[beside] * self.size + flat[beside + 1], return_inverse=True)
        apart = self._apart(code // self.size, code % self.size)[which]
        for i in np.unique(owner[beside[~apart]]).tolist():
            proposed[i] = self.merged(words[i])
        return proposed


class TextEncoder:
    """Encodes whole texts; remembers the tokens of the parts between white space that it has seen."""

    def __init__(self, rules: Rules, encode_words: Callable[[list[str]], list[list[int]]]) -> None:
        self.rules, self.encode_words = rules, encode_words
        self.known = WordTable()
        self.words: dict[str, list[int]] = {}

    def _learn(self, numbers: np.ndarray, chunks: list[str]) -> None:
        cut = [self.rules.cut(c) for c in chunks]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        new = list({w for parts in cut for w in parts if isinstance(w, str)} - self.words.keys())
        self.words.update(zip(new, self.encode_words(new)))
        tokens = [[t for w in parts for t in (self.words[w] if isinstance(w, str) else (w,))] for parts in cut]
        counts = np.fromiter(map(len, tokens), np.int32, len(tokens))
        self.known.add(numbers, np.fromiter(chain.from_iterable(tokens), np.uint32, int(counts.sum())), counts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and how many each has; a null is an empty text."""
        if self.known.size > REMEMBERED_BYTES:
            self.known = WordTable()
        data, starts, numbers, firsts = placed_words(texts, EXACT_CODES)
        numbers = np.maximum(numbers, np.uint64(1))
        slots = self.known.find(numbers)
        missing = np.flatnonzero(self.known.keys[slots] == 0)
        if len(missing):
            new, first = np.unique(numbers[missing], return_index=True)
            ends = np.append(starts, len(data))
            places = missing[first]
            chunks = [data[a:b].tobytes().decode().rstrip(WHITE_SPACE) for a, b in zip(starts[places].tolist(), ends[places + 1].tolist())]
            self._learn(new, chunks)
            slots = self.known.find(numbers)
        ids, at = self.known.tokens_at(slots)
        return ids, np.diff(at[firsts])


def tokenizer_content(path: str | None = None) -> str:
    """Text of a tokenizer file; without a path, the word file in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def _encoder(content: str) -> TextEncoder:
    rules = Rules(content)
    return TextEncoder(rules, SpeculativeEncoder(rules))


@lru_cache(maxsize=2)
def _names(content: str) -> pa.Array:
    """The text of each token id; empty for an id that no token has."""
    rules = Rules(content)
    ids = {i: t for t, i in rules.vocab.items()} | {i: t for t, i in rules.special.items()}
    return pa.array([ids.get(i, "") for i in range(max(ids) + 1)], pa.string())


def _spelled(ids: pa.ListArray, names: pa.Array) -> pa.Array:
    """The tokens of each row with a space between; null for null ids."""
    own = ids.flatten()
    ends = pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, names.take(own)), " ")
    return pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.string()))


def _encoding(text: str, content: Broadcast, spell: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names = _encoder(content.value), _names(content.value) if spell else None
        for batch in batches:
            for piece in pieces(batch, text, PIECE_BYTES):
                ids, counts = encoder(piece.column(text))
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                own = pa.ListArray.from_arrays(ends, pa.array(ids.astype(np.int32)))
                piece = piece.append_column("token_ids", own)
                yield piece.append_column("decoded", _spelled(own, names)) if spell else piece

    return encode


def _decoding(content: Broadcast):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _names(content.value)
        for batch in batches:
            yield batch.append_column("decoded", _spelled(batch.column("token_ids"), names))

    return decode


def _schema(table: DataFrame, *new: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema), *new])


def encode(docs: DataFrame, text: str = "text", tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, the tokens of each whole text; input columns with the new names are replaced.

    With ``decoded``, also add what :func:`decode` gives for them, in the same pass over the texts.

    Equal to what the tokenizers library gives without special tokens around the text; special tokens
    written in the text count as such. A null or empty text has no tokens.
    """
    docs = docs.drop("token_ids", *["decoded"] * decoded)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer))
    return mapped(docs, _encoding(text, content, decoded), _schema(docs, "token_ids array<int>", *["decoded string"] * decoded))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the tokens of column ``token_ids`` as text; null ids have none.

    These files name no decoder, so tokens stand as the vocabulary spells them, with a space between.
    """
    encoded = encoded.drop("decoded")
    content = encoded.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer))
    return mapped(encoded, _decoding(content), _schema(encoded, "decoded string"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    ids = F.col("token_ids")
    return encode(documents(spark, folder).select("doc_id", "text"), decoded=True).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
