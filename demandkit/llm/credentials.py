"""Find credentials in texts: by their form, and by how little of them could have been foretold.

Passwords after their name, access keys and long hexadecimal strings are found by patterns. Other strings
count as secret if they stand beside a sensitive word and don't compress: zstandard, primed with the
corpus's identifiers, compresses the surrounding text with and without the string, and the difference is
what the string adds. Names, paths and placeholders add little; random characters add almost their length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from statistics import median
from zlib import crc32

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import documents, mapped, stored
from demandkit.llm.words import pieces

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
#: A secret's name, and the value that it is given.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
LEAST_VALUE = 12
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
#: Words that make the strings after them suspect.
SENSITIVE = re.compile("auth|bearer|credential|key|passphrase|passwd|password|private|pwd|secret|session|signature|token", re.I | re.A)
STRING = re.compile("(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9+/_.=-]*")
IDENTIFIER = re.compile("[A-Za-z_]{4,}")
#: Characters after a sensitive word in which a suspect string can start, and its least length.
REACH, LEAST_STRING = 40, 16
#: Characters on each side of a string against which it is measured.
SURROUNDINGS = range(100, 401, 50)
#: Different identifiers that a task counts before it passes them on.
HELD_IDENTIFIERS = 200_000

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """Start, kind (its place in KINDS) and end of all credentials with a known form."""
    low = text.lower()
    spans = []
    if any(word in low for word in ("password", "passwd", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def suspects(text: str) -> Iterator[tuple[int, int]]:
    """Strings that start shortly after a sensitive word on its line."""
    done = 0
    for word in SENSITIVE.finditer(text):
        if word.end() <= done:
            continue
        line = text.find("\n", word.end(), word.end() + REACH)
        reach = word.end() + REACH if line < 0 else line
        for begun in STRING.finditer(text, max(done, word.end()), reach):
            found = STRING.match(text, begun.start())
            done = found.end()
            if found.end() - found.start() >= LEAST_STRING:
                yield found.span()


class Novelty:
    """Measures what a string adds to its surroundings, as compressed bytes for each character.

    One longer string can change how the rest is compressed, so the median over several sizes of the
    surroundings counts.
    """

    def __init__(self, dictionary: bytes, level: int = 6) -> None:
        primed = None
        if dictionary:
            primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level)
        self.compressor = zstandard.ZstdCompressor(level=level, dict_data=primed)

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode()))

    def __call__(self, text: str, start: int, end: int) -> float:
        added = []
        for width in SURROUNDINGS:
            before, after = text[max(0, start - width) : start], text[end : end + width]
            added.append(self._size(before + text[start:end] + after) - self._size(before + after))
        return median(added) / (end - start)


@lru_cache(maxsize=2)
def _novelty(dictionary: bytes) -> Novelty:
    return Novelty(dictionary)


def novel_spans(text: str, known: list[Span], novelty: Callable[[str, int, int], float], least: float) -> list[Span]:
    """Suspect strings that don't compress, but for those that overlap a known span."""
    return [
        (start, 3, end)
        for start, end in suspects(text)
        if not any(s < end and start < e for s, _, e in known) and novelty(text, start, end) >= least
    ]


def _counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each identifier: their number, and one bit of 63 for each, by which copies look alike."""

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts, pa.string()), pa.array([c[0] for c in counts.values()]), pa.array([c[1] for c in counts.values()])],
            schema=pa.schema({"identifier": pa.string(), "n": pa.int64(), "texts": pa.int64()}),
        )

    counts: dict[str, list[int]] = {}
    for batch in batches:
        for piece in pieces(batch, "text"):
            for text in piece.column("text").to_pylist():
                if not text:
                    continue
                bit = 1 << crc32(text.encode()) % 63
                for identifier in set(IDENTIFIER.findall(text)):
                    if (count := counts.get(identifier)) is None:
                        counts[identifier] = [1, bit]
                    else:
                        count[0] += 1
                        count[1] |= bit
            if len(counts) > HELD_IDENTIFIERS:
                yield rows()
                counts = {}
    yield rows()


def identifier_dictionary(docs: DataFrame, text: str = "text", size: int = 100_000, least_texts: int = 3) -> bytes:
    """The corpus's most frequent identifiers (runs of letters and underscores), about ``size`` bytes of them.

    Identifiers of 4 to 40 characters in at least ``least_texts`` different texts count; copies of a text are
    one text. The most frequent come last, where the compressor reaches them cheapest. The size of a dictionary
    is the method's own limit; the counts cover all texts.
    """
    counted = mapped(docs.select(F.col(f"`{text}`").alias("text")), _counting, "identifier string, n long, texts long")
    usual = (
        counted.filter(F.length("identifier") <= 40)
        .groupBy("identifier")
        .agg(F.sum("n").alias("n"), F.bit_or("texts").alias("texts"))
        .filter(F.bit_count("texts") >= least_texts)
    )
    usual = stored(usual.withColumn("level", F.floor(16 * F.log2("n"))), "usual-identifiers")
    most = size // 5
    # Every task would send its own best ones for the last sort, so rare identifiers are left out before it.
    held, level = 0, None
    for level, n in sorted((tuple(r) for r in usual.groupBy("level").agg(F.count(F.lit(1))).collect()), reverse=True):
        held += n
        if held >= most:
            break
    frequent = usual.filter(F.col("level") >= F.lit(level))
    best = [r.identifier for r in frequent.orderBy(F.desc("n"), "identifier").select("identifier").limit(most).collect()]
    return " ".join(reversed(best)).encode()[-size:]


def _finding(text: str, dictionary, least: float):
    kind = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = _novelty(dictionary.value)
        for batch in batches:
            for piece in pieces(batch, text):
                found = []
                for value in piece.column(text).to_pylist():
                    known = known_spans(value or "")
                    spans = sorted(known + novel_spans(value or "", known, novelty, least))
                    found.append([{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans])
                yield piece.append_column("secrets", pa.array(found, pa.list_(kind)))

    return find


def find_secrets(docs: DataFrame, text: str = "text", least_novelty: float = 0.82, dictionary: bytes | None = None) -> DataFrame:
    """Add ``secrets``: start, end (code points, end exclusive) and kind of every credential in each whole text.

    Kinds are assign (a name such as password or token with a value of 12 characters or more), access (an
    access key id), hex (16 or more lower-case hexadecimal digits) and novel (a string of 16 or more
    characters beside a sensitive word that adds at least ``least_novelty`` compressed bytes a character).
    Spans of one kind don't overlap, and novel ones overlap no other; they are sorted by start, then kind. A
    null or empty text has none. An input column named secrets is replaced. ``dictionary`` holds usual
    identifiers; without it, it is made from ``docs``.
    """
    docs = docs.drop("secrets")
    usual = identifier_dictionary(docs, text) if dictionary is None else dictionary
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    spans = "secrets array<struct<start:int,end:int,kind:string>>"
    return mapped(docs, _finding(text, docs.sparkSession.sparkContext.broadcast(usual), least_novelty), f"{schema}, {spans}")


def masked(text: Column, secrets: Column) -> Column:
    """``text`` with every credential replaced by its kind in brackets; of overlapping ones, the first counts."""

    def move(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, state.at + 1, span.start - state.at), F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            F.greatest(state.at, span.end).alias("at"),
            F.when(span.start >= state.at, F.concat(state.out, F.array(piece))).otherwise(state.out).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(secrets, start, move, lambda s: F.concat(F.array_join(s.out, ""), F.substring(text, s["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = stored(find_secrets(documents(spark, folder).select("doc_id", "text")).select("doc_id", "secrets"), "found-secrets")
    base = F.filter("secrets", lambda s: s.kind != KINDS[3])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
        count(KINDS[3]),
    )
