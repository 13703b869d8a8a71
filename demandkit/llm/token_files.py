"""Token files: the ids of a corpus in the order of its documents, entropy-coded.

A file row is a segment: one frequency table and blocks that share it. Each block codes its ids with a
static range asymmetric numeral system in interleaved lanes, so numpy codes a step of all lanes at
once. Blocks are independent, carry a checksum, and hold checkpoints (the lanes' states and the place
in the stream) from which decoding can start, so blocks and their parts decode in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.llm.bpe import PIECE_BYTES, Rules, TextEncoder, tokenizer_content
from demandkit.llm.frames import documents, mapped, stored
from demandkit.llm.words import pieces
from demandkit.sources.tables import fresh_path

#: Frequencies of a table add up to 2**SCALE; states stay between 2**31 and 2**63.
SCALE = 20
_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)
_MAGIC = 0x31304B4F54
#: Ids that share a table, and that a block holds, at least, unless the input ends.
SEGMENT_TOKENS, BLOCK_TOKENS = 4_000_000, 1_000_000
_BLOCK = "struct<before:long,doc_ids:array<long>,lengths:array<int>,payload:binary>"
_FILE = f"part int, segment int, n_tokens long, symbols binary, blocks array<{_BLOCK}>"


class FrequencyTable:
    """How often each id occurs, scaled to a power of two; no id that occurs has frequency 0."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray) -> None:
        self.symbols, self.frequencies = symbols.astype(np.uint32), frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        if len(symbols) >= 1 << SCALE:
            raise ValueError(f"a segment has more than {1 << SCALE} different ids")
        scaled = np.maximum(1, counts[symbols] * ((1 << SCALE) - len(symbols)) // len(ids))
        scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
        return cls(symbols, scaled)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.stack([self.symbols, self.frequencies.astype(np.uint32)]).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        return cls(*np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1))


def encode_block(ids: np.ndarray, table: FrequencyTable, every: int = 256) -> bytes:
    """Code ids, all of them in ``table``, with a checkpoint every so many steps of the lanes."""
    lanes = int(np.clip(len(ids) // 256, 1, 1024))
    steps = -(-len(ids) // lanes)
    at = np.searchsorted(table.symbols, ids)
    at = np.concatenate([at, np.zeros(steps * lanes - len(ids), at.dtype)]).reshape(steps, lanes)
    frequency, start = table.frequencies[at], table.starts[at]
    full = frequency << np.uint64(63 - SCALE)
    state, stream, marks, written = np.full(lanes, _LOW), [], [], 0
    for step in range(steps - 1, -1, -1):
        over = state >= full[step]
        stream.append(state[over].astype(np.uint32))
        written += len(stream[-1])
        state = np.where(over, state >> _HALF, state)
        times, rest = np.divmod(state, frequency[step])
        state = (times << np.uint64(SCALE)) + rest + start[step]
        if step % every == 0:
            marks.append(np.concatenate([[np.uint64(written)], state]))
    head = np.array([_MAGIC, len(ids), lanes, every, written], "<u8").tobytes()
    body = head + np.array(marks[::-1], "<u8").tobytes() + np.concatenate([np.zeros(0, np.uint32), *stream[::-1]]).astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(data: bytes, table: FrequencyTable, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """Ids of a block, or of the part between two of its checkpoints."""
    if len(data) < 44 or zlib.crc32(data[:-4]) != int.from_bytes(data[-4:], "little"):
        raise ValueError("damaged block: its checksum does not match")
    magic, count, lanes, every, written = np.frombuffer(data, "<u8", 5).tolist()
    if magic != _MAGIC:
        raise ValueError("not a token block")
    steps = -(-count // lanes)
    marks = np.frombuffer(data, "<u8", -(-steps // every) * (lanes + 1), 40).reshape(-1, lanes + 1)
    words = np.frombuffer(data, "<u4", written, 40 + marks.nbytes).astype(np.uint64)
    if not count or checkpoint >= len(marks):
        return np.zeros(0, np.uint32)
    first = checkpoint * every
    last = steps if checkpoints is None else min(steps, first + checkpoints * every)
    slots = np.repeat(np.arange(len(table.symbols)), table.frequencies.astype(np.int64))
    state, read = marks[checkpoint, 1:].copy(), written - int(marks[checkpoint, 0])
    out = np.empty((last - first, lanes), np.uint32)
    for step in range(last - first):
        slot = state & np.uint64((1 << SCALE) - 1)
        at = slots[slot]
        out[step] = table.symbols[at]
        state = table.frequencies[at] * (state >> np.uint64(SCALE)) + slot - table.starts[at]
        short = np.flatnonzero(state < _LOW)
        state[short] = (state[short] << _HALF) | words[read : read + len(short)]
        read += len(short)
    return out.ravel()[: count - first * lanes]


@lru_cache(maxsize=2)
def _encoder(content: str) -> TextEncoder:
    """The tokenizers library's own model, asked once for each different word."""
    rules = Rules(content)
    return TextEncoder(rules, lambda words: [[t.id for t in rules.model.tokenize(w)] for w in words])


def _segment(number: int, doc_ids: list, ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    flat, lengths = np.concatenate(ids), np.concatenate(counts)
    table = FrequencyTable.of(flat)
    ends = np.cumsum(lengths)
    blocks, doc, at = [], 0, 0
    while doc < len(lengths):
        stop = min(len(lengths), int(np.searchsorted(ends, at + BLOCK_TOKENS)) + 1)
        end = int(ends[stop - 1])
        payload = encode_block(flat[at:end], table)
        blocks.append({"before": at, "doc_ids": doc_ids[doc:stop], "lengths": lengths[doc:stop].tolist(), "payload": payload})
        doc, at = stop, end
    part = TaskContext.get().partitionId()
    row = {"part": part, "segment": number, "n_tokens": len(flat), "symbols": table.to_bytes(), "blocks": blocks}
    block = pa.struct({"before": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "payload": pa.binary()})
    schema = {"part": pa.int32(), "segment": pa.int32(), "n_tokens": pa.int64(), "symbols": pa.binary(), "blocks": pa.list_(block)}
    return pa.RecordBatch.from_pylist([row], pa.schema(schema))


def _encoding(content: Broadcast, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        number, held, doc_ids, ids, counts = 0, 0, [], [], []
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                flat, lengths = encoder(piece.column("text"))
                ids.append(np.insert(flat, np.cumsum(lengths), end_id))
                counts.append(lengths + 1)
                doc_ids += piece.column("doc_id").to_pylist()
                held += len(ids[-1])
                if held >= SEGMENT_TOKENS:
                    yield _segment(number, doc_ids, ids, counts)
                    number, held, doc_ids, ids, counts = number + 1, 0, [], [], []
        if doc_ids:
            yield _segment(number, doc_ids, ids, counts)

    return encode


def _counting(text: str, content: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for piece in pieces(batch, text, PIECE_BYTES):
                _, lengths = encoder(piece.column(text))
                yield piece.append_column("n_tokens", pa.array(lengths + 1, pa.int64()))

    return count


def token_counts(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add ``n_tokens``, how many ids a token file holds for each text: its tokens and the end.

    An input column of this name is replaced. A null or empty text is its end alone.
    """
    docs = docs.drop("n_tokens")
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_tokens long"])
    return mapped(docs, _counting(text, content), schema)


def write_tokens(docs: DataFrame, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> None:
    """Encode whole texts with a tokenizer file and write their ids to ``path`` in ascending order of id.

    Each document ends with ``end_id``, so a null or empty text is that id alone. Rows with equal ids lie
    beside each other; a null id comes first. An existing ``path`` is an error. Other columns are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer))
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    mapped(ordered, _encoding(content, end_id), _FILE).write.parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, symbols, block in zip(*(batch.column(c).to_pylist() for c in ("start", "symbols", "block"))):
            ids = decode_block(block["payload"], FrequencyTable.from_bytes(symbols)).astype("<u4")
            lengths = np.array(block["lengths"], np.int64)
            ends = np.cumsum(lengths)
            data = pa.py_buffer(ids.tobytes())
            offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(start + block["before"] + ends - lengths),
                    pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data]),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. Where parts of the files start follows from the
    number of ids in each, summed by part first.
    """
    files = spark.read.parquet(path)
    sizes = stored(files.select("part", "segment", "n_tokens"), "segment-sizes")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part")
    starts = stored(starts.select("part", "segment", (F.col("part_start") + F.col("inside")).alias("start")), "segment-starts")
    blocks = files.join(starts, ["part", "segment"]).select("start", "symbols", F.explode("blocks").alias("block"))
    return mapped(blocks, _decoded, "doc_id long, start long, n_tokens long, ids binary")


def stored_document_tokens(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = fresh_path(spark, "document-tokens")
    write_tokens(documents(spark, folder), path, end_id)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
