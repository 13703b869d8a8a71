"""Words of many texts as 64-bit numbers, computed on whole Arrow buffers at once.

A word is a run of bytes other than white space (space and 0x09 to 0x0D), with A-Z lower-cased. Equal
words have equal numbers; different words share one with a probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are looked at together, to bound memory; a longer text is taken alone.
PIECE_BYTES = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(fold: bool) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


_CODES = _byte_codes(fold=True)
#: For words whose case matters.
EXACT_CODES = _byte_codes(fold=False)
_SPACE = _CODES == 0


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text begins; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes together."""
    _, at = _bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def placed_words(texts: pa.Array, codes: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts; where each word starts in them; its number; and for each text (and the end) its
    first word's index."""
    data, at = _bytes(texts)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first_bytes = at[:-1][at[:-1] < len(data)]
    begins[first_bytes] |= inside[first_bytes]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return data, starts, np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE | np.uint64(1), np.uint64))
    values = np.add.reduceat(codes[data[starts[0] :]] * powers[place], starts - starts[0])
    return data, starts, mixed(values), np.searchsorted(starts, at)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts one after another, and for each text (and the end) its first word's index."""
    _, _, values, firsts = placed_words(texts)
    return values, firsts
