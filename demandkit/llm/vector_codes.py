"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are scaled to whole numbers, so results don't depend on rounding or on the order of rows.
Assigning parts to entries dominates the cost. Each part's distances to a few fixed pivots are therefore
worked out once and stored. In every round the entries' distances to the same pivots then bound from
below how far a part is from each entry. Entries are tried in the order of these bounds, and a part is
done when the next bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import mapped, stored, unpacked
from demandkit.sources.tables import read_table

#: Components of 2**18 or more have squared distances that 64 bits can't hold; they count as not finite.
LARGEST = float(1 << 18)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to every row of ``b``."""
    return np.square(a[:, None, :] - b[None, :, :]).sum(2)


def choose_pivots(entries: np.ndarray, most: int) -> np.ndarray:
    """Entries that lie far apart: each next one is the farthest from those chosen, ties to the lower index."""
    chosen = [0]
    nearest = squared_distances(entries, entries[:1])[:, 0]
    while len(chosen) < most and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties to the lower index) and its squared distance.

    ``to_pivots`` holds the parts' squared distances to ``pivots``. By the triangle inequality a part is at
    least as far from an entry as their distances to any pivot differ.
    """
    known, own = np.sqrt(to_pivots), np.sqrt(squared_distances(entries, pivots))
    bounds = np.abs(known[:, None, :] - own[None, :, :]).max(2)
    # A little below the true value, so that rounding never rules out an entry.
    bounds = np.square(np.maximum(bounds - 1e-9 * (1 + known.max(1, initial=0))[:, None], 0))
    order = np.argsort(bounds, axis=1, kind="stable")
    index, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    going = np.arange(len(parts))
    for place in range(len(entries)):
        entry = order[going, place]
        open_ = bounds[going, entry] <= best[going]
        going, entry = going[open_], entry[open_]
        if not len(going):
            break
        distance = np.square(parts[going] - entries[entry]).sum(1)
        better = (distance < best[going]) | ((distance == best[going]) & (entry < index[going]))
        index[going[better]], best[going[better]] = entry[better], distance[better]
    return index, best


@dataclass(frozen=True)
class Codebooks:
    """Entries and pivots of each part position, as whole numbers."""

    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    def cut(self, numbers: pa.Array) -> list[np.ndarray]:
        """The parts of all vectors by position."""
        whole = numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        return np.split(whole.reshape(len(numbers), -1), len(self.entries), axis=1)

    def assigned(self, batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts, nearest entries and squared distances by position."""
        known = batch.column("to_pivots").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        ends = np.cumsum([len(p) for p in self.pivots])[:-1]
        parts = self.cut(batch.column("numbers"))
        return [
            (part, *nearest_entries(part, to_pivots, entries, pivots))
            for part, to_pivots, entries, pivots in zip(parts, np.split(known, ends, axis=1), self.entries, self.pivots)
        ]

    def digest(self) -> str:
        """SHA-256 of all numbers by position, entry and place, with commas between."""
        numbers = (str(x) for entries in self.entries for x in entries.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _measuring(books: Codebooks):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to_pivots = np.hstack([squared_distances(p, q) for p, q in zip(books.cut(batch.column("numbers")), books.pivots)])
            ends = pa.array(np.arange(batch.num_rows + 1) * to_pivots.shape[1], pa.int32())
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(ends, pa.array(to_pivots.ravel())))

    return measure


def _summing(books: Codebooks):
    """Sums over all vectors of a task: one row for each position, entry and place in the part."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(entries) for entries in books.entries]
        counts = [np.zeros(len(entries), np.int64) for entries in books.entries]
        for batch in batches:
            for position, (part, index, _) in enumerate(books.assigned(batch)):
                np.add.at(sums[position], index, part)
                counts[position] += np.bincount(index, minlength=len(counts[position]))
        for position, (total, n) in enumerate(zip(sums, counts)):
            entry, place = np.indices(total.shape)
            used = n[entry.ravel()] > 0
            columns = [np.full(total.size, position), entry.ravel(), place.ravel(), n[entry.ravel()], total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c[used].astype(np.int64)) for c in columns], ["position", "entry", "place", "n", "total"])

    return add_up


def _coding(books: Codebooks):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            assigned = books.assigned(batch)
            codes = np.stack([index for _, index, _ in assigned], axis=1).astype(np.uint8)
            error = np.sum([distance for _, _, distance in assigned], axis=0, dtype=np.int64)
            names = [row.tobytes().hex() for row in codes]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names, pa.string()), pa.array(error)], ["row", "code", "error"])

    return code


def compress(
    rows: DataFrame, vector: str, order: str, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, pivots: int = 4
) -> tuple[DataFrame, Codebooks]:
    """Replace column ``vector`` by ``code`` (two hex digits a part) and ``error``, and give the codebooks.

    Components become floor(scale * x). Codebooks start as the parts of the ``entries`` (at most 256)
    first vectors by ``order`` (then by value; nulls last). In each round every part joins its nearest
    entry, and entries move to the floor of the mean of their parts; an unused entry stays. ``error`` sums
    the squared distances of a vector's parts to their entries.

    Rows are left out where the vector is null or empty, holds a null or a component that is not finite
    (see LARGEST), or differs in length from the first vector. Repeated rows count each time. Input columns
    named code or error are replaced. An empty table gives an empty result. Only the first vectors and one
    sum for each number in the codebooks reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part, so codebooks have 1 to 256 entries")
    kept = [c for c in rows.columns if c.lower() not in (vector.lower(), "code", "error")]
    values = F.col(f"`{vector}`")
    sound = (F.size(values) > 0) & F.forall(values, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    numbers = F.transform(values, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("int"))
    others = F.struct(*[F.col(f"`{c}`") for c in kept] or [F.lit(None).cast("int").alias("none")])
    whole = rows.filter(sound).select(others.alias("row"), F.col(f"`{order}`").alias("place"), numbers.alias("numbers"))
    first = [r.numbers for r in whole.orderBy(F.col("place").asc_nulls_last(), "numbers").select("numbers").limit(entries).collect()]
    row_type = whole.schema["row"].dataType.simpleString()
    if not first:
        none = rows.sparkSession.createDataFrame([], f"row {row_type}, code string, error long")
        return none.select(*unpacked("row", kept, ()), "code", "error"), Codebooks([], [])
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.split(np.array([v for v in first if len(v) == width], np.int64), parts, axis=1)
    books = Codebooks(start, [choose_pivots(e, pivots) for e in start])
    schema = f"row {row_type}, numbers array<int>"
    alike = whole.filter(F.size("numbers") == width).select("row", "numbers")
    measured = stored(mapped(alike, _measuring(books), f"{schema}, to_pivots array<long>"), "pivot-distances")
    for _ in range(rounds):
        sums = mapped(measured.select("numbers", "to_pivots"), _summing(books), "position long, entry long, place long, n long, total long")
        sums = sums.groupBy("position", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        moved = [e.copy() for e in books.entries]
        for r in sums.collect():
            moved[r.position][r.entry, r.place] = r.total // r.n
        books = Codebooks(moved, books.pivots)
    coded = mapped(measured, _coding(books), f"row {row_type}, code string, error long")
    return coded.select(*unpacked("row", kept, ()), "code", "error"), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of all embeddings of its label."""
    coded, books = compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"), "embedding", "vec_id")
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
