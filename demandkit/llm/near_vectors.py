"""Near copies among embedding vectors: an exact join in epsilon grid order.

Unit vectors with a cosine of at least c are at most sqrt(2 - 2c) apart. A grid of cells that wide, laid
over the leading principal dimensions, gives all vectors an order; blocks are runs of this order. Pairs of
blocks are joined recursively, half by half, and skipped as soon as their bounding boxes are too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.components import components, merged
from demandkit.llm.frames import beside, mapped, numbered, read_table, stored

_LEAF = 1024
#: Principal dimensions that the grid has, and that bounding boxes have.
_GRID, _BOX = 3, 8


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Unit vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _moments(width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            x = np.hstack([x, np.ones((len(x), 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(width + 1), pa.int32()), "sums": pa.array(total.tolist())})

    return add


def principal_axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and leading principal directions of all vectors, from sums that each task makes."""
    parts = mapped(vectors.select("vector"), _moments(width), "row int, sums array<double>")
    sums = parts.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("sum"))
    total = np.zeros((width + 1, width + 1))
    for row in sums.collect():
        total[row["row"], row["pos"]] = row["sum"]
    count = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / count
    _, axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :_BOX]


def _projected(mean: np.ndarray, axes: np.ndarray):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (_matrix(batch.column("vector"), len(mean)) - mean) @ axes
            yield batch.append_column("at", pa.array(list(at), pa.list_(pa.float64())))

    return project


class _Links:
    """Links between the vectors of one or two blocks: how many each has, and what they connect."""

    def __init__(self, x: np.ndarray, at: np.ndarray, weight: np.ndarray, cosine: float) -> None:
        self.x, self.short, self.at, self.weight, self.cosine = x, x.astype(np.float32), at, weight, cosine
        self.reach = 2 - 2 * cosine + 1e-9
        self.counts = np.zeros(len(x), np.int64)
        self.labels = np.arange(len(x))

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Join two runs of vectors, or one run with itself."""
        boxes = [(self.at[i:j].min(axis=0), self.at[i:j].max(axis=0)) for i, j in (a, b)]
        gap = np.maximum(0, np.maximum(boxes[0][0] - boxes[1][1], boxes[1][0] - boxes[0][1]))
        if gap @ gap > self.reach:
            return
        if max(a[1] - a[0], b[1] - b[0]) <= _LEAF:
            self._compare(a, b)
            return
        halves = [[(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > 1 else [(i, j)] for i, j in (a, b)]
        for i, left in enumerate(halves[0]):
            for right in halves[1][i if a == b else 0 :]:
                self.join(left, right)

    def _compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Single precision settles all pairs but those that are close to the limit."""
        found = self.short[slice(*a)] @ self.short[slice(*b)].T
        left, right = np.nonzero(found >= self.cosine - 1e-4)
        doubtful = np.flatnonzero(found[left, right] < self.cosine + 1e-4)
        left, right = left + a[0], right + b[0]
        near = np.ones(len(left), bool)
        near[doubtful] = np.einsum("ij,ij->i", self.x[left[doubtful]], self.x[right[doubtful]]) >= self.cosine
        if a == b:
            near &= left < right
        left, right = left[near], right[near]
        np.add.at(self.counts, left, self.weight[right])
        np.add.at(self.counts, right, self.weight[left])
        self.labels = merged(self.labels, left, right)


def _joined(cosine: float):
    """Join each run of rows that have the same pair of blocks."""

    def links(pair: tuple[int, int], parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        block = rows.column("block").to_numpy()
        ids = rows.column("id").to_numpy()
        at = np.stack(rows.column("at").to_numpy(zero_copy_only=False))
        work = _Links(_matrix(rows.column("vector")), at, rows.column("copies").to_numpy(), cosine)
        cut = int(np.searchsorted(block, pair[0], "right"))
        work.join((0, cut), (0, cut) if pair[0] == pair[1] else (cut, len(ids)))
        some = work.counts > 0
        return pa.RecordBatch.from_pydict(
            {"a": pa.array(ids[some]), "b": pa.array(ids[work.labels[some]]), "links": pa.array(work.counts[some])}
        )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            pairs = np.stack([batch.column("one").to_numpy(), batch.column("other").to_numpy()], axis=1)
            cuts = np.flatnonzero((pairs[1:] != pairs[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(pairs)]):
                pair = tuple(pairs[start].tolist())
                if pair != current and parts:
                    yield links(current, parts)
                    parts = []
                current = pair
                parts.append(batch.slice(start, end - start))
        if parts:
            yield links(current, parts)

    return join


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, block: int = 8192
) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine``: vec_id, n_links, component_id, kept.

    n_links counts the other vectors that a vector is linked to, component_id is the smallest id that
    links lead to, kept marks the vectors that have their component's id. Vectors that are null, empty or
    zero or hold a null or non-finite component link with nothing; shorter vectors count as if they ended
    in zeros. Equal vectors are joined once and count as often as they occur. Other columns are ignored.
    """
    own = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    once = stored(
        own.filter(_usable(F.col("vector"))).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    count, width = once.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    mean, axes = principal_axes(once, width)
    size = float(np.sqrt(2 - 2 * cosine))
    order = [*[F.floor(F.get("at", F.lit(i)) / size) for i in range(min(_GRID, width))], F.get("at", F.lit(0)), F.col("id")]
    placed = mapped(once, _projected(mean, axes), "vector array<double>, id long, copies long, at array<double>")
    ranged = placed.repartitionByRange(max(1, count // block), *order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("piece"), F.lit(0).alias("all")), "vectors-by-cell")
    slots = numbered(ranged, "all", "piece", order, "piece-starts")
    blocks = stored(slots.select("id", "copies", "vector", "at", F.floor(F.col("slot") / block).alias("block")), "vector-blocks")

    dims = range(min(_BOX, width))
    low, high = (F.array(*[f(F.get("at", F.lit(i))) for i in dims]).cast("array<double>") for f in (F.min, F.max))
    boxes = stored(blocks.groupBy("block").agg(low.alias("low"), high.alias("high")), "block-boxes")
    first = [F.floor(F.get(c, F.lit(0)) / size) for c in ("low", "high")]
    left = boxes.select(F.col("block").alias("one"), F.col("low").alias("low1"), F.col("high").alias("high1"), F.explode(F.sequence(*first)).alias("cell"))
    right = boxes.select(F.col("block").alias("other"), "low", "high", F.explode(F.sequence(first[0] - 1, first[1] + 1)).alias("cell"))
    gaps = F.zip_with(
        F.zip_with("low", "high1", lambda a, b: a - b), F.zip_with("low1", "high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0))
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = left.join(right, "cell").filter((F.col("one") <= F.col("other")) & (apart <= size * size + 1e-9)).select("one", "other").distinct()
    pairs = stored(pairs, "near-blocks")
    roles = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    together = blocks.join(beside(roles), "block").repartition("one", "other").sortWithinPartitions("one", "other", "block")
    links = stored(mapped(together, _joined(cosine), "a long, b long, links long"), "vector-links")

    linked = links.groupBy("a").agg(F.sum("links").alias("links"))
    by_vector = (
        once.join(linked, F.col("id") == F.col("a"), "left")
        .drop("a")
        .join(components(links.select("a", "b")), F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    alone = F.when(~_usable(F.col("vector")), F.lit(None)).otherwise(F.col("vector"))
    component = F.coalesce("component_id", "vec_id")
    return (
        own.withColumn("vector", alone)
        .join(by_vector, "vector", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, whatever its label."""
    return near_vectors(read_table(spark, folder, "embeddings"))
