"""One large array of counters, filled by all tasks and added up in slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm.frames import mapped

_SLICES = 256
_SCHEMA = "slice int, counts binary"


def _rows(sums: dict[int, np.ndarray], kind: str) -> pa.RecordBatch:
    counts = [x.astype(kind).tobytes() for x in sums.values()]
    return pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()), "counts": pa.array(counts, pa.binary())})


def counted(
    table: DataFrame,
    count: Callable[[pa.RecordBatch, np.ndarray], None],
    size: int,
    summary: Callable[[np.ndarray], np.ndarray] | None = None,
) -> np.ndarray:
    """Sum of the counters that ``count`` fills from every batch of ``table``.

    ``size``, a multiple of 256, alone decides how much memory a task and the driver need. With a
    ``summary``, a task's counters stop at 255, and the result holds the summary of each sum, one byte.
    """
    partial, final = ("u1", "u1") if summary else ("<i8", "<i8")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int32 if summary else np.int64)
        for batch in batches:
            count(batch, counters)
        counters = np.minimum(counters, 255).astype(partial) if summary else counters
        for at, part in enumerate(counters.reshape(_SLICES, -1)):
            yield _rows({at: part}, partial)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts.as_buffer(), partial).astype(np.int64)
        yield _rows({at: summary(x) if summary else x for at, x in sums.items()}, final)

    rows = mapped(mapped(table, fill, _SCHEMA).repartition(_SLICES // 8, "slice"), add, _SCHEMA).collect()
    total = np.zeros((_SLICES, size // _SLICES), final)
    for row in rows:
        total[row["slice"]] = np.frombuffer(row["counts"], final)
    return total.ravel()
