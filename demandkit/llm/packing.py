"""Batches of documents of similar length, padded as little as possible.

A histogram of all document lengths goes through a dynamic program that picks the bucket limits with
the least padding. Inside a bucket every document is padded to the limit, so a token budget is a fixed
number of documents, and a document's place in its bucket names its batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.frames import documents, numbered, stored, unpacked
from demandkit.llm.token_files import token_counts


def optimal_limits(histogram: Sequence[tuple[int, int]], buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` buckets that minimise the padded length of all documents.

    ``histogram`` holds (length, documents), each length once. A bucket that ends at length x costs x
    for each of its documents, so the best start of the last bucket is the lowest of a set of lines at
    x. Lines come with falling slopes and are asked for growing x, so each joins and leaves once.
    """
    lengths = [length for length, _ in sorted(histogram)]
    below = [0]
    for _, n in sorted(histogram):
        below.append(below[-1] + n)
    size = len(lengths)
    cost: list[int | None] = [0] + [None] * size
    choices = []
    for _ in range(min(buckets, size)):
        lines: list[tuple[int, int, int]] = []
        first = 0
        following: list[int | None] = [None] * (size + 1)
        choice = [0] * (size + 1)
        for end in range(1, size + 1):
            start = cost[end - 1]
            if start is not None:
                slope = -below[end - 1]
                while len(lines) - first >= 2:
                    (s1, c1, _), (s2, c2, _) = lines[-2:]
                    if (start - c1) * (s1 - s2) > (c2 - c1) * (s1 - slope):
                        break
                    lines.pop()
                lines.append((slope, start, end - 1))
            x = lengths[end - 1]
            while first + 1 < len(lines) and lines[first + 1][0] * x + lines[first + 1][1] <= lines[first][0] * x + lines[first][1]:
                first += 1
            if first < len(lines):
                slope, start, choice[end] = lines[first]
                following[end] = slope * x + start + x * below[end]
        cost = following
        choices.append(choice)
    limits, end = [], size
    for choice in reversed(choices):
        if end:
            limits.append(lengths[end - 1])
            end = choice[end]
    return limits[::-1]


def word_tokens(text: str = "text") -> Column:
    """Parts between white space, and one end mark; a null text has the end mark alone."""
    return (F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")) + 1).cast("long")


def pack(
    rows: DataFrame, length: Column, buckets: int = 16, token_budget: int = 65_536, seed: int = 0, piece_rows: int = 50_000
) -> DataFrame:
    """Put every row into a batch of rows of similar length.

    Returns the input's columns with n_tokens (``length``), bucket, padded_tokens (the bucket's limit),
    batch and place (both gapless from 0, batches within their bucket); input columns of these names are
    replaced. A batch holds as many rows as fit ``token_budget`` when padded; a row longer than the
    budget is a batch of its own. Rows of null length count as empty. An empty table has no batches.
    Only the histogram, one count for each different length, reaches the driver.
    """
    columns = rows.columns
    measured = stored(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
            F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"),
            F.rand(seed).alias("mix"),
        ),
        "measured-rows",
    )
    histogram = [tuple(x) for x in measured.groupBy("n_tokens").agg(F.count(F.lit(1))).collect()]
    limits = optimal_limits(histogram, buckets)
    most = max((sum(n for x, n in histogram if low < x <= high) for low, high in zip([-1, *limits], limits)), default=0)
    ends = F.array(*[F.lit(x).cast("long") for x in limits]).cast("array<long>")
    bucketed = (
        measured.withColumn("bucket", F.size(F.filter(ends, lambda end: end < F.col("n_tokens"))))
        .withColumn("padded_tokens", F.get(ends, F.col("bucket")))
        .withColumn("piece", F.floor(F.col("mix") * max(1, -(-most // piece_rows))))
    )
    fitting = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_tokens", F.lit(1))))
    new = ("n_tokens", "bucket", "padded_tokens", "batch", "place")
    return numbered(bucketed, "bucket", "piece", ["mix"], "bucket-starts").select(
        *unpacked("row", columns, new),
        "n_tokens",
        "bucket",
        "padded_tokens",
        F.floor(F.col("slot") / fitting).cast("long").alias("batch"),
        F.pmod("slot", fitting).cast("int").alias("place"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every document, by the number of its tokens and the end."""
    counted = token_counts(documents(spark, folder).select("doc_id", "text"))
    return pack(counted.drop("text"), F.col("n_tokens"))
