"""Connected components of a graph whose edges are the rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.frames import stored


def components(edges: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node: node, component.

    ``edges`` has two bigint columns, a and b; direction, repeats and loops don't matter, edges with a
    null are no edges. Star contraction: each round ties the larger neighbours of every node to the
    smallest one, then the smaller ones, until all nodes hang on their component's smallest node. A
    node with very many neighbours is a key of joins and of sums that start in each task, never a
    group that one task collects. Rounds are stored, so a lost executor costs one round at most.
    """
    a, b = F.col("a"), F.col("b")
    nodes = edges.filter(a.isNotNull() & b.isNotNull())
    links = stored(
        nodes.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component-edges"
    )

    def state(table: DataFrame) -> tuple:
        """Equal for equal edges, whatever their order."""
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first())

    seen = state(links)
    while seen[0]:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(lowest, "a")
        links = stored(
            smaller.filter(b != F.col("least"))
            .select(b.alias("a"), F.col("least").alias("b"))
            .unionByName(lowest.select("a", F.col("least").alias("b")))
            .distinct(),
            "component-edges",
        )
        now = state(links)
        if now == seen:
            break
        seen = now
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(links.select(a.alias("node"), b.alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def merged(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after joining the components that each (left, right) pair of members ties together.

    ``labels`` holds for each member the smallest member of its component.
    """
    while len(left):
        least = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, before[left], least)
        np.minimum.at(labels, before[right], least)
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
        apart = labels[left] != labels[right]
        left, right = left[apart], right[apart]
    return labels
