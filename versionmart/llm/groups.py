"""Connected groups of linked items: inside a task, and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionmart.operators.skew import lookup_join


class Links:
    """Joins numbered items 0..n-1 into groups as links between them arrive.

    ``label[i]`` is the smallest item of i's group.  Links inside a group that
    is known already cost one comparison, so a large group of near copies does
    not pile up pairs.
    """

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            open_ = x != y
            if not open_.any():
                return
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(label, higher := label[label]):
                label[:] = higher

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """The items that are not the smallest of their group, and that smallest."""
        item = np.flatnonzero(self.label != np.arange(len(self.label)))
        return item, self.label[item]


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of every linked node, as (node, root): root is its smallest node.

    ``links`` has long columns a and b; NULLs, repeated links and links of a
    node with itself change nothing.  Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node it sees; the rounds
    needed grow with the logarithm of the longest chain.  Every round is
    checkpointed, so a lost executor costs one round at most.
    """
    edges = (
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        edges = (
            lookup_join(both.where("b > a"), lowest, ["a"], "inner")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        )
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
