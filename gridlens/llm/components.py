"""Connected components: within one task's arrays, and over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.common import staged


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items the smallest item that the links a-b connect it to."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        while (label != label[label]).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in links, a table of longs (a, b).

    component is the smallest node reachable. Each round hangs a node's larger
    neighbours on its smallest one, then does the same with its smaller
    neighbours, until every link leads straight to its component. A node that
    most others hang on is a hot join key; it meets one row there, so adaptive
    execution can split it.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    stars, before = staged(stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                          F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or state[0] == 0:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
                                 .distinct()))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").where("b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        stars = staged(small.select("l.*").where("a != b").distinct(), "links")
