"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree orders the vectors by a long string of hyperplane signs. A query
descends every tree to the vectors that share its longest prefix, then ascends
all trees together, one sign at a time, and so meets more and more candidates.
It stops as soon as a vector nearer than the nearest found so far would, with
the wanted probability, have shared a prefix of that length in some tree. A
query with close neighbours stops early; one without looks at most of the rows.

Rows are split into blocks with a forest each, and every part of the queries
meets every block, so neither must fit into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import read
from gridlens.llm.vectors import agreement, directions, matrix, planes, usable

TREES, SIGNS = 16, 32
#: Rows of a block and queries of a part, about.
BLOCK, PART = 16_384, 2048


class Forest:
    """Sorted arrays of hash strings, one per tree."""

    def __init__(self, unit: np.ndarray, seed: int):
        self.normals = planes(unit.shape[1], TREES * SIGNS, seed)
        strings = self.strings(unit)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, unit: np.ndarray) -> np.ndarray:
        signs = (unit @ self.normals > 0).reshape(-1, TREES, SIGNS)
        return signs @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])

    def ranges(self, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each query's prefix of that length begins and ends in each tree."""
        low = strings >> (SIGNS - length) << (SIGNS - length)
        high = low + (1 << (SIGNS - length))
        first, last = np.empty_like(low), np.empty_like(low)
        for t in range(TREES):
            first[:, t] = np.searchsorted(self.sorted[:, t], low[:, t])
            last[:, t] = np.searchsorted(self.sorted[:, t], high[:, t])
        return first, last


def _search(k: int, miss: float, seed: int):
    def found(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(rows):
            rows, queries = rows.sort_values("id"), queries.sort_values("id")
            ids, unit = rows["id"].to_numpy(), directions(matrix(rows["vector"]))
            asked, wanted = queries["id"].to_numpy(), directions(matrix(queries["vector"]))
            forest = Forest(unit, seed)
            strings = forest.strings(wanted)
            best = np.full((len(asked), k), -1.0)
            hits: list[np.ndarray] = [np.empty(0, np.int64)] * len(asked)
            seen = np.zeros((len(asked), len(ids)), bool)
            active, before = np.arange(len(asked)), np.zeros((len(asked), TREES), np.int64)
            for length in range(SIGNS, -1, -1):
                first, last = forest.ranges(strings[active], length)
                size = last - first
                grown = (size > before[active]).any(axis=1)
                before[active] = size
                for q, a, b in zip(active[grown], first[grown], last[grown]):
                    near = np.concatenate([forest.order[x:y, t] for t, (x, y) in enumerate(zip(a, b))])
                    fresh = np.zeros(len(ids), bool)
                    fresh[near] = True
                    fresh = np.flatnonzero(fresh & ~seen[q])
                    seen[q, fresh] = True
                    fresh = fresh[ids[fresh] != asked[q]]
                    pool = np.concatenate([hits[q], fresh])
                    # Row sums, so that equal vectors get equal scores; ties go to smaller ids.
                    score = (unit[pool] * wanted[q]).sum(axis=1)
                    top = np.lexsort((ids[pool], -score))[:k]
                    hits[q], best[q, :len(top)] = pool[top], score[top]
                missed = (1 - agreement(best[active, -1]) ** length) ** TREES
                active = active[missed > miss]
                if not len(active):
                    break
            for q, near in enumerate(hits):
                out["query_id"] += [asked[q]] * len(near)
                out["vec_id"] += ids[near].tolist()
                out["score"] += best[q, :len(near)].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": float})
    return found


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, miss: float = 0.02, *,
            id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 5) -> DataFrame:
    """The k nearest vectors found for each query by cosine, nearest first: rows
    (query_id, rank, vec_id, score).

    Equal scores go by the smaller id. A row never answers a query with its own
    id; a query with fewer than k other rows gets them all. ids are longs that do
    not repeat. Vectors without a direction (see usable) and rows without an id
    take no part; vectors answer only queries of their own length. miss bounds
    the chance to miss a neighbour in a block.
    """
    def good(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn(
            "size", F.size("vector"))

    queries, vectors = good(queries), good(vectors)
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    parts = max(1, math.ceil(queries.count() / PART))

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row falls into one of n groups and goes to all m groups of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    key = ["size", "block", "part"]
    found = (spread(queries, "part", parts, "block", blocks).groupBy(key)
             .cogroup(spread(vectors, "block", blocks, "part", parts).groupBy(key))
             .applyInPandas(_search(k, miss, seed), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_prefix_forest(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = read(spark, root, "embeddings")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)
