"""Near duplicates among embeddings.

Several tables hash each vector to the signs of its products with random
hyperplanes. Vectors that share a bucket in some table are compared by exact
cosine; linked vectors form components. The number of tables follows from the
chance to miss a pair that just reaches the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged
from gridlens.llm.components import connected_components, local_components
from gridlens.llm.vectors import agreement, directions, matrix, planes, usable

#: Vectors that a bucket should hold; larger buckets are compared in blocks of this size.
BUCKET = 1024


def plan_tables(n: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits of a bucket's key, and tables so that a pair at the threshold shares
    no bucket with probability miss at most."""
    bits = min(60, max(1, math.ceil(math.log2(max(n, 2) / BUCKET))))
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-agreement(threshold) ** bits)))


def _hashes(bits: int, tables: int, seed: int):
    def hashed(batches):
        for rows in batches:
            keys = np.zeros((len(rows), tables), np.int64)
            sizes = rows["vector"].map(len).to_numpy()
            for d in np.unique(sizes):
                own = np.flatnonzero(sizes == d)
                signs = directions(matrix(rows["vector"].iloc[own])) @ planes(d, bits * tables, seed) > 0
                keys[own] = signs.reshape(-1, tables, bits) @ (1 << np.arange(bits))
            yield rows.assign(size=sizes, keys=list(keys))
    return hashed


def _compare(threshold: float):
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one bucket, or of one or two of its blocks, that no earlier table has found."""
        rows = rows.sort_values("id")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        unit, keys = directions(matrix(rows["vector"])), np.stack(rows["keys"].to_numpy())
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        block = rows["block"].to_numpy()
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            linked &= block[:, None] != block
        for table in range(int(rows["table"].iloc[0])):
            linked &= keys[:, None, table] != keys[:, table]
        root = local_components(len(ids), *np.nonzero(linked))
        links = linked @ copies
        found = (links > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"id": ids, "root": ids[root], "links": links})[found]
    return compared


def near_vectors(vectors: DataFrame, threshold: float = 0.9, miss: float = 0.01, *,
                 id_col: str = "vec_id", vector_col: str = "embedding",
                 seed: int = 11) -> DataFrame:
    """Rows (id, n_links, component_id), one for each row of vectors.

    n_links counts the other rows found at a cosine of at least threshold;
    component_id is the smallest id that links lead to. ids are longs that do not
    repeat. Vectors without a direction (see usable), and rows without an id, have
    no links. Vectors of different lengths are never linked. Equal vectors are
    compared once and count as often as they occur.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).alias("vector"))
    good = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    distinct = staged(good.groupBy("vector").agg(F.min("id").alias("id"),
                                                 F.count("*").alias("copies")), "vectors")
    bits, tables = plan_tables(distinct.count(), threshold, miss)
    kind = distinct.schema["vector"].dataType.simpleString()
    hashed = distinct.mapInPandas(
        _hashes(bits, tables, seed),
        f"vector {kind}, id long, copies long, size int, keys array<long>")
    hashed = staged(hashed, "vector-keys")
    bucket = ["size", "table", "key"]
    placed = hashed.select("*", F.posexplode("keys").alias("table", "key"))
    # Few buckets are larger than a block: only those are listed, and their rows dealt to
    # one task for each pair of blocks.
    large = (placed.groupBy(bucket).agg(F.count("*").alias("n")).where(F.col("n") > 2 * BUCKET)
             .select(*bucket, F.ceil(F.col("n") / BUCKET).alias("blocks")))
    dealt = (
        placed.join(large, bucket, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    )
    found = staged(dealt.groupBy(*bucket, "low", "high").applyInPandas(
        _compare(threshold), "id long, root long, links long"), "vector-links")
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(parts.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    linked = good.join(classes, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("vector")) | F.col("id").isNull()).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings at a cosine of 0.9; one
    vector of each group is marked to keep."""
    found = near_vectors(read(spark, root, "embeddings"), threshold=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
