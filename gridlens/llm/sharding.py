"""Split a corpus into shards of equal bytes with a k-d tree over its metadata.

A node of the tree holds some of the documents and stands for a number of
shards. It is cut along the dimension in which its documents spread widest, at
the weighted median: where the bytes below match the shards on that side.
Documents equal in a dimension are ordered by text, so copies stay together
unless a group is too large for one shard to take. Medians are found digit by
digit from histograms, so no task sees the rows of a node as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged

#: Levels of a dimension (15 bits) come before 33 bits of the text's hash in the order of a node.
LEVELS, TEXT_BITS = 1 << 15, 33
#: Digits of the 48-bit order, and of the 32-bit order inside a group of copies, from the top.
DIGIT = 16
#: A group of copies is cut only if keeping it whole moves more than this share of a shard.
SLACK = 0.02
#: Rows that a task numbers within a shard, about.
NUMBERED = 50_000

TREE = "level int, node long, dimension int, cut long, inner long, right long"


def _placed(docs: DataFrame, size: Column, dimensions: list[Column], text: Column,
            id_: Column, bounds: list[tuple[float, float]]) -> DataFrame:
    """docs with _kd: bytes, a level per dimension, and the orders by text and by id."""
    levels = [F.floor((F.coalesce(d.cast("double"), F.lit(low)) - low) / max(high - low, 1e-300)
                      * (LEVELS - 1)).cast("long") for d, (low, high) in zip(dimensions, bounds)]
    return docs.withColumn("_kd", F.struct(
        size.cast("long").alias("size"), F.array(*levels).alias("levels"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS).alias("text"),
        F.shiftrightunsigned(F.xxhash64(id_, F.lit(1)), 32).alias("inner")))


def _order(dimension: Column) -> Column:
    return F.shiftleft(F.get(F.col("_kd.levels"), dimension), TEXT_BITS).bitwiseOR(F.col("_kd.text"))


def _descend(rows: DataFrame, value: Column, bits: int, need: dict[int, float]
             ) -> dict[int, tuple[int, float, int]]:
    """For each node the value at which `need` bytes lie below: (value, bytes
    still needed from the rows with that value, bytes of those rows)."""
    spark = rows.sparkSession
    state = {node: (0, n, 0) for node, n in need.items()}
    for shift in range(bits - DIGIT, -1, -DIGIT):
        wanted = spark.createDataFrame([(k, p, float(n)) for k, (p, n, _) in state.items()],
                                       "node long, prefix long, need double")
        running = Window.partitionBy("node").orderBy("digit")
        sums = (
            rows.join(F.broadcast(wanted), "node")  # one row per node
            .where(F.shiftright(value, shift + DIGIT) == F.col("prefix"))
            .groupBy("node", "prefix", "need",
                     F.shiftright(value, shift).bitwiseAND((1 << DIGIT) - 1).alias("digit"))
            .agg(F.sum("_kd.size").alias("bytes"))
            .withColumn("below", F.sum("bytes").over(running) - F.col("bytes"))
            .where(F.col("below") <= F.col("need"))
        )
        last = sums.groupBy("node", "prefix", "need").agg(
            F.max_by(F.struct("digit", "below", "bytes"), "digit").alias("at"))
        state = {r["node"]: ((r["prefix"] << DIGIT) | r["at"]["digit"],
                             r["need"] - r["at"]["below"], r["at"]["bytes"]) for r in last.collect()}
    return state


def _step(rows: DataFrame, tree: DataFrame) -> DataFrame:
    """Move rows from the nodes that one level of the tree cuts to their children."""
    order = _order(F.col("dimension"))
    above = (order > F.col("cut")) | ((order == F.col("cut")) & (F.col("_kd.inner") >= F.col("inner")))
    return (rows.join(F.broadcast(tree.drop("level")), "node", "left")  # one row per node
            .withColumn("node", F.when(above, F.col("right")).otherwise(F.col("node")))
            .drop("dimension", "cut", "inner", "right"))


def assign_shards(docs: DataFrame, size: Column, dimensions: list[Column], *, text_col: str = "text",
                  id_col: str = "doc_id", shards: int | None = None,
                  target_bytes: int | None = None) -> DataFrame:
    """docs with shard, from 0, and slot, the place in the shard, from 0 without gaps.

    Give the number of shards or the bytes that one should hold. size must be
    positive. Null metadata counts as the lowest value. Shards are as even as
    single documents allow, but for a slack of a few hundredths where that keeps
    a group of equal texts in one shard. With fewer documents than shards some
    shards stay empty. Columns of docs named shard or slot are replaced.
    """
    spark = docs.sparkSession
    text, id_ = F.col(text_col), F.col(id_col)
    total, *ends = docs.agg(F.sum(size), *[f(d.cast("double")) for d in dimensions
                                           for f in (F.min, F.max)]).first()
    shards = shards or max(1, math.ceil((total or 0) / (target_bytes or 1)))
    bounds = [(low or 0.0, high or 0.0) for low, high in zip(ends[::2], ends[1::2])]
    placed = _placed(docs, size, dimensions, text, id_, bounds)
    rows = staged(placed.select("_kd").withColumn("node", F.lit(0).cast("long")), "shard-keys")
    leaves, levels = {0: shards}, []
    while any(n > 1 for n in leaves.values()):
        spread = rows.groupBy("node").agg(F.sum("_kd.size").alias("bytes"), *[
            (F.max(F.get("_kd.levels", F.lit(i))) - F.min(F.get("_kd.levels", F.lit(i)))).alias(f"d{i}")
            for i in range(len(dimensions))]).collect()
        cut = {r["node"]: r for r in spread if leaves[r["node"]] > 1}
        if not cut:
            break
        widest = {n: max(range(len(dimensions)), key=lambda i: r[f"d{i}"]) for n, r in cut.items()}
        chosen = spark.createDataFrame(list(widest.items()), "node long, dimension int")
        ordered = rows.join(F.broadcast(chosen), "node")  # one row per node
        need = {n: r["bytes"] * (leaves[n] // 2) / leaves[n] for n, r in cut.items()}
        found = _descend(ordered, _order(F.col("dimension")), 48, need)
        inner = {n: 0 if rest <= size_ / 2 else 1 << 32 for n, (_, rest, size_) in found.items()}
        heavy = {n: rest for n, (_, rest, size_) in found.items()
                 if min(rest, size_ - rest) > SLACK * cut[n]["bytes"] / leaves[n]}
        if heavy:
            at = spark.createDataFrame([(n, found[n][0]) for n in heavy], "node long, cut long")
            group = ordered.join(F.broadcast(at), "node").where(
                _order(F.col("dimension")) == F.col("cut")).drop("cut")
            inner |= {n: v for n, (v, _, _) in _descend(group, F.col("_kd.inner"), 32, heavy).items()}
        levels.append([(len(levels), n, widest[n], found[n][0], inner[n], n + leaves[n] // 2)
                       for n in cut])
        rows = staged(_step(rows, spark.createDataFrame(levels[-1], TREE)), "shard-nodes")
        leaves |= {n + leaves[n] // 2: leaves[n] - leaves[n] // 2 for n in cut} | {
            n: leaves[n] // 2 for n in cut}
    out = placed.withColumn("node", F.lit(0).cast("long"))
    for level in levels:
        out = _step(out, spark.createDataFrame(level, TREE))
    return _numbered(out.withColumn("shard", F.col("node").cast("int")), shards, id_)


def _numbered(rows: DataFrame, shards: int, id_: Column) -> DataFrame:
    """Add slots: number within parts of each shard, after the rows of earlier parts."""
    parts = max(16, math.ceil(rows.count() / (shards * NUMBERED)))
    part = F.pmod(F.xxhash64(id_, F.col("_kd.text")), F.lit(parts)).cast("int")
    rows = rows.withColumn("_kd_part", part)
    before = Window.partitionBy("shard").orderBy("_kd_part")
    starts = (rows.groupBy("shard", "_kd_part").agg(F.count("*").alias("n"))
              .select("shard", "_kd_part", (F.sum("n").over(before) - F.col("n")).alias("_kd_first")))
    within = Window.partitionBy("shard", "_kd_part").orderBy(id_, "_kd.text")
    return (rows.withColumn("slot", F.row_number().over(within) - 1)
            .join(starts, ["shard", "_kd_part"])
            .withColumn("slot", (F.col("slot") + F.col("_kd_first")).cast("long"))
            .drop("_kd", "_kd_part", "_kd_first", "node"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder shard=N, in the order of its slots."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes.

    The dimensions are length, bytes per character and lines, which equal texts
    share whatever source they come from, so copies meet in one shard.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    narrow = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text"),
        (F.octet_length(text) / F.greatest(F.length(text), F.lit(1))).alias("width"),
        F.log2(lines).alias("lines"))
    sharded = assign_shards(staged(narrow, "document-sizes"), F.col("size"),
                            [F.log2("size"), F.col("width"), F.col("lines")], shards=24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
