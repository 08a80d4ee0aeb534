"""Mix the sources of a corpus to target weights by repeating documents.

Each source gets a share of the mix by its weight, but never more than a set
number of repeats of what it holds; what a full source cannot take goes to the
others by weight. A source's repetition rate is its target over its size. Every
document is taken floor(rate) times, and once more with probability equal to
the fraction, decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import read, staged, word_count

#: The per-source table is broadcast up to this many sources, and joined by shuffle beyond.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float) -> DataFrame:
    """Targets of sources given as rows (source, source_size).

    Weights repeat over the sources in code point order, null last. The targets
    are least(cap, level * weight), where the level makes them add up to
    share * all sizes. That level is the largest of those got by assuming that
    the sources with the lowest caps per weight are full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    fuller = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("goal", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("goal") - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _draw(columns: Sequence[Column], seed: int) -> Column:
    """A number in [0, 1) that only the columns and the seed decide."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _planned(docs: DataFrame, weights: Sequence[float], share: float, max_repeats: float,
             id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """docs with the decision in columns _mix_source, _mix_size, _mix_target and _mix_copies."""
    sizes = (docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("n"))
             .groupBy("source").agg(F.sum("n").alias("source_size")))
    targets = staged(source_targets(sizes, weights, share, max_repeats), "mix-targets").select(
        F.col("source").alias("_mix_source"), F.col("source_size").alias("_mix_size"),
        F.col("target").alias("_mix_target"))
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("_mix_size") > 0,
                  F.least(F.col("_mix_target") / F.col("_mix_size"), F.lit(float(max_repeats)))
                  ).otherwise(0.0)
    extra = _draw([F.col(id_col), F.col(text_col)], seed) < rate - F.floor(rate)
    return (docs.join(targets, docs[source_col].eqNullSafe(F.col("_mix_source")))
            .withColumn("_mix_copies", (F.floor(rate) + extra.cast("int")).cast("int")))


def plan_copies(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0,
                max_repeats: float = 2.0, *, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 42) -> DataFrame:
    """Every document with how often the mix takes it.

    Adds size (words), source_size, target (its source's words in the mix) and
    copies; these replace input columns of the same names. A null source is a
    source of its own. Null and empty texts have size 0 and are taken as often
    as their source's rate says; a source without words is taken 0 times. Rows
    equal in id and text get the same decision. No rows give no rows.
    """
    planned = _planned(docs, weights, share, max_repeats, id_col, text_col, source_col, seed)
    return planned.withColumns({
        "size": word_count(F.col(text_col)), "source_size": F.col("_mix_size"),
        "target": F.col("_mix_target"), "copies": F.col("_mix_copies"),
    }).drop("_mix_source", "_mix_size", "_mix_target", "_mix_copies")


def mix(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0,
        max_repeats: float = 2.0, *, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 42) -> DataFrame:
    """The mix itself: each document as often as plan_copies takes it, in the
    columns of docs."""
    planned = _planned(docs, weights, share, max_repeats, id_col, text_col, source_col, seed)
    return (planned.where("_mix_copies > 0")
            .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
            .select(*docs.columns))


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document,
    with sources weighted 5, 2, 1 in turn and none repeated more than twice."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    return plan_copies(docs, (5, 2, 1), share=1.5, max_repeats=2.0).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")
