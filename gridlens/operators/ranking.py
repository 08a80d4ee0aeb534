"""Ranking and top-k over aggregated rows.

Ranks are dense row numbers with an explicit tie-breaker so that repeated
runs give the same order. They run on rows that are already aggregated to
one per label and period, so a window partition holds at most the labels of
one group, however large the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                name: str = "rank", where: Column | None = None,
                otherwise: int = 0) -> DataFrame:
    """Number rows from 1 within each `by` group in `order`. With `where`,
    only matching rows are ranked (among themselves) and the others get
    `otherwise`."""
    if where is None:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    flag = "__rank_flag"
    w = Window.partitionBy(*by, flag).orderBy(*order)
    return (df.withColumn(flag, F.coalesce(where, F.lit(False)))
            .withColumn(name, F.when(F.col(flag), F.row_number().over(w))
                        .otherwise(F.lit(otherwise)))
            .drop(flag))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                  name: str = "rank") -> DataFrame:
    """The first k rows of each group in `order`, numbered in `name`.
    Spark plans the filter on the row number as a per-group limit."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
