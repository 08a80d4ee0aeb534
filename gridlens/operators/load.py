"""Building blocks of the loaders: choosing the document that supplies each
day, replacing stored rows by area and date range or calendar month, and
giving new rows increasing ids.

Choosing works on documents and days, not points: each accepted document is
expanded to the days of its window, and the latest fetch (by fetched_at,
then response_id) wins each (dataset, area, day). Points are then kept by a
semi join with the winners.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.ingest import flat_points, shape_points


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet and read it back, cutting the
    lineage so that later stages neither recompute nor re-parse it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def covering_winners(parsed: DataFrame) -> DataFrame:
    """For each (dataset, geo_id, day) covered by the window of an accepted
    document, the response_id of the latest such fetch."""
    acc = parsed.filter(F.col("reason").isNull()
                        & (F.col("window_start") <= F.col("window_end")))
    days = acc.select("dataset", "geo_id", "response_id", "fetched_at",
                      F.explode(F.sequence("window_start", "window_end")).alias("day"))
    return (days.groupBy("dataset", "geo_id", "day")
            .agg(F.max(F.struct("fetched_at", "response_id")).alias("w"))
            .select("dataset", "geo_id", "day", F.col("w.response_id").alias("response_id"),
                    F.col("w.fetched_at").alias("fetched_at")))


def latest_points(parsed: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Flattened points of the winning document of each dataset, area and
    day (all datasets, generic columns)."""
    winners = covering_winners(parsed) if winners is None else winners
    pts = flat_points(parsed)
    keys = winners.select("dataset", "geo_id", "day", "response_id")
    return pts.join(keys, ["dataset", "geo_id", "day", "response_id"], "left_semi")


def dataset_batch(points: DataFrame, dataset: str) -> DataFrame:
    """Latest points of one dataset with that table's business columns."""
    return shape_points(points, dataset).drop("response_id", "fetched_at")


def delete_range(stored: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Stored rows outside the inclusive day range; null days stay."""
    return stored.filter(F.col("day").isNull() | ~F.col("day").between(start, end))


def batch_ranges(batch: DataFrame) -> DataFrame:
    """Per area, the first and last day of the batch."""
    return (batch.filter(F.col("day").isNotNull()).groupBy("geo_id")
            .agg(F.min("day").alias("lo"), F.max("day").alias("hi")))


def range_days(batch: DataFrame) -> DataFrame:
    """Every (geo_id, day) between each area's first and last batch day."""
    return batch_ranges(batch).select("geo_id", F.explode(F.sequence("lo", "hi")).alias("day"))


def month_days(batch: DataFrame) -> DataFrame:
    """Every (geo_id, day) of each calendar month holding a batch day."""
    months = (batch.filter(F.col("day").isNotNull())
              .select("geo_id", F.trunc("day", "month").alias("m")).distinct())
    return months.select("geo_id", F.explode(F.sequence(
        "m", F.last_day("m"))).alias("day"))


def window_days(batch: DataFrame, unit: str) -> DataFrame:
    """Every (geo_id, day) of each calendar year or month holding a batch
    day."""
    fmt = "year" if unit == "year" else "month"
    periods = (batch.filter(F.col("day").isNotNull())
               .select("geo_id", F.trunc("day", fmt).alias("p")).distinct())
    end = (F.date_sub(F.add_months("p", 12), 1) if unit == "year" else F.last_day("p"))
    return periods.select("geo_id", F.explode(F.sequence("p", end)).alias("day"))


def remove_days(stored: DataFrame, cleared: DataFrame) -> DataFrame:
    """Stored rows whose (geo_id, day) is not cleared; null days stay."""
    return stored.join(cleared.select("geo_id", "day").distinct(), ["geo_id", "day"], "left_anti")


def replace_days(stored: DataFrame, batch: DataFrame, cleared: DataFrame,
                 columns: list[str]) -> DataFrame:
    """Stored rows outside the cleared area-days plus the batch rows, with
    `from_batch` telling the origin."""
    kept = remove_days(stored, cleared).select(*columns, F.lit(False).alias("from_batch"))
    return kept.unionByName(batch.select(*columns, F.lit(True).alias("from_batch")))


def number_rows(df: DataFrame, order: str, base: int | Column, name: str = "id") -> DataFrame:
    """Give rows distinct ids above `base` that never decrease as `order`
    (a day, say) increases, without a global sort or window over the rows.

    Within each input partition, rows are sorted on `order` and numbered by
    position; each (order value, partition) block then gets an offset equal
    to the rows of all earlier blocks: those of earlier order values, summed
    over one row per value, and those of the same value in earlier
    partitions, summed within the value. `df` must read the same rows into
    the same partitions when recomputed, as a Parquet scan does.

    Rows and offsets are merged: packed files look small enough to broadcast
    even where their rows do not fit into the driver's memory.
    """
    d = (df.sortWithinPartitions(order)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    blocks = d.groupBy(order, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mid").alias("_m0"))

    def rows_before(window) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = (blocks.groupBy(F.col(order).alias("_value")).agg(F.sum("_n").alias("_n"))
              .select("_value", rows_before(Window.orderBy(F.col("_value").asc_nulls_first()))
                      .alias("_start")))
    offsets = (blocks.select(F.col(order).alias("_key"), F.col("_pid").alias("_part"), "_m0",
                             rows_before(Window.partitionBy(order).orderBy("_pid")).alias("_within"))
               .join(starts, F.col("_key").eqNullSafe(F.col("_value"))))
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    out = d.join(offsets.hint("merge"), F.col(order).eqNullSafe(F.col("_key")) & (F.col("_pid") == F.col("_part")))
    return out.select(*df.columns, (base_col + F.col("_start") + F.col("_within")
                                    + (F.col("_mid") - F.col("_m0")) + 1).cast("bigint").alias(name))


def stamp(df: DataFrame, loaded_date: dt.date, loaded_time: str) -> DataFrame:
    """Add the load stamps."""
    return df.withColumns({"loaded_date": F.lit(loaded_date),
                           "loaded_time": F.lit(loaded_time)})
