"""How prices develop: percentiles over any range of days from stored daily
summaries, and unbroken spells of negative prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.expressions import exact_sum
from gridlens.operators.load import stage
from gridlens.plans.prices import valid_prices
from gridlens.session import new_work_dir
from gridlens.sources.tables import read_table

#: Size of a quantile sketch: exact up to about this many prices, and within about
#: 0.2% of their number in rank beyond.
SKETCH_SIZE = 2048
#: Calendar days of a volatility window.
WINDOW_DAYS = 30
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


# -- percentiles from daily summaries --------------------------------------------

def summarise_days(prices: DataFrame) -> DataFrame:
    """One row per area, series and day: the number of prices, the lowest, the
    highest and a quantile sketch. Summaries of any days can be merged."""
    return (valid_prices(prices).where("series IS NOT NULL").groupBy("geo_id", "series", "day")
            .agg(F.count("price").alias("n"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")))


def _percentiles(sketch: Column) -> dict[str, Column]:
    return {name: F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for name, q in PERCENTILES.items()}


def range_percentiles(summaries: DataFrame) -> DataFrame:
    """Number, lowest, highest and percentiles of the prices of all days given, per
    area and series. Filter the summaries by day first."""
    merged = summaries.groupBy("geo_id", "series").agg(
        F.sum("n").alias("n"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.withColumns(_percentiles(F.col("sketch"))).drop("sketch")


def price_volatility(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """For each area, series and day with prices, the spread of the prices of the
    calendar days ending that day. A window holds one summary per day."""
    recent = (Window.partitionBy("geo_id", "series").orderBy(F.unix_date("day"))
              .rangeBetween(1 - days, Window.currentRow))
    merged = summaries.select(
        "geo_id", "series", "day", F.sum("n").over(recent).alias("n"),
        F.min("min_price").over(recent).alias("min_price"), F.max("max_price").over(recent).alias("max_price"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(recent).alias("sketch"))
    return merged.withColumns(_percentiles(F.col("sketch"))).select(
        "geo_id", "series", "day", "n", "min_price", *PERCENTILES, "max_price")


# -- spells of negative prices -----------------------------------------------------

def price_slots(prices: DataFrame) -> DataFrame:
    """Every price with the instants at which it starts and ends, by its local time
    and offset. Of prices for one instant the last loaded counts.

    A series is quarter-hourly on a day that has a time off the full hour, and
    hourly otherwise.
    """
    text = F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("T"), F.col("local_time"), F.col("utc_offset"))
    off_hour = F.max(F.substring("local_time", 4, 2) != "00").over(Window.partitionBy("geo_id", "series", "day"))
    rows = (prices.dropna(subset=["day", "local_time", "utc_offset", "series"])
            .withColumn("minutes", F.when(off_hour, 15).otherwise(60))
            .withColumn("started_at", text.try_cast("timestamp")).where("started_at IS NOT NULL"))
    last = F.max(F.struct("loaded_date", "loaded_time", "id", "price", "minutes")).alias("last")
    return rows.groupBy("geo_id", "series", "started_at").agg(last).select(
        "geo_id", "series", "started_at", F.col("last.price").alias("price"), F.col("last.minutes").alias("minutes"),
        F.timestamp_seconds(F.unix_seconds("started_at") + F.col("last.minutes") * 60).alias("ended_at"))


def negative_price_runs(prices: DataFrame) -> DataFrame:
    """Spells in which every price is negative and starts when the one before ends.

    Only negative prices are put in order: anything else between two of them
    leaves a gap.
    """
    order = Window.partitionBy("geo_id", "series").orderBy("started_at")
    opens = F.coalesce((F.lag("ended_at").over(order) != F.col("started_at")).cast("int"), F.lit(1))
    spells = (price_slots(prices).where("price < 0").withColumn("opens", opens)
              .withColumn("spell", F.sum("opens").over(order)))
    return spells.groupBy("geo_id", "series", "spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.count(F.lit(1)).alias("slots"), F.sum("minutes").alias("minutes"), F.min("price").alias("min_price"),
        (exact_sum("price").cast("double") / F.count("price")).alias("mean_price")).drop("spell")


def run_price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each day's prices, and report the spread of the last 30
    days from the summaries alone."""
    summaries = summarise_days(read_table(spark, root, "prices"))
    return price_volatility(stage(summaries, new_work_dir(spark, "price-summaries")))


def run_negative_price_runs(spark: SparkSession, root: str) -> DataFrame:
    return negative_price_runs(read_table(spark, root, "prices"))
