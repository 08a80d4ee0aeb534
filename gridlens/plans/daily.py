"""Reports by day that combine the stored tables: the dashboard's panel, what
each source earns on the spot market, and a demand forecast one day ahead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.expressions import (exact, exact_sum, fold, label_equals, label_in,
                                            round_half_up, year_of)
from gridlens.labels import (FLOW_BALANCE, GENERATION_TOTAL, RENEWABLE_SOURCES, SERIES_PVPC,
                             SERIES_SPOT)
from gridlens.plans.generation import counted_generation
from gridlens.plans.prices import valid_prices
from gridlens.sources.tables import read_facts, read_table

#: Calendar days of the panel's rolling renewable share.
SHARE_DAYS = 30
#: Days with demand that an area needs before its first forecast.
MIN_HISTORY = 28


def _is_series(name: str) -> Column:
    return fold(F.trim("series")) == F.lit(name.lower())


def _days_back(days: int):
    """An area's rows from `days` - 1 calendar days before a row's day through that day."""
    return (Window.partitionBy("geo_id").orderBy(F.unix_date("day"))
            .rangeBetween(1 - days, Window.currentRow))


def daily_panel(facts: dict[str, DataFrame]) -> DataFrame:
    """One row per area and day of any table, with that day's totals side by
    side and the renewable share of the last 30 days.

    The tables are stacked with one column per measure, so a single shuffle
    of pre-aggregated rows brings an area-day together.
    """
    counted = F.col("source").isNotNull() & ~label_equals("source", GENERATION_TOTAL)
    measures = {
        "generation": {"generation": F.when(counted, exact("value_mwh")),
                       "renewable": F.when(label_in("source", RENEWABLE_SOURCES), exact("value_mwh"))},
        "demand": {"demand": exact("value_mwh")},
        "emissions": {"emissions": exact("value")},
        "exchanges": {"balance": F.when(label_equals("flow", FLOW_BALANCE), exact("value_mwh"))},
        "prices": {"pvpc": F.when(_is_series(SERIES_PVPC), exact("price")),
                   "spot": F.when(_is_series(SERIES_SPOT), exact("price"))},
    }
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        facts[name].where("day IS NOT NULL").select("geo_id", "day", *[
            c.alias(alias) for alias, c in columns.items()])
        for name, columns in measures.items()])
    totals = [alias for columns in measures.values() for alias in columns]
    days = stacked.groupBy("geo_id", "day").agg(
        *[F.sum(c).alias(c) for c in totals],
        *[F.count(c).alias(f"{c}_n") for c in ("pvpc", "spot")])
    renewable, generation = [F.sum(c).over(_days_back(SHARE_DAYS)).cast("double")
                             for c in ("renewable", "generation")]
    share = F.try_divide(100 * F.coalesce(renewable, F.lit(0.0)), generation)
    return days.select(
        "geo_id", "day",
        F.col("generation").cast("double").alias("generation_mwh"),
        F.col("renewable").cast("double").alias("renewable_mwh"),
        F.col("demand").cast("double").alias("demand_mwh"),
        F.col("emissions").cast("double").alias("emissions_t"),
        round_half_up("balance", 3).alias("balance_mwh"),
        F.try_divide(F.col("pvpc").cast("double"), F.col("pvpc_n")).alias("pvpc_avg"),
        F.try_divide(F.col("spot").cast("double"), F.col("spot_n")).alias("spot_avg"),
        share.alias("pct_renewable_30d"))


def daily_spot(prices: DataFrame) -> DataFrame:
    """The mean spot price of each area and day, as (geo_id, day, spot)."""
    return (valid_prices(prices).where(_is_series(SERIES_SPOT)).groupBy("geo_id", "day")
            .agg((exact_sum("price").cast("double") / F.count("price")).alias("spot")))


def capture_prices(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Per area, year and source: the spot price its output earned on average,
    beside the plain mean of the year's daily prices."""
    spot = daily_spot(prices)
    market = spot.groupBy("geo_id", year_of("day").alias("year")).agg(
        (exact_sum("spot").cast("double") / F.count("spot")).alias("market_price"))
    sold = (counted_generation(generation).where("value_mwh IS NOT NULL")
            .join(spot, ["geo_id", "day"])
            .groupBy("geo_id", year_of("day").alias("year"), "source")
            .agg(exact_sum("value_mwh").cast("double").alias("output_mwh"),
                 exact_sum(F.col("value_mwh") * F.col("spot")).cast("double").alias("value_eur"))
            .withColumn("capture_price", F.try_divide("value_eur", "output_mwh")))
    return sold.join(market, ["geo_id", "year"]).select(
        "geo_id", "year", "source", "output_mwh", "value_eur", "capture_price", "market_price",
        F.try_divide(100 * F.col("capture_price"), F.col("market_price")).alias("capture_rate"))


def demand_days(demand: DataFrame) -> DataFrame:
    """Demand per area and day as (geo_id, day, actual_mwh), counting only the
    last loaded row of each series; days without a value are left out."""
    last = F.max_by("value_mwh", F.struct("loaded_date", "loaded_time", "id"))
    return (demand.where("day IS NOT NULL").groupBy("geo_id", "day", "series")
            .agg(last.alias("value_mwh"))
            .groupBy("geo_id", "day").agg(exact_sum("value_mwh").cast("double").alias("actual_mwh"))
            .where("actual_mwh IS NOT NULL"))


def demand_forecast(demand: DataFrame) -> DataFrame:
    """Demand forecast from earlier days alone, for every day with enough
    history and for the day after the last.

    Several simple forecasts compete: the last same weekday, the mean of the
    last four or eight of them, and these means moved by how far the latest
    days lay from theirs. Each day takes the one whose errors on all the
    area's earlier days add up to the least. An area's window holds one row
    per calendar day.
    """
    days = demand_days(demand)
    coming = days.groupBy("geo_id").agg(F.date_add(F.max("day"), 1).alias("day"))
    rows = days.unionByName(coming, allowMissingColumns=True).withColumn("weekday", F.weekday("day"))
    area = Window.partitionBy("geo_id").orderBy("day")
    same = Window.partitionBy("geo_id", "weekday").orderBy("day")

    past = area.rowsBetween(Window.unboundedPreceding, -1)

    def before(window, n: int):
        return window.rowsBetween(-n, -1)

    latest = F.lag("actual_mwh").over(area)
    rows = rows.withColumns({
        "seen": F.count("actual_mwh").over(past),
        "naive": F.coalesce(F.lag("actual_mwh").over(same), latest),
        "mean4": F.coalesce(F.avg("actual_mwh").over(before(same, 4)), latest),
        "mean8": F.coalesce(F.avg("actual_mwh").over(before(same, 8)), latest),
    })
    rows = rows.withColumn("off", F.col("actual_mwh") - F.col("mean4"))
    rows = rows.withColumns({
        "moved1": F.col("mean4") + F.coalesce(F.lag("off").over(area), F.lit(0.0)),
        "moved3": F.col("mean4") + F.coalesce(F.avg("off").over(before(area, 3)), F.lit(0.0)),
        "moved7": F.col("mean4") + F.coalesce(F.avg("off").over(before(area, 7)), F.lit(0.0)),
    })
    names = ("naive", "mean4", "mean8", "moved1", "moved3", "moved7")
    rivals = [F.struct(F.sum(F.abs(F.col(n) - F.col("actual_mwh"))).over(past).alias("error"),
                       F.greatest(F.col(n), F.lit(0.0)).alias("forecast")) for n in names]
    return (rows.withColumn("best", F.least(*rivals)).where(F.col("seen") >= MIN_HISTORY)
            .select("geo_id", "day", "actual_mwh", F.col("best.forecast").alias("forecast_mwh")))


def run_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    return daily_panel(read_facts(spark, root))


def run_capture_prices(spark: SparkSession, root: str) -> DataFrame:
    return capture_prices(read_table(spark, root, "generation"), read_table(spark, root, "prices"))


def run_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast(read_table(spark, root, "demand"))
