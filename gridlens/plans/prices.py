"""Price reports.

Prices are the largest table, so each report scans it once and aggregates
with mergeable aggregates only (exact decimal sums, counts, minima, maxima,
quantile sketches); Spark combines them map-side before the shuffle, which
keeps a dominant area or series from concentrating raw rows in one task.
Pivots and headline ratios then run on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.expressions import (exact, exact_sum, fold, half_up_quotient,
                                             mean_half_up, month_of, round_half_up, time_band,
                                             year_of)
from gridlens.labels import (AS_OF, BASE_YEAR, CRISIS_YEAR, MONTH_COLUMNS, PRICE_BANDS,
                             SERIES_PVPC, SERIES_SPOT)
from gridlens.operators.ranking import rank_within
from gridlens.sources.tables import read_table

MONTHLY_STAT_ORDER = ("MIN", "MAX", "AVG")
BAND_STAT_ORDER = ("AVG", "MAX", "MIN")


def valid_prices(prices: DataFrame) -> DataFrame:
    """Price rows that count: a non-null day and price."""
    return prices.filter(F.col("day").isNotNull() & F.col("price").isNotNull())


def _price_stats() -> list[Column]:
    return [exact_sum("price").alias("sum"), F.count("price").alias("n"),
            F.min("price").alias("min"), F.max("price").alias("max")]


def monthly_stats(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded per area, optional `by` labels, year and month: exact sum,
    count, minimum and maximum of the prices."""
    return (valid_prices(prices)
            .groupBy("geo_id", *by, year_of("day").alias("year"), month_of("day").alias("month"))
            .agg(*_price_stats()))


def monthly_price_stats(prices: DataFrame) -> DataFrame:
    """Mean, minimum and maximum price per area, year and month (all series
    pooled), rounded half up to 2 places, with the number of prices."""
    return monthly_stats(prices).select(
        "geo_id", "year", "month",
        mean_half_up("sum", "n").alias("avg_price"),
        round_half_up("min").alias("min_price"),
        round_half_up("max").alias("max_price"),
        F.col("n").alias("rows"))


def _stat_rows(df: DataFrame, keys: Sequence[str], slot: str) -> DataFrame:
    """Unpivot rounded MIN, MAX and AVG of each aggregated row into
    (keys..., slot, stat, value)."""
    stats = F.array(
        F.struct(F.lit("MIN").alias("stat"), round_half_up("min").alias("value")),
        F.struct(F.lit("MAX").alias("stat"), round_half_up("max").alias("value")),
        F.struct(F.lit("AVG").alias("stat"), mean_half_up("sum", "n").alias("value")))
    return df.select(*keys, slot, F.inline(stats))


def _stat_order(order: Sequence[str]) -> Column:
    c = F.col("stat")
    expr = F.when(c == order[0], 0)
    for i, s in enumerate(order[1:], start=1):
        expr = expr.when(c == s, i)
    return expr


def monthly_matrix(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Year-by-month price matrix with MIN, MAX and AVG rows and a yearly
    total: the mean of monthly means for AVG, the mean of monthly maxima for
    MAX and the smallest monthly minimum for MIN (all from rounded monthly
    figures)."""
    return month_matrix_of(monthly_stats(prices, by), by)


def month_matrix_of(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The monthly matrix from its unrounded statistics."""
    keys = ["geo_id", *by, "year"]
    rows = _stat_rows(stats, keys, "month")
    value = F.col("value")
    months = [F.max(F.when(F.col("month") == i + 1, value)).alias(name)
              for i, name in enumerate(MONTH_COLUMNS)]
    matrix = rows.groupBy(*keys, "stat").agg(
        *months,
        F.min(value).alias("_min"),
        exact_sum(value).alias("_sum"),
        F.count(value).alias("_n"))
    total = F.when(F.col("stat") == "MIN", F.col("_min")).otherwise(mean_half_up("_sum", "_n"))
    matrix = matrix.withColumn("total", total).withColumn("_order", _stat_order(MONTHLY_STAT_ORDER))
    matrix = rank_within(matrix, ["geo_id", *by], [F.col("year").asc(), F.col("_order").asc()], "id")
    return matrix.select("geo_id", *by, F.col("id").cast("int"), "year", "stat",
                         *MONTH_COLUMNS, "total")


def monthly_prices(prices: DataFrame) -> DataFrame:
    """The published monthly price matrix per area, all series pooled."""
    return monthly_matrix(prices)


def monthly_prices_by_series(prices: DataFrame) -> DataFrame:
    """The monthly price matrix computed per area and series."""
    return monthly_matrix(prices, by=("series",))


def band_stats(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded per area, optional `by` labels, year and time-of-day band:
    exact sum, count, minimum and maximum of the prices."""
    return (valid_prices(prices).filter(F.col("local_time").isNotNull())
            .groupBy("geo_id", *by, year_of("day").alias("year"),
                     time_band("local_time").alias("band"))
            .agg(*_price_stats()))


def band_prices(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Year-by-band price matrix with AVG, MAX and MIN rows over the raw
    prices of each band (no total). `by` ("series", say) keeps unlike prices
    apart."""
    return band_matrix_of(band_stats(prices, by), by)


def band_matrix_of(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The band matrix from its unrounded statistics."""
    keys = ["geo_id", *by, "year"]
    rows = _stat_rows(stats, keys, "band")
    bands = [F.max(F.when(F.col("band") == name, F.col("value"))).alias(name)
             for name, _ in PRICE_BANDS]
    matrix = (rows.groupBy(*keys, "stat").agg(*bands)
              .withColumn("_order", _stat_order(BAND_STAT_ORDER)))
    matrix = rank_within(matrix, ["geo_id", *by], [F.col("year").asc(), F.col("_order").asc()], "id")
    return matrix.select("geo_id", *by, F.col("id").cast("int"), "year", "stat",
                         *[name for name, _ in PRICE_BANDS])


def _ratio_1dp(num: str, den: str) -> Column:
    """100 * num / den rounded half to even to one place; null on a null or
    zero divisor."""
    q = F.try_divide(F.col(num).cast("decimal(20,2)") * F.lit(100),
                     F.col(den).cast("decimal(20,2)"))
    return F.bround(q, 1).cast("double")


def price_index(monthly: DataFrame, current_year: int = AS_OF.year,
                baselines: Sequence[int] = (CRISIS_YEAR, BASE_YEAR)) -> DataFrame:
    """Current-year AVG and MAX totals of the monthly matrix as a percentage
    of each baseline year's totals. Every area gets all rows; the ratio is
    null when a year is missing or the baseline is 0. One pass over the
    matrix: conditional picks per area and statistic, then one row per
    baseline."""
    picks = monthly.filter(F.col("stat").isin("AVG", "MAX")).groupBy("geo_id", "stat").agg(
        F.max(F.when(F.col("year") == current_year, F.col("total"))).alias("current_total"),
        *[F.max(F.when(F.col("year") == y, F.col("total"))).alias(f"b{i}")
          for i, y in enumerate(baselines)])
    per_baseline = F.array(*[F.struct(F.lit(int(y)).alias("baseline_year"),
                                      F.col(f"b{i}").alias("baseline_total"))
                             for i, y in enumerate(baselines)])
    rows = picks.select("geo_id", "stat", "current_total", F.inline(per_baseline))
    return rows.select("geo_id", "stat", F.col("baseline_year").cast("int"),
                       "current_total", "baseline_total",
                       _ratio_1dp("current_total", "baseline_total").alias("pct"))


def peak_valley(bands: DataFrame, current_year: int = AS_OF.year,
                peak: str = "h18_21", valley: str = "h14_17") -> DataFrame:
    """Evening peak band against the afternoon valley band of the current
    year, for the AVG and MAX rows of every area (one pass over the band
    matrix)."""
    cur = F.col("year") == current_year
    picks = bands.filter(F.col("stat").isin("AVG", "MAX")).groupBy("geo_id", "stat").agg(
        F.max(F.when(cur, F.col(peak))).alias("peak"),
        F.max(F.when(cur, F.col(valley))).alias("valley"))
    return picks.select("geo_id", "stat", "peak", "valley", _ratio_1dp("peak", "valley").alias("pct"))


def band_price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per area, year and
    band, with the exact count. The quantile sketch merges map-side; its
    rank error is at most n / accuracy."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    agg = (valid_prices(prices).filter(F.col("local_time").isNotNull())
           .groupBy("geo_id", year_of("day").alias("year"), time_band("local_time").alias("band"))
           .agg(F.count("price").alias("n"), q.alias("q")))
    return agg.select("geo_id", "year", "band", "n",
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def hourly_price_profile(prices: DataFrame) -> DataFrame:
    """Mean, minimum and maximum price per area, year, series and local
    hour of day (both offsets of the repeated autumn hour in one hour)."""
    hour = F.substring("local_time", 1, 2).try_cast("int")
    agg = (valid_prices(prices).filter(F.col("local_time").isNotNull())
           .groupBy("geo_id", year_of("day").alias("year"), "series", hour.alias("hour"))
           .agg(*_price_stats()))
    return agg.select("geo_id", "year", "series", "hour",
                      mean_half_up("sum", "n").alias("avg_price"),
                      F.col("min").alias("min_price"), F.col("max").alias("max_price"),
                      F.col("n").alias("rows"))


def seasonal_price_profile(prices: DataFrame) -> DataFrame:
    """Mean price per calendar month over all years, per area and series,
    with the number of contributing years. Aggregates per year first, so
    the year count needs no distinct aggregate."""
    per_year = (valid_prices(prices)
                .groupBy("geo_id", "series", month_of("day").alias("month"),
                         year_of("day").alias("year"))
                .agg(exact_sum("price").alias("sum"), F.count("price").alias("n")))
    agg = per_year.groupBy("geo_id", "series", "month").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n"), F.count("year").alias("years"))
    return agg.select("geo_id", "series", "month", mean_half_up("sum", "n").alias("avg_price"),
                      F.col("years").cast("int"), F.col("n").alias("rows"))


def pvpc_spot_spread(prices: DataFrame, tariff: str = SERIES_PVPC,
                     market: str = SERIES_SPOT) -> DataFrame:
    """Daily mean of the regulated tariff against the spot market mean, per
    area, on days that have both."""
    label = fold(F.trim(F.col("series")))
    is_t = label == F.lit(tariff.lower())
    is_m = label == F.lit(market.lower())
    agg = (valid_prices(prices).filter(is_t | is_m).groupBy("geo_id", "day").agg(
        F.sum(F.when(is_t, exact("price"))).alias("ts"), F.count(F.when(is_t, 1)).alias("tn"),
        F.sum(F.when(is_m, exact("price"))).alias("ms"), F.count(F.when(is_m, 1)).alias("mn")))
    agg = agg.filter((F.col("tn") > 0) & (F.col("mn") > 0))
    # spread = ts/tn - ms/mn = (ts*mn - ms*tn) / (tn*mn), rounded exactly.
    num = (F.col("ts") * F.col("mn").cast("decimal(20,0)")
           - F.col("ms") * F.col("tn").cast("decimal(20,0)"))
    den = (F.col("tn") * F.col("mn")).cast("decimal(20,0)")
    return agg.select("geo_id", "day",
                      mean_half_up("ts", "tn").alias("pvpc_avg"),
                      mean_half_up("ms", "mn").alias("spot_avg"),
                      half_up_quotient(num, den).alias("spread"))


def negative_price_hours(prices: DataFrame) -> DataFrame:
    """Number and share of negative prices per area, year and series, with
    the lowest price."""
    agg = (valid_prices(prices)
           .groupBy("geo_id", year_of("day").alias("year"), "series")
           .agg(F.count("price").alias("rows"),
                F.count(F.when(F.col("price") < 0, 1)).alias("negative_rows"),
                F.min("price").alias("min_price")))
    return agg.select("geo_id", "year", "series", "rows", "negative_rows",
                      half_up_quotient(F.col("negative_rows").cast("decimal(20,0)"),
                                       F.col("rows").cast("decimal(20,0)"), 2, factor=100)
                      .alias("pct_negative"),
                      "min_price")


def run_monthly_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return monthly_price_stats(read_table(spark, root, "prices"))


def run_monthly_prices(spark: SparkSession, root: str) -> DataFrame:
    return monthly_prices(read_table(spark, root, "prices"))


def run_monthly_prices_by_series(spark: SparkSession, root: str) -> DataFrame:
    return monthly_prices_by_series(read_table(spark, root, "prices"))


def run_band_prices(spark: SparkSession, root: str) -> DataFrame:
    return band_prices(read_table(spark, root, "prices"))


def run_price_index(spark: SparkSession, root: str) -> DataFrame:
    return price_index(monthly_prices(read_table(spark, root, "prices")))


def run_peak_valley(spark: SparkSession, root: str) -> DataFrame:
    return peak_valley(band_prices(read_table(spark, root, "prices")))


def run_band_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return band_price_quantiles(read_table(spark, root, "prices"))


def run_hourly_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_price_profile(read_table(spark, root, "prices"))


def run_seasonal_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_price_profile(read_table(spark, root, "prices"))


def run_pvpc_spot_spread(spark: SparkSession, root: str) -> DataFrame:
    return pvpc_spot_spread(read_table(spark, root, "prices"))


def run_negative_price_hours(spark: SparkSession, root: str) -> DataFrame:
    return negative_price_hours(read_table(spark, root, "prices"))
