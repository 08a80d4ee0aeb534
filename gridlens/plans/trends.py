"""Lasting changes of level in the daily series of each area, and estimates for
their missing days.

A series holds one value per calendar day, so each is worked out whole in one
task; the tasks are spread by area and series.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans.daily import daily_panel, daily_spot, demand_days
from gridlens.sources.tables import read_facts, read_table

#: Values that a period, or a series with estimates, needs at least.
MIN_VALUES = 28
#: What one more period must save, as a part of the whole series' squared deviations.
PENALTY = 0.05
#: Series of the daily panel that are completed.
PANEL_SERIES = ("generation_mwh", "renewable_mwh", "demand_mwh", "emissions_t", "balance_mwh", "pvpc_avg", "spot_avg")
#: Half the width of an interval, in mean absolute errors of the series.
WIDTH = 2.2


# -- changes of level ----------------------------------------------------------------

def cut_levels(values: np.ndarray, least: int = MIN_VALUES, penalty: float = PENALTY) -> list[int]:
    """Where the periods of a series start, at the least total cost.

    A period costs its squared deviations from its own mean, as a part of those of
    the whole series, plus the penalty. Of equal costs the one with fewest periods
    counts, then the one with the earliest cuts.
    """
    n, values = len(values), values - values.mean()
    whole = (values ** 2).sum()
    if n < 2 * least or np.ptp(values) == 0:
        return [0]
    values = values / np.sqrt(whole)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    # From the end back: the best way to cut what starts at each place.
    for start in range(n - least, -1, -1):
        end = np.arange(start + least, n + 1)
        own = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = own + penalty + cost[end]
        near = np.flatnonzero(total <= total.min() + 1e-12)
        best = near[np.argmin(periods[end[near]])]
        cost[start], periods[start], following[start] = total[best], periods[end[best]] + 1, end[best]
    cuts = [0]
    while following[cuts[-1]] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def _periods(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day", ignore_index=True)
    cuts = cut_levels(series["value"].to_numpy())
    parts = [series.iloc[a:b] for a, b in zip(cuts, [*cuts[1:], len(series)])]
    means = [float(p["value"].mean()) for p in parts]
    changes = [None, *((100 * (b - a) / abs(a)) if a else None for a, b in zip(means, means[1:]))]
    return pd.DataFrame({
        "geo_id": series["geo_id"].iloc[0], "metric": series["metric"].iloc[0], "period": range(1, len(parts) + 1),
        "first_day": [p["day"].iloc[0] for p in parts], "last_day": [p["day"].iloc[-1] for p in parts],
        "days": [len(p) for p in parts], "mean_value": means, "change_pct": pd.array(changes, "Float64")})


def level_shifts(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Periods of steady level in each area's daily spot price and demand, with the
    change from one to the next."""
    series = (daily_spot(prices).select("geo_id", F.lit("spot").alias("metric"), "day", F.col("spot").alias("value"))
              .unionByName(demand_days(demand).select("geo_id", F.lit("demand").alias("metric"), "day",
                                                      F.col("actual_mwh").alias("value"))))
    return series.where("value IS NOT NULL").groupBy("geo_id", "metric").applyInPandas(
        _periods, "geo_id bigint, metric string, period int, first_day date, last_day date, days bigint, "
                  "mean_value double, change_pct double")


# -- missing days ----------------------------------------------------------------------

def _nearest(values: np.ndarray, step: int) -> np.ndarray:
    """For each day the mean of the nearest known values before and after it that lie
    whole steps away, or the one there is; NaN without any."""
    def back(v: np.ndarray) -> np.ndarray:
        out = np.full(len(v), np.nan)
        for i in range(step, len(v)):
            out[i] = v[i - step] if not np.isnan(v[i - step]) else out[i - step]
        return out
    both = np.stack([back(values), back(values[::-1])[::-1]])
    known = ~np.isnan(both)
    return np.where(known.any(axis=0), np.nansum(both, axis=0) / np.maximum(1, known.sum(axis=0)), np.nan)


def estimate_days(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An estimate for each day from other days alone, and half the width of its interval.

    Two estimates are averaged: from the nearest days, and from the nearest same
    weekdays. The width follows from how far the estimates of other days miss,
    leaving out those that rest on the day itself.
    """
    days, weeks = _nearest(values, 1), _nearest(values, 7)
    guess = np.where(np.isnan(weeks), days, (days + weeks) / 2)
    miss, known = np.abs(guess - values), ~np.isnan(values)
    miss = np.where(known, miss, 0.0)
    total, count = miss.sum(), known.sum()
    width = np.empty(len(values))
    for i in range(len(values)):
        # The next known days on either side, by days and by weeks, use this day's value.
        users = {i}
        for step in (-7, -1, 1, 7):
            j = i + step
            while 0 <= j < len(values) and not known[j]:
                j += step
            if 0 <= j < len(values):
                users.add(j)
        used = [j for j in users if known[j]]
        width[i] = WIDTH * max(0.0, total - miss[used].sum()) / max(1, count - len(used))
    return guess, width


def _complete(series: pd.DataFrame) -> pd.DataFrame:
    series = series.set_index(pd.to_datetime(series["day"])).sort_index()
    known = series["actual"].dropna()
    if len(known) < MIN_VALUES:
        return pd.DataFrame(columns=["geo_id", "metric", "day", "actual", "estimate", "low", "high", "value"])
    known = known.reindex(pd.date_range(known.index[0], known.index[-1]))
    guess, width = estimate_days(known.to_numpy(float))
    return pd.DataFrame({
        "geo_id": series["geo_id"].iloc[0], "metric": series["metric"].iloc[0], "day": known.index.date,
        "actual": known.to_numpy(), "estimate": guess, "low": guess - width, "high": guess + width,
        "value": known.fillna(pd.Series(guess, known.index)).to_numpy()})


def complete_panel(panel: DataFrame) -> DataFrame:
    """Every calendar day of each series of the daily panel, with an estimate and
    interval that also show on known days how well missing ones are filled."""
    series = reduce(DataFrame.unionByName, [
        panel.select("geo_id", F.lit(name).alias("metric"), "day", F.col(name).alias("actual"))
        for name in PANEL_SERIES]).where("actual IS NOT NULL AND NOT isnan(actual)")
    done = series.groupBy("geo_id", "metric").applyInPandas(
        _complete, "geo_id bigint, metric string, day date, actual double, estimate double, low double, "
                   "high double, value double")
    return done.withColumn("actual", F.nanvl("actual", F.lit(None).cast("double")))


def run_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return level_shifts(read_table(spark, root, "prices"), read_table(spark, root, "demand"))


def run_complete_panel(spark: SparkSession, root: str) -> DataFrame:
    return complete_panel(daily_panel(read_facts(spark, root)))
