"""The demand forecast looks at earlier days alone and beats repeating the last same weekday."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.plans.daily import demand_days, demand_forecast
from gridlens.sources.tables import read_table


def naive(history, day):
    same = [d for d in history if d < day and d.weekday() == day.weekday()]
    return history[max(same or [d for d in history if d < day])]


def by_area(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.geo_id, {})[r.day] = r
    return out


def test_forecast_is_better_than_the_last_same_weekday(spark, sf001, odd):
    for root in (sf001, odd):
        demand = read_table(spark, root, "demand")
        actual = {g: {d: r.actual_mwh for d, r in days.items()}
                  for g, days in by_area(demand_days(demand)).items()}
        got = by_area(demand_forecast(demand))
        own = plain = 0.0
        for area, days in actual.items():
            wanted = sorted(days)[28:] + [max(days) + dt.timedelta(days=1)] * (len(days) >= 28)
            assert sorted(got.get(area, {})) == wanted
            for day in wanted:
                assert 0 <= got[area][day].forecast_mwh < float("inf")
                if day in days:
                    own += abs(got[area][day].forecast_mwh - days[day])
                    plain += abs(naive(days, day) - days[day])
        assert own <= plain


def test_later_days_do_not_change_a_forecast(spark, sf001):
    demand = read_table(spark, sf001, "demand")
    cut = demand.agg(F.date_sub(F.max("day"), 60)).first()[0]
    full, part = by_area(demand_forecast(demand)), by_area(demand_forecast(demand.where(F.col("day") < cut)))
    assert part
    for area, days in part.items():
        for day, r in days.items():
            if day in full[area]:
                assert r.forecast_mwh == full[area][day].forecast_mwh


def test_only_the_last_loaded_row_of_a_series_counts(spark):
    day, old, new = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    rows = [(1, 7, day, "a", 5.0, new, "06:00:00"), (2, 7, day, "a", 9.0, old, "07:00:00"),
            (3, 7, day, None, 1.0, old, "06:00:00"), (4, 7, day, None, 2.0, old, "06:00:00"),
            (5, 7, None, "a", 8.0, new, "06:00:00"), (6, 8, day, "a", None, new, "06:00:00")]
    demand = spark.createDataFrame(rows, "id long, geo_id long, day date, series string, "
                                         "value_mwh double, loaded_date date, loaded_time string")
    assert [tuple(r) for r in demand_days(demand).collect()] == [(7, day, 7.0)]
    assert demand_forecast(demand).count() == demand_forecast(demand.limit(0)).count() == 0
