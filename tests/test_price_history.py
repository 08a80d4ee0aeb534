"""Price spreads, negative spells, level shifts and completed series against plain
Python; all values are made up or read from the test tables."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from gridlens.plans import price_history, trends
from gridlens.plans.daily import daily_panel
from gridlens.schemas import PRICES
from gridlens.sources.tables import read_facts, read_table


def test_percentiles_stay_within_their_rank_bound(spark, odd):
    prices = read_table(spark, odd, "prices")
    days = defaultdict(list)
    for r in prices.collect():
        if None not in (r.day, r.series, r.price) and not math.isnan(r.price):
            days[r.geo_id, r.series, r.day].append(r.price)
    summaries = price_history.summarise_days(prices).cache()
    rows = price_history.price_volatility(summaries).collect()
    assert len(rows) == len(days)
    window = lambda r: sorted(p for k in range(30) for p in days.get((r.geo_id, r.series, r.day - dt.timedelta(k)), []))
    whole = defaultdict(list)
    for (geo, series, _), own in days.items():
        whole[geo, series] += own
    checks = [(r, window(r)) for r in rows[::7]]
    checks += [(r, sorted(whole[r.geo_id, r.series])) for r in price_history.range_percentiles(summaries).collect()]
    for r, own in checks:
        assert (r.n, r.min_price, r.max_price) == (len(own), own[0], own[-1])
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            first, last = np.searchsorted(own, p, "left") + 1, np.searchsorted(own, p, "right")
            want = math.ceil(round(q * r.n, 9))
            assert last >= first and first - 0.01 * r.n <= want <= last + 0.01 * r.n


def test_negative_spells_cross_midnight_and_clock_changes(spark):
    night, loaded = dt.date(2024, 10, 27), dt.date(2024, 10, 28)
    hours = [(dt.date(2024, 10, 26), "23:00:00", "+02:00", -1.0)]
    hours += [(night, f"{h:02d}:00:00", "+02:00", -2.0) for h in range(3)]
    hours += [(night, "02:00:00", "+01:00", -3.0), (night, "03:00:00", "+01:00", 0.0), (night, "04:00:00", "+01:00", -4.0),
              (night, "06:00:00", "+01:00", -5.0), (night, None, "+01:00", -9.0)]
    rows = [(i, 7, d, t, o, "PVPC", p, loaded, "06:00:00") for i, (d, t, o, p) in enumerate(hours)]
    # The hour from 6 was loaded again without a price; Spot is quarter-hourly.
    rows.append((99, 7, night, "06:00:00", "+01:00", "PVPC", None, loaded, "07:00:00"))
    rows += [(200 + i, 7, night, f"12:{m}:00", "+01:00", "Spot", -1.0, loaded, "06:00:00") for i, m in enumerate(["00", "15", "45"])]
    got = price_history.negative_price_runs(spark.createDataFrame(rows, PRICES.schema)).collect()
    utc = lambda d, h, m=0: dt.datetime(2024, 10, d, h, m)
    assert sorted((r.series, r.started_at, r.ended_at, r.slots, r.minutes, r.min_price, r.mean_price) for r in got) == [
        ("PVPC", utc(26, 21), utc(27, 2), 5, 300, -3.0, -2.0), ("PVPC", utc(27, 3), utc(27, 4), 1, 60, -4.0, -4.0),
        ("Spot", utc(27, 11), utc(27, 11, 30), 2, 30, -1.0, -1.0), ("Spot", utc(27, 11, 45), utc(27, 12), 1, 15, -1.0, -1.0)]


def test_cuts_have_the_least_cost():
    rng = random.Random(3)
    for _ in range(30):
        values = np.array([rng.choice([0, 0, 5]) * (i // 5) + rng.random() for i in range(17)])
        cost = lambda cuts: (sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(cuts, [*cuts[1:], 17]))
                             / ((values - values.mean()) ** 2).sum() + 0.05 * len(cuts))
        ways = [[0, *c] for k in range(5) for c in itertools.combinations(range(3, 15), k)
                if all(b - a >= 3 for a, b in zip([0, *c], [*c, 17]))]
        best = min(ways, key=lambda c: (round(cost(c), 12), len(c), c))
        assert trends.cut_levels(values, least=3) == best == trends.cut_levels(values * 1000, least=3)
    assert trends.cut_levels(np.full(100, 0.1)) == [0]
    assert trends.cut_levels(np.repeat([1.0, 9.0, 1.0], 40)) == [0, 40, 80]


def test_level_shifts_cover_each_series(spark, odd):
    rows = trends.level_shifts(read_table(spark, odd, "prices"), read_table(spark, odd, "demand")).collect()
    assert {r.metric for r in rows} == {"spot", "demand"}
    for r in rows:
        assert r.days >= 28 and r.first_day <= r.last_day and (r.change_pct is None) == (r.period == 1)


def test_completed_series_meet_their_quality(spark, odd):
    rows = trends.complete_panel(daily_panel(read_facts(spark, odd))).collect()
    series = defaultdict(dict)
    for r in rows:
        assert r.low <= r.estimate <= r.high and r.value == (r.estimate if r.actual is None else r.actual)
        series[r.metric, r.geo_id][r.day] = r
    week, errors, inside = dt.timedelta(7), defaultdict(lambda: [0.0, 0.0]), defaultdict(list)
    for (metric, _), days in series.items():
        assert len(days) == (max(days) - min(days)).days + 1
        for day, r in days.items():
            naive = [days[d].actual for d in (day - week, day + week) if d in days and days[d].actual is not None]
            if r.actual is not None:
                inside[metric].append(r.low <= r.actual <= r.high)
                if naive:
                    errors[metric][0] += abs(r.estimate - r.actual)
                    errors[metric][1] += abs(naive[0] - r.actual)
    assert set(inside) == set(trends.PANEL_SERIES)
    for metric in inside:
        assert 0.8 <= np.mean(inside[metric]) <= 0.98, (metric, np.mean(inside[metric]))
        assert errors[metric][0] <= errors[metric][1], metric


@pytest.mark.parametrize("gap", [(), (4, 5, 11, 12, 18)])
def test_an_estimate_rests_on_other_days(gap):
    values = np.random.default_rng(1).normal(size=40) * 9
    values[list(gap)] = np.nan
    before = trends.estimate_days(values)
    for i in range(40):
        changed = values.copy()
        changed[i] = 1000
        if not np.isnan(values[i]):
            after = trends.estimate_days(changed)
            assert np.isclose([b[i] for b in before], [a[i] for a in after]).all()
