"""Published results are those of the single reports, and a price reload is
compared value by value."""

import pytest

from gridlens.catalog import jobs
from gridlens.operators import load as L
from gridlens.operators.ingest import parse_responses
from gridlens.plans.prices import band_prices
from gridlens.schemas import PRICES
from gridlens.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_reload_lists_values_that_differ(spark, request, folder):
    root = request.getfixturevalue(folder)
    key = list(PRICES.natural_key)
    stored = read_table(spark, root, "prices")
    fetched = {}
    parsed = parse_responses(read_table(spark, root, "api_responses"))
    for r in L.dataset_batch(L.latest_points(parsed), "prices").collect():
        fetched.setdefault(tuple(r[c] for c in key), []).append(r.price)
    want = []
    for r in stored.collect():
        k = tuple(r[c] for c in key)
        if None not in k and k in fetched:
            new = max((v for v in fetched[k] if v is not None), default=None)
            if new != r.price:
                want.append((r.id, *k, r.price, new))
    assert rows(jobs()["audit_price_reload"](spark, root)) == sorted(want, key=repr)


def test_band_prices_can_keep_series_apart(spark, odd):
    prices = read_table(spark, odd, "prices").where("series IS NOT NULL")
    apart = band_prices(prices, by=("series",))
    names = [r.series for r in prices.select("series").distinct().collect()]
    for name in names:
        alone = band_prices(prices.where(prices["series"] == name))
        assert rows(apart.where(apart["series"] == name).drop("series")) == rows(alone)
