"""The approximate band quantiles keep their rank promise: each reported
price occupies a rank within 1% of the group size from the exact rank,
checked against the sorted prices of every group in plain Python."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridlens.plans import prices as price_jobs
from gridlens.sources.tables import table_path

BAND_STARTS = [("h22_23", "22:00:00"), ("h18_21", "18:00:00"), ("h14_17", "14:00:00"),
               ("h10_13", "10:00:00"), ("h08_09", "08:00:00")]


def _band(t):
    for name, start in BAND_STARTS:
        if t >= start:
            return name
    return "h00_07"


def _groups(root):
    groups = defaultdict(list)
    for r in pq.read_table(table_path(root, "prices")).to_pylist():
        if r["day"] is None or r["price"] is None or r["local_time"] is None:
            continue
        if isinstance(r["price"], float) and math.isnan(r["price"]):
            continue
        groups[(r["geo_id"], r["day"].year, _band(r["local_time"]))].append(r["price"])
    return {k: sorted(v) for k, v in groups.items()}


def _rank_ok(sorted_prices, value, q):
    n = len(sorted_prices)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, p in enumerate(sorted_prices) if p == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_band_quantiles_within_rank_bound(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    groups = _groups(root)
    rows = price_jobs.run_band_price_quantiles(spark, root).collect()
    assert {(r.geo_id, r.year, r.band) for r in rows} == set(groups)
    for r in rows:
        g = groups[(r.geo_id, r.year, r.band)]
        assert r.n == len(g)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(g, v, q), (r.geo_id, r.year, r.band, q, v)
