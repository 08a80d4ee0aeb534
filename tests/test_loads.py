import datetime as dt
import os

import pytest

from gridlens.operators import load as L
from gridlens.schemas import FACT_TABLES
from gridlens.session import new_work_dir
from gridlens.sources.tables import read_table


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _business(store):
    out = {}
    for name, spec in FACT_TABLES.items():
        rows = store.read(name).select("geo_id", *spec.business_names).collect()
        out[name] = sorted(tuple(r) for r in rows)
    return out


def test_number_rows_distinct_above_base_and_monotone_in_day(spark):
    work = new_work_dir(spark, "test-ids")
    rows = [(i, dt.date(2025, 1, 1) + dt.timedelta(days=(i * 7) % 13)) for i in range(2000)]
    src = spark.createDataFrame(rows, "k int, day date").repartition(5)
    staged = L.stage(src, f"{work}/in")
    got = L.number_rows(staged, "day", 1000).collect()
    ids = [r.id for r in got]
    assert len(ids) == 2000 and len(set(ids)) == 2000 and min(ids) == 1001
    by_day = sorted((r.day, r.id) for r in got)
    for (d1, i1), (d2, i2) in zip(by_day, by_day[1:]):
        if d2 > d1:
            assert i2 > i1


def test_numbered_rows_are_merged_rather_than_broadcast(spark):
    """A packed file of many rows looks small, and the driver can't hold them all."""
    src = spark.range(100).selectExpr("id AS k", "date_add(DATE'2025-01-01', CAST(id % 9 AS int)) AS day")
    staged = L.stage(src, f"{new_work_dir(spark, 'test-merged')}/in")
    plan = L.number_rows(staged, "day", 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_replace_days_matches_brute_force(spark):
    d = lambda n: dt.date(2025, 1, n)
    stored = [(1, d(1), 1.0), (1, d(2), 2.0), (1, d(5), 5.0), (1, None, 9.0), (2, d(3), 3.0)]
    batch = [(1, d(2), 20.0), (1, d(4), 40.0)]
    s = spark.createDataFrame(stored, "geo_id bigint, day date, v double")
    b = spark.createDataFrame(batch, "geo_id bigint, day date, v double")
    order = lambda t: (t[0], str(t[1]), t[2])
    got = sorted((tuple(r) for r in L.replace_days(s, b, L.range_days(b), ["geo_id", "day", "v"]).collect()),
                 key=order)
    lo, hi = d(2), d(4)
    kept = [(g, x, v, False) for g, x, v in stored if g != 1 or x is None or not lo <= x <= hi]
    assert got == sorted(kept + [(g, x, v, True) for g, x, v in batch], key=order)
    months = L.replace_days(s, b, L.month_days(b), ["geo_id", "day", "v"]).collect()
    assert [tuple(r) for r in months if r[0] == 1 and not r[3]] == [(1, None, 9.0, False)]


def _document(number, area, day, value, fetched="2026-03-31 06:00:00"):
    # Made-up API document for the test.
    body = ('{"included":[{"attributes":{"title":"Demanda","values":[{"value":%s,'
            '"datetime":"%sT00:00:00.000+01:00"}]}}]}' % (value, day))
    d = dt.date.fromisoformat(day)
    return (number, "demand", area, d, d, dt.datetime.fromisoformat(fetched), 200, body)
