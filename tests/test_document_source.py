"""The API as a data source, read from a small mirror; its documents are made up."""

import datetime as dt

import pytest

from gridlens.plans.catch_up import within_periods
from gridlens.schemas import API_RESPONSES_SCHEMA
from gridlens.session import new_work_dir
from gridlens.sources.api import write_mirror
from gridlens.sources.document_source import periods, register

D = dt.date
WINDOWS = [("demand", 7, D(2024, 3, 1), D(2024, 12, 31)), ("demand", 7, D(2025, 1, 1), D(2025, 1, 2)),
           ("demand", 8, D(2025, 1, 1), D(2025, 1, 2)), ("demand", 7, D(2025, 1, 1), D(2025, 1, 1)),
           ("demand", 7, D(2025, 1, 2), D(2025, 1, 2))]


@pytest.fixture(scope="module")
def mirror(spark):
    register(spark)
    path = new_work_dir(spark, "test-source-mirror")
    rows = [(i, *w, dt.datetime(2026, 1, 1), 200, '{"included":[]}\n%d' % i) for i, w in enumerate(WINDOWS)]
    write_mirror(spark.createDataFrame(rows, API_RESPONSES_SCHEMA), path)
    return path


def read(spark, mirror, **options):
    return spark.read.format("grid_documents").options(
        url=mirror, areas="7,8", datasets="demand", start="2024-03-01", end="2025-01-02", **options).load()


def test_each_window_is_one_partition_and_filters_reach_the_plan(spark, mirror):
    every = read(spark, mirror)
    assert every.schema == API_RESPONSES_SCHEMA and every.rdd.getNumPartitions() == 4
    got = {(r.geo_id, r.window_start): (r.status, r.body) for r in every.collect()}
    assert got == {(7, D(2024, 3, 1)): (200, '{"included":[]}\n0'), (7, D(2025, 1, 1)): (200, '{"included":[]}\n1'),
                   (8, D(2025, 1, 1)): (200, '{"included":[]}\n2'), (8, D(2024, 3, 1)): (404, None)}
    some = read(spark, mirror).where("geo_id = 7 AND window_start >= '2025-01-01' AND status = 200")
    assert some.rdd.getNumPartitions() == 1
    assert [r.body for r in some.collect()] == ['{"included":[]}\n1']


def test_a_restarted_stream_requests_no_day_twice(spark, mirror):
    work = new_work_dir(spark, "test-source-stream")

    def run(end):
        stream = spark.readStream.format("grid_documents").options(
            url=mirror, areas="7", datasets="demand", start="2025-01-01", end=end).load()
        (stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/progress")
         .trigger(availableNow=True).start(f"{work}/landing").awaitTermination())
        return sorted((r.window_start.day, r.window_end.day, r.status)
                      for r in spark.read.parquet(f"{work}/landing").collect())

    assert run("2025-01-01") == [(1, 1, 200)]
    assert run("2025-01-03") == [(1, 1, 200), (2, 2, 200), (3, 3, 404)]


def test_missing_options_are_named(spark, mirror):
    with pytest.raises(Exception, match="areas and start"):
        spark.read.format("grid_documents").load().collect()


def test_windows_end_with_their_calendar_period(spark):
    """The plan in Python and the one on a DataFrame agree."""
    first, last = D(2023, 11, 30), D(2025, 2, 3)
    windows = spark.createDataFrame([("demand", 7, first, last), ("prices", 7, first, last)],
                                    "dataset string, geo_id long, window_start date, window_end date")
    got = sorted((r[0], r[2], r[3]) for r in within_periods(windows).collect())
    assert got == ([("demand", *p) for p in periods("year", first, last)]
                   + [("prices", *p) for p in periods("month", first, last)])
    assert len(got) == 3 + 16
