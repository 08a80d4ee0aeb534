import datetime as dt
import os
import tempfile
import urllib.parse

from pyspark.sql import functions as F

from gridlens.operators import ingest
from gridlens.schemas import API_RESPONSES_SCHEMA
from gridlens.sources import api
from gridlens.sources.tables import read_table


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_request_url_names_area_for_daily_datasets_only():
    url = api.request_url("https://example.test/datos/", "generation", 8741,
                          d("2024-01-01"), d("2024-12-31"), geo_limit="peninsular")
    path, query = url.split("?")
    assert path == "https://example.test/datos/generacion/estructura-generacion"
    assert dict(urllib.parse.parse_qsl(query)) == {
        "start_date": "2024-01-01T00:00", "end_date": "2024-12-31T23:59",
        "time_trunc": "day", "geo_limit": "peninsular", "geo_ids": "8741"}
    q = dict(urllib.parse.parse_qsl(api.request_url(
        "https://example.test/datos", "prices", 8741, d("2024-02-01"), d("2024-02-29")).split("?")[1]))
    assert q == {"start_date": "2024-02-01T00:00", "end_date": "2024-02-29T23:59", "time_trunc": "hour"}


def test_response_id_is_stable_and_non_negative():
    a = api.response_id("prices", 1, d("2024-01-01"), d("2024-01-31"), ts("2024-02-01T06:00:00+00:00"))
    b = api.response_id("prices", 1, d("2024-01-01"), d("2024-01-31"), ts("2024-02-01T06:00:00+00:00"))
    c = api.response_id("prices", 2, d("2024-01-01"), d("2024-01-31"), ts("2024-02-01T06:00:00+00:00"))
    assert a == b and a != c and 0 <= a < 2 ** 63


def _doc(title, points):
    # Made-up API document for the test.
    vals = ",".join(f'{{"value":{v},"datetime":"{t}"}}' for t, v in points)
    return f'{{"included":[{{"attributes":{{"title":"{title}","values":[{vals}]}}}}]}}'


def _landing(spark):
    rows = [
        # an early fetch of a window, replaced by a later one
        (1, "demand", 7, d("2024-01-01"), d("2024-12-31"), ts("2025-01-01 06:00:00"), 200,
         _doc("Demanda", [("2024-01-01T00:00:00.000+01:00", 1.5)])),
        (2, "demand", 7, d("2024-01-01"), d("2024-12-31"), ts("2025-01-02 06:00:00"), 200,
         _doc("Demanda", [("2024-01-01T00:00:00.000+01:00", 2.5),
                          ("2024-01-02T00:00:00.000+01:00", 3.0)])),
        # a failed fetch, never mirrored
        (3, "demand", 8, d("2024-01-01"), d("2024-12-31"), ts("2025-01-01 06:00:00"), 500, "oops"),
        # a multi-line document and an accented label
        (4, "generation", 7, d("2024-01-01"), d("2024-12-31"), ts("2025-01-01 06:00:00"), 200,
         _doc("Eólica", [("2024-03-31T00:00:00.000+02:00", 10.25)]).replace(",", ",\n")),
    ]
    return spark.createDataFrame(rows, API_RESPONSES_SCHEMA)


def test_mirror_round_trip_keeps_latest_successful_document(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="mirror-"), "m")
    landing = _landing(spark)
    api.write_mirror(landing, base)
    got = {(r.dataset, r.geo_id, r.window_start, r.window_end): r.body
           for r in api.read_mirror(spark, base).collect()}
    rows = {r.response_id: r for r in landing.collect()}
    assert got == {
        ("demand", 7, d("2024-01-01"), d("2024-12-31")): rows[2].body,
        ("generation", 7, d("2024-01-01"), d("2024-12-31")): rows[4].body,
    }


def test_fetch_windows_reads_each_distinct_window_once(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="mirror-"), "m")
    landing = _landing(spark)
    api.write_mirror(landing, base)
    plan = spark.createDataFrame(
        [("demand", 7, d("2024-01-01"), d("2024-12-31")),
         ("demand", 8, d("2024-01-01"), d("2024-12-31")),
         ("generation", 7, d("2024-01-01"), d("2024-12-31")),
         ("generation", 7, d("2024-01-01"), d("2024-12-31"))],
        "dataset string, geo_id bigint, window_start date, window_end date")
    fetched = api.fetch_windows(spark, plan, base_url=f"file://{base}")
    assert fetched.count() == 3
    got = {(r.dataset, r.geo_id): (r.status, r.body) for r in fetched.collect()}
    rows = {r.response_id: r for r in landing.collect()}
    assert got == {("demand", 7): (200, rows[2].body), ("demand", 8): (404, None),
                   ("generation", 7): (200, rows[4].body)}
    # The fetched rows go through the document check like landed ones.
    checked = {(r.dataset, r.geo_id): r.reason
               for r in ingest.check_responses(ingest.parse_responses(fetched)).collect()}
    assert checked == {("demand", 7): None, ("demand", 8): "status", ("generation", 7): None}
    demand = ingest.flatten(ingest.parse_responses(fetched), "demand")
    assert sorted((r.day, r.value_mwh) for r in demand.collect()) == [
        (d("2024-01-01"), 2.5), (d("2024-01-02"), 3.0)]


def test_mirror_of_landing_table_keeps_latest_document_of_each_window(spark, sf001):
    landing = read_table(spark, sf001, "api_responses")
    parsed = ingest.parse_responses(landing)
    ok = ingest.check_responses(parsed).filter(F.col("reason").isNull()).select("response_id")
    # Brute force: the latest successful fetch of each window, by fetch time.
    rows = [r for r in landing.join(ok, "response_id").collect()]
    latest = {}
    for r in rows:
        k = (r.dataset, r.geo_id, r.window_start, r.window_end)
        if k not in latest or (r.fetched_at, r.response_id) > (latest[k].fetched_at, latest[k].response_id):
            latest[k] = r
    base = os.path.join(tempfile.mkdtemp(prefix="mirror-"), "m")
    api.write_mirror(landing.join(ok, "response_id"), base)
    got = {(r.dataset, r.geo_id, r.window_start, r.window_end): r.body
           for r in api.read_mirror(spark, base).collect()}
    assert got == {k: r.body for k, r in latest.items()}
