"""Document checks and flattening on small documents built here; every body
below is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import ingest
from gridlens.schemas import API_RESPONSES_SCHEMA, MAX_LABEL_LENGTH
from gridlens.session import new_work_dir

T0 = dt.datetime(2026, 4, 1, 5, 0, 0)
D = dt.date(2024, 10, 27)


def _pt(datetime, value=1.0):
    return '{"datetime":"%s","value":%s}' % (datetime, value)


def _doc(title, points):
    return '{"included":[{"attributes":{"title":%s,"values":[%s]}}]}' % (title, ",".join(points))


ROWS = [
    (1, "prices", 7, D, D, T0, 500, '{"errors":[]}'),
    (2, "prices", 7, D, D, T0, 200, "   "),
    (3, "prices", 7, D, D, T0, 200, '{"included":[{"attri'),
    (4, "prices", 7, D, D, T0, 200, _doc('"PVPC"', ['{"value":1.0}'])),
    (5, "prices", 7, D, D, T0, 200, _doc("null", [_pt("2024-10-27T00:00:00.000+02:00")])),
    (6, "prices", 7, D, D, T0, 200, '{"included":[]}'),
    (7, "prices", 7, D, D, T0, 200, '{"data":{}}'),
    (8, "prices", 7, D, D, T0, 200, '{"included":[{"attributes":{"title":"PVPC","values":null}}]}'),
    (9, "prices", 7, D, D, T0, 200, _doc('"PVPC"', [_pt("2024-10-27T02:00:00.000+02:00", 10.5),
                                                   _pt("2024-10-27T02:00:00.000+01:00", "null"),
                                                   _pt("2024-10-27T00:00:00.000+02:00", 3)])),
    (9, "prices", 7, D, D, T0, 200, _doc('"PVPC"', [_pt("2024-10-27T02:00:00.000+02:00", 10.5),
                                                   _pt("2024-10-27T02:00:00.000+01:00", "null"),
                                                   _pt("2024-10-27T00:00:00.000+02:00", 3)])),
    (10, "prices", 7, D, D, T0, 200, _doc('"PVPC"', [_pt("2024-10-27 00:00:00")])),
    (11, "exchanges", 7, D, D, T0, 200,
     '{"included":[{"attributes":{"title":"FRANCIA","content":[{"attributes":{"title":"Exportaci\\u00f3n",'
     '"values":[{"datetime":"2024-01-01T00:00:00.000+01:00","value":-5.5}]}}]}},'
     '{"attributes":{"title":"reino UNIDO"}}]}'),
    (12, "exchanges", 7, D, D, T0, 200,
     '{"included":[{"attributes":{"title":"Portugal","content":[{"attributes":{"title":null,"values":[]}}]}}]}'),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, API_RESPONSES_SCHEMA)


def test_reasons_and_points(spark):
    parsed = ingest.parse_responses(_raw(spark))
    got = {r.response_id: (r.reason, r.points) for r in ingest.check_responses(parsed).collect()}
    assert got == {
        1: ("status", None), 2: ("blank", None), 3: ("json", None), 4: ("shape", None),
        5: ("shape", None), 6: (None, 0), 7: (None, 0), 8: (None, 0), 9: (None, 3),
        10: ("shape", None), 11: (None, 1), 12: ("shape", None),
    }


def test_repeated_autumn_hour_gives_two_rows_and_local_day(spark):
    parsed = ingest.parse_responses(_raw(spark))
    rows = ingest.flatten(parsed, "prices").collect()
    assert sorted((r.day, r.local_time, r.utc_offset, r.price) for r in rows) == [
        (D, "00:00:00", "+02:00", 3.0),
        (D, "02:00:00", "+01:00", None),
        (D, "02:00:00", "+02:00", 10.5),
    ]


def test_exchange_country_capitalised_and_escapes_decoded(spark):
    parsed = ingest.parse_responses(_raw(spark))
    rows = ingest.flatten(parsed, "exchanges").collect()
    assert [(r.country, r.flow, r.day, r.value_mwh) for r in rows] == [
        ("Francia", "Exportación", dt.date(2024, 1, 1), -5.5)]


def test_conform_counts_each_broken_rule(spark):
    """One point breaks each rule: a label too long, no such day, hour or offset."""
    good = "2024-10-27T00:00:00.000+02:00"
    bodies = [_doc('"%s"' % ("x" * (MAX_LABEL_LENGTH + 1)), [_pt(good)]),
              _doc('"PVPC"', [_pt(good), _pt("2024-02-30T00:00:00.000+01:00"),
                              _pt("2024-10-27T24:00:00.000+02:00")])]
    rows = [(i, "prices", 7, D, D, T0, 200, body) for i, body in enumerate(bodies)]
    points = ingest.flat_points(ingest.parse_responses(spark.createDataFrame(rows, API_RESPONSES_SCHEMA)))
    # The document check lets no other offset through, so one is broken here.
    broken = points.where("day = '2024-10-27' AND local_time = '00:00:00' AND label = 'PVPC'").withColumn(
        "utc_offset", F.lit("+2:00"))
    got = {(r.dataset, r.reason): r.points
           for r in ingest.conform_summary(points.unionByName(broken)).collect()}
    assert got == {("prices", None): 1, ("prices", "label"): 1, ("prices", "day"): 1,
                   ("prices", "time"): 1, ("prices", "offset"): 1}


def test_only_one_strict_json_value_is_valid(spark):
    bodies = {
        '{"included":[]} trailing': "json", "{'included':[]}": "json", '{"included":NaN}': "json",
        "[] []": "json", "{},{}": "json", "[]": None, "123": None, ' {"included": []} ': None,
        _doc('"PVPC"', [_pt("2024-10-27T00:00:00.000+02:00", '"12.5"')]): None,
        '{"a":1,"a":2,"included":[]}': None, "{}] junk": "json", '{"included":5}': "shape",
        '{"included":[{"attributes":{"title":"PVPC","values":5}}]}': "shape",
        '{"included":[{"attributes":{"title":"PVPC"}}]}': None,
    }
    rows = [(i, "prices", 7, D, D, T0, 200, body) for i, body in enumerate(bodies)]
    parsed = ingest.parse_responses(spark.createDataFrame(rows, API_RESPONSES_SCHEMA))
    got = {r.response_id: r.reason for r in parsed.collect()}
    assert got == dict(enumerate(bodies.values()))
    assert [r.price for r in ingest.flatten(parsed, "prices").collect()] == [12.5]


def test_a_very_large_body_is_valid(spark):
    """20 MB of white space before the end of a document."""
    raw = spark.range(1).select(
        F.col("id").alias("response_id"), F.lit("prices").alias("dataset"), F.lit(7).cast("long").alias("geo_id"),
        F.lit(D).alias("window_start"), F.lit(D).alias("window_end"), F.lit(T0).alias("fetched_at"),
        F.lit(200).alias("status"),
        F.concat(F.lit('{"included":['), F.repeat(F.lit(" "), F.col("id").cast("int") + 20_000_000), F.lit("]}")).alias("body"))
    assert ingest.parse_responses(raw).select("reason", "points").first() == (None, 0)


def test_copies_in_files_are_dropped_without_shuffling_bodies(spark):
    path = new_work_dir(spark, "test-copies")
    _raw(spark).repartition(3).write.parquet(path)
    parsed = ingest.parse_responses(spark.read.schema(API_RESPONSES_SCHEMA).parquet(path))
    ids = sorted(r.response_id for r in parsed.select("response_id").collect())
    assert ids == sorted({r[0] for r in ROWS})
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("body" in line for line in exchanges)
    assert "body" not in plan.split("Exchange hashpartitioning", 1)[1]


def test_flattening_parses_each_body_once(spark):
    """Other parses in the plan serve only bodies that the first one leaves in doubt."""
    parsed = ingest.parse_responses(spark.createDataFrame([], API_RESPONSES_SCHEMA))
    plan = ingest.flatten(parsed, "prices")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"mark":%d}') == 1
