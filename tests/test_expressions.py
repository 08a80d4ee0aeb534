import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions.expressions import (capitalize_first, display_amount, exact_pct,
                                             mean_half_up, plain_number_text, time_band)


def test_plain_number_text_round_trips_without_exponent(spark):
    values = [7850.558, 12345678.9, 12345678.8, 1e-5, 7850.0, 1.23e20, 0.1 + 0.2, -2.5e-7,
              100.0, 1e7, -0.5, 123456789012.25]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    rows = df.select("x", plain_number_text("x").alias("t")).collect()
    for r in rows:
        if r.x is None:
            assert r.t is None
            continue
        assert "E" not in r.t and "e" not in r.t, r.t
        assert float(r.t) == r.x, (r.x, r.t)
    texts = {r.x: r.t for r in rows if r.x is not None}
    assert texts[12345678.9] == "12345678.9"
    assert texts[1e-5] == "0.00001"
    assert texts[12345678.9] != texts[12345678.8]


def test_mean_half_up_breaks_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 74.42), (1, 74.43), (2, -74.42), (2, -74.43), (3, 1.005)],
                               "g int, v double")
    out = dict(df.groupBy("g").agg(mean_half_up(F.sum(F.col("v").cast("decimal(38,12)")),
                                                F.count("v")).alias("m")).collect())
    assert out == {1: 74.43, 2: -74.43, 3: 1.01}


def test_exact_pct_is_null_on_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 0.0), (1.0, None), (2.0, 3.0)], "a double, b double")
    got = [r.p for r in df.select(exact_pct("a", "b").alias("p")).collect()]
    assert got == [33.33, None, None, 66.67]


def test_capitalize_first_only_first_letter(spark):
    df = spark.createDataFrame([("reino UNIDO",), ("FRANCIA",), ("portugal",), ("ñandú",), (None,)],
                               "s string")
    got = [r.c for r in df.select(capitalize_first("s").alias("c")).collect()]
    assert got == ["Reino unido", "Francia", "Portugal", "Ñandú", None]


def test_time_band_is_half_open(spark):
    times = ["00:00:00", "07:59:30", "08:00:00", "09:59:59", "10:00:00", "17:45:00",
             "18:00:00", "21:59:59", "22:00:00", "23:45:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r.b for r in df.select(time_band("t").alias("b")).collect()]
    assert got == ["h00_07", "h00_07", "h08_09", "h08_09", "h10_13", "h14_17",
                   "h18_21", "h18_21", "h22_23", "h22_23", None]


def test_display_amount(spark):
    df = spark.createDataFrame([(-255503026.61,), (0.0,), (1000.5,), (None,)], "x double")
    got = [r.t for r in df.select(display_amount("x").alias("t")).collect()]
    assert got == ["-255,503,026.61", "0.00", "1,000.50", "—"]
