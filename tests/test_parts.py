import datetime as dt

from gridlens.operators import parts
from gridlens.plans.quality import duplicate_key_counts, price_slot_completeness
from gridlens.schemas import FACT_TABLES, PRICES

DAY = dt.date(2025, 1, 1)


def _prices(spark):
    rows = [(i, i % 50, DAY, f"{i // 50 % 24:02}:00:00", "+01:00", "Spot", 1.0, DAY, "06:00:00") for i in range(1300)]
    return spark.createDataFrame(rows, PRICES.schema)


def _parts_of(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [int(line.split(", ")[-1]) for line in plan.splitlines() if "RepartitionByExpression" in line]


def test_slots_of_a_day_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 100)
    found = price_slot_completeness(_prices(spark))
    assert _parts_of(found) == [14]
    assert sorted((r.geo_id, r.slots, r.extra_rows) for r in found.collect()) == [
        (i, 24, 2) for i in range(50)]


def test_keys_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 100)
    tables = {n: spark.createDataFrame([], s.schema) for n, s in FACT_TABLES.items()} | {"prices": _prices(spark)}
    found = duplicate_key_counts(tables)
    assert 14 in _parts_of(found)
    assert [tuple(r)[1:] for r in found.collect() if r.table_name == "prices"] == [(1200, 100, 100)]


def test_small_tables_are_not_counted_in_one_task(spark):
    tables = {n: spark.createDataFrame([], s.schema) for n, s in FACT_TABLES.items()} | {"prices": _prices(spark)}
    found = duplicate_key_counts(tables)
    assert _parts_of(found) == [2] * 5
    assert sorted(tuple(r) for r in found.collect() if r.table_name != "prices") == [
        (n, 0, 0, 0) for n in sorted(FACT_TABLES) if n != "prices"]
