"""Upkeep jobs on a store over the dirty tables, checked against plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.operators import parts
from gridlens.plans.maintenance import repeating_months, restore_as_of, with_kept
from gridlens.schemas import AUDIT_LOG_SCHEMA, FACT_TABLES
from gridlens.session import new_work_dir
from gridlens.sources.tables import read_facts


def rows_by_id(df, spec):
    return {r.id: tuple(r) for r in df.select(*spec.columns).collect()}


def test_equal_keys_meet_in_one_shuffle(spark):
    """Made-up prices: one key loaded twice in January, none in February, and no key in the last rows."""
    days = [dt.date(2025, 1, 5)] * 3 + [dt.date(2025, 2, 5)] + [None] * 2
    rows = spark.createDataFrame([
        (i, 7, day, "05:00:00" if i != 2 else "06:00:00", "+01:00", "Spot", float(i), dt.date(2025, 3, 1), "06:00:00")
        for i, day in enumerate(days)], FACT_TABLES["prices"].schema)
    assert repeating_months(rows, FACT_TABLES["prices"]) == {"2025-01-01": 3}
    marked = with_kept(rows, FACT_TABLES["prices"], {"2025-01-01": 3})
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert {r.id: (r.kept_id, r.kept_value) for r in marked.collect()} == {
        i: (1, 1.0) if i == 0 else (i, float(i)) for i in range(6)}


@pytest.fixture
def changed(spark, odd):
    """Three stored demand rows and made-up later changes to them."""
    tables = read_facts(spark, odd)
    old, new = dt.date(2026, 3, 1), dt.date(2026, 3, 20)
    schema = FACT_TABLES["demand"].schema
    demand = spark.createDataFrame([
        (1, 7, dt.date(2026, 1, 5), "Now", 5.0, old, "06:00:00"),
        (2, 7, dt.date(2026, 1, 6), "b", 6.0, old, "06:00:00"),
        (3, 7, dt.date(2026, 1, 7), "c", 7.0, new, "06:00:00")], schema)
    log = [("demand", 1, "value_mwh", "1.5e3", old, "05:00:00"),  # undone already on that day
           ("demand", 1, "value_mwh", None, new, "05:00:00"),
           ("demand", 1, "value_mwh", "3.0", new, "07:00:00"),
           ("demand", 1, "series", " Then ", new, "06:00:00"),
           ("demand", 1, "geo_id", "9", new, "06:00:00"),
           ("Demand", 1, "series", "x", new, "06:00:00"),
           ("demand", 2, "value_mwh", "1.25e2", new, "06:00:00"),
           ("demand", 2, "day", "2026-02-30", new, "06:00:00"),
           ("demand", 3, "value_mwh", "1.0", new, "07:00:00")]
    audit = spark.createDataFrame([(i, t, r, c, v, "x", d, at) for i, (t, r, c, v, d, at)
                                   in enumerate(log)], AUDIT_LOG_SCHEMA)
    return tables | {"demand": demand}, audit


def test_a_past_state_undoes_later_changes(spark, changed):
    tables, audit = changed
    work = new_work_dir(spark, "test-restore")
    got = restore_as_of(tables, audit, dt.date(2026, 3, 15), work).orderBy("row_id", "column_name")
    assert [tuple(r)[1:] for r in got.collect()] == [
        (1, "series", " Then ", 1, "restored"), (1, "value_mwh", None, 2, "restored"),
        (2, "day", "2026-02-30", 1, "unreadable"), (2, "value_mwh", "1.25e2", 1, "restored")]
    past = spark.read.parquet(f"{work}/restored/demand").orderBy("id")
    assert [tuple(r)[:5] for r in past.collect()] == [
        (1, 7, dt.date(2026, 1, 5), " Then ", None), (2, 7, dt.date(2026, 1, 6), "b", 125.0)]
    prices = tables["prices"].where(F.col("loaded_date") <= dt.date(2026, 3, 15))
    assert spark.read.parquet(f"{work}/restored/prices").exceptAll(prices).count() == 0


def test_restored_rows_are_written_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 10)
    day = dt.date(2025, 1, 1)
    rows = [(i, 7, day, "Wind", float(i), None, day, "06:00:00") for i in range(100)]
    tables = {n: spark.createDataFrame([], s.schema) for n, s in FACT_TABLES.items()}
    tables["generation"] = spark.createDataFrame(rows, FACT_TABLES["generation"].schema).coalesce(1)
    log = spark.createDataFrame([(1, "generation", 3, "value_mwh", "5.5", "3.0", day + dt.timedelta(1), "06:00:00")],
                                AUDIT_LOG_SCHEMA)
    work = new_work_dir(spark, "test-parts")
    assert restore_as_of(tables, log, day, work).count() == 1
    restored = spark.read.parquet(f"{work}/restored/generation")
    assert len(restored.inputFiles()) > 5
    assert {r.id: r.value_mwh for r in restored.collect()} == {i: 5.5 if i == 3 else float(i) for i in range(100)}
