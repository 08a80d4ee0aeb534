"""Periods of validity against a day by day replay in plain Python."""

import datetime as dt
import re

from gridlens.plans.known_values import known_values
from gridlens.schemas import AUDIT_LOG_SCHEMA, FACT_TABLES
from gridlens.sources.tables import read_facts, read_table

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def cell(text, kind):
    """The value of a logged text, and whether it is one."""
    if text is None or kind == "string":
        return text, True
    if kind == "double":
        return (float(text), True) if NUMBER.fullmatch(text) else (None, False)
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date(), len(text) == 10
    except ValueError:
        return None, False


def replay(tables, audit):
    """(figure, value, known_from, known_to) by rebuilding the tables on each day of a change."""
    out = []
    log = sorted(audit.collect(), key=lambda r: (r.loaded_date, r.loaded_time, r.audit_id))
    for name, spec in FACT_TABLES.items():
        rows, own, kinds = tables[name].collect(), {}, {c: t.typeName() for c, t in spec.business}
        for r in log:
            if r.table_name == name and r.column_name in kinds:
                own.setdefault((r.row_id, r.column_name), []).append(r)
        held = {}
        days = sorted({r.loaded_date for r in rows} | {r.loaded_date for v in own.values() for r in v})
        for day in days:
            now = {}
            for r in rows:
                if r.loaded_date > day:
                    continue
                row = r.asDict()
                for c, kind in kinds.items():
                    later = next((x for x in own.get((r.id, c), ()) if x.loaded_date > day), None)
                    if later is not None:
                        value, good = cell(later.old_value, kind)
                        row[c] = value if good else row[c]
                key = tuple(row[c] for c in spec.natural_key)
                if None not in key:
                    rank = (r.loaded_date, r.loaded_time, r.id)
                    if key not in now or rank > now[key][0]:
                        now[key] = rank, row[spec.measure]
            for key in held.keys() - now.keys():
                out.append((name, key, *held.pop(key), day - dt.timedelta(1)))
            for key, (_, value) in now.items():
                if key in held and held[key][0] != value:
                    out.append((name, key, *held.pop(key), day - dt.timedelta(1)))
                held.setdefault(key, (value, day))
        out += [(name, key, *period, None) for key, period in held.items()]
    return sorted(out, key=repr)


def periods(df):
    out = []
    for r in df.collect():
        own = {"source": r.label, "series": r.label, "country": r.label} | r.asDict()
        key = tuple(own[c] for c in FACT_TABLES[r.table_name].natural_key)
        out.append((r.table_name, key, r.value, r.known_from, r.known_to))
    return sorted(out, key=repr)


def test_periods_match_a_replay_of_every_day(spark, odd):
    tables, audit = read_facts(spark, odd), read_table(spark, odd, "audit_log")
    tables = {n: t.where("geo_id IS NULL OR geo_id % 2 = 0 OR day > '2026-03-01'") if n == "prices" else t
              for n, t in tables.items()}
    assert periods(known_values(tables, audit)) == replay(tables, audit)


def test_corrected_and_reloaded_figures(spark, odd):
    """Made-up rows: a corrected value, a moved day, a reload, and a text that is no number."""
    def day(n, month=3):
        return dt.date(2026, month, n)

    demand = spark.createDataFrame([
        (1, 7, day(1, 1), "a", 5.0, day(1), "06:00:00"), (2, 7, day(1, 1), "a", 8.0, day(9), "06:00:00"),
        (3, 7, day(2, 1), "a", None, day(1), "06:00:00"), (4, 7, day(4, 1), "a", 1.0, day(2), "06:00:00")],
        FACT_TABLES["demand"].schema)
    log = [(1, "value_mwh", "4.0", day(3)), (1, "value_mwh", "4.5", day(3)), (1, "value_mwh", "x", day(5)),
           (4, "day", "2026-01-03", day(6)), (4, "day", "2026-01-04", day(6))]
    audit = spark.createDataFrame([(i, "demand", r, c, v, "", d, "05:00:00") for i, (r, c, v, d)
                                   in enumerate(log)], AUDIT_LOG_SCHEMA)
    tables = {n: t.limit(0) for n, t in read_facts(spark, odd).items()} | {"demand": demand}
    got = periods(known_values(tables, audit))
    assert got == replay(tables, audit)
    assert [(k[1].day, *rest) for _, k, *rest in got] == [
        (1, 4.0, day(1), day(2)), (1, 5.0, day(3), day(8)), (1, 8.0, day(9), None),
        (2, None, day(1), None), (3, 1.0, day(2), day(5)), (4, 1.0, day(6), None)]


def test_figures_are_sorted_once(spark):
    """Laying the versions of a figure over each other needs one sort, which starts with its number.
    The row and its change are made up."""
    day = dt.date(2026, 3, 1)
    tables = {n: spark.createDataFrame([], s.schema) for n, s in FACT_TABLES.items()} | {
        "demand": spark.createDataFrame([(1, 7, day, "a", 5.0, day, "06:00:00")], FACT_TABLES["demand"].schema)}
    audit = spark.createDataFrame([(1, "demand", 1, "value_mwh", "4.0", "5.0", day + dt.timedelta(2), "05:00:00")],
                                  AUDIT_LOG_SCHEMA)
    found = known_values(tables, audit)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [figure#") == plan.count("Sort [") - plan.count("Sort [table_name#") == 1
    assert [(r.value, r.known_from.day, r.known_to and r.known_to.day) for r in found.orderBy("known_from").collect()] == [
        (4.0, 1, 2), (5.0, 3, None)]
