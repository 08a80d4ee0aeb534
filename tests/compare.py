"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from gridlens.sources.tables import table_path

TABLES = ("api_responses", "generation", "demand", "emissions", "prices", "exchanges",
          "audit_log", "generation_updates", "demand_updates", "emissions_updates",
          "prices_updates", "exchanges_updates")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = table_path(root, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def assert_same_rows(spark_df, cols, expected, rel=1e-9):
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (c, g, e)
            else:
                assert a == b, (c, g, e)
