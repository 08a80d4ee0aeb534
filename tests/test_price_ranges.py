"""Range and calendar-month replacement of stored prices by the latest
fetched batch agree with a plain-Python replacement over the same rows."""

import os

import pytest

from gridlens.plans import loads
from gridlens.sources.tables import read_table

COLS = ["geo_id", "day", "local_time", "utc_offset", "series", "price"]


def _rows(df):
    return [tuple(r[c] for c in COLS) for r in df.select(*COLS).collect()]


def _expected(stored, batch, cleared):
    kept = [s + (False,) for s in stored
            if s[0] is None or s[1] is None or not cleared(s[0], s[1])]
    return sorted(kept + [b + (True,) for b in batch], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replace_windows_and_range_match_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored = _rows(read_table(spark, root, "prices"))
    batch = _rows(loads.price_batch(spark, root))
    dated = [b for b in batch if b[0] is not None and b[1] is not None]

    months = {(g, d.year, d.month) for g, d, *_ in dated}
    want = _expected(stored, batch, lambda g, d: (g, d.year, d.month) in months)
    got = sorted((tuple(r) for r in loads.run_replace_windows(spark, root).collect()), key=repr)
    assert got == want

    spans = {}
    for g, d, *_ in dated:
        lo, hi = spans.get(g, (d, d))
        spans[g] = (min(lo, d), max(hi, d))
    want = _expected(stored, batch, lambda g, d: g in spans and spans[g][0] <= d <= spans[g][1])
    got = sorted((tuple(r) for r in loads.run_replace_range(spark, root).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_appended_rows_are_the_batch_with_fresh_ordered_ids(spark, folder):
    import datetime as dt

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stored_top = max((r.id for r in read_table(spark, root, "prices").select("id").collect()
                      if r.id is not None), default=0)
    batch = sorted(_rows(loads.price_batch(spark, root)), key=repr)
    rows = loads.run_append_with_ids(spark, root).collect()
    assert sorted((tuple(r[c] for c in COLS) for r in rows), key=repr) == batch
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and all(i > stored_top for i in ids)
    assert all(r.loaded_date == dt.date(2026, 3, 31) and r.loaded_time == "06:00:00" for r in rows)
    # A later day never gets a smaller id than an earlier day.
    highest, lowest = {}, {}
    for r in rows:
        if r.day is not None:
            highest[r.day] = max(highest.get(r.day, r.id), r.id)
            lowest[r.day] = min(lowest.get(r.day, r.id), r.id)
    days = sorted(highest)
    for earlier, later in zip(days, days[1:]):
        assert highest[earlier] < lowest[later]
