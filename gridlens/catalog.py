"""Catalog of the jobs by name, for the command line.

Every job takes (spark, root), where root holds the tables as Parquet
files, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans import (annual, audit, catch_up, daily, daily_run, exchanges, generation, ingest, known_values,
                            loads, maintenance, price_history, prices, quality, recovery, refresh, report_changes,
                            strict_load, trends)
from gridlens.streaming import silence, stream_load

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    modules = (annual, audit, catch_up, daily, daily_run, exchanges, generation, ingest, known_values,
               loads, maintenance, price_history, prices, quality, recovery, refresh, report_changes,
               silence, stream_load, strict_load, trends)
    out: dict[str, Job] = {}
    for m in modules:
        for attr in dir(m):
            if attr.startswith("run_") and callable(getattr(m, attr)):
                out[attr[len("run_"):]] = getattr(m, attr)
    return dict(sorted(out.items()))
