"""The API as a Spark data source, for batch and streaming reads.

    register(spark)
    spark.read.format("grid_documents").options(areas="8741", start="2024-01-01").load()

Rows have the layout of the landing table. A batch read requests one calendar
year, or month of prices, per partition; filters on the dataset, the area and
the window reach the plan, so what they exclude is never requested. A streaming
read requests one day per partition. Its offset is the last day requested, so a
restarted stream requests no day twice.

Options: areas (ids with commas), start and end (first and last day; end is
yesterday unless given), datasets (names with commas, all by default), url
(the API's address, or the path of a mirror), geo_limit, timeout, attempts and
backoff (see fetch_windows).
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, IsNotNull, LessThan, LessThanOrEqual)

from gridlens.labels import DATASETS, WINDOW_UNIT
from gridlens.schemas import API_RESPONSES_SCHEMA
from gridlens.sources.api import DEFAULT_BASE_URL, WINDOW_KEY, http_get, request_url, response_id

DAY = dt.timedelta(days=1)
COMPARE = {EqualTo: operator.eq, In: lambda value, members: value in members, GreaterThan: operator.gt,
           GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le}


@dataclass
class Window(InputPartition):
    """One request: a dataset and area from the first through the last day."""
    dataset: str
    geo_id: int
    window_start: dt.date
    window_end: dt.date


def periods(unit: str, first: dt.date, last: dt.date) -> Iterator[tuple[dt.date, dt.date]]:
    """Days from first through last, cut where a calendar year, month or day ends."""
    while first <= last:
        after = {"year": dt.date(first.year + 1, 1, 1), "day": first + DAY,
                 "month": (first.replace(day=1) + 31 * DAY).replace(day=1)}[unit]
        yield first, min(after - DAY, last)
        first = after


class _Requests:
    """What batch and streaming reads share: the options and one request."""

    def __init__(self, options: dict[str, str]):
        if "areas" not in options or "start" not in options:
            raise ValueError("grid_documents needs the options areas and start")
        self.areas = [int(a) for a in options["areas"].split(",")]
        self.datasets = [d.strip() for d in options.get("datasets", ",".join(DATASETS)).split(",")]
        if unknown := set(self.datasets) - set(DATASETS):
            raise ValueError(f"unknown datasets: {', '.join(sorted(unknown))}")
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"]) if "end" in options else None
        self.url, self.geo_limit = options.get("url", DEFAULT_BASE_URL), options.get("geo_limit")
        self.transport = (float(options.get("timeout", 60)), int(options.get("attempts", 4)),
                          float(options.get("backoff", 2)))

    def last_day(self) -> dt.date:
        return self.end or dt.datetime.now(dt.timezone.utc).date() - DAY

    def windows(self, first: dt.date, last: dt.date, unit: str | None = None) -> list[Window]:
        return [Window(d, area, *span) for d in self.datasets for area in self.areas
                for span in periods(unit or WINDOW_UNIT[d], first, last)]

    def read(self, partition: Window) -> Iterator[tuple]:
        window = (partition.dataset, partition.geo_id, partition.window_start, partition.window_end)
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        if self.url.startswith(("http://", "https://")):
            status, body = http_get(request_url(self.url, *window, self.geo_limit), *self.transport)
        else:
            status, body = mirrored(self.url, window)
        yield response_id(*window, now), *window, now, status, body


def mirrored(root: str, window: tuple) -> tuple[int, str | None]:
    """Status and body of one window in a mirror written by write_mirror."""
    store, base = fs.FileSystem.from_uri(root)
    folder = "/".join([base, *(f"{k}={v}" for k, v in zip(WINDOW_KEY, window))])
    files = [f.path for f in store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
             if f.path.endswith(".txt")]
    if not files:
        return 404, None
    with store.open_input_file(files[0]) as stream:
        return 200, stream.read().decode("utf-8").removesuffix("\n")


class _BatchReader(_Requests, DataSourceReader):
    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.wanted: list[tuple] = []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in WINDOW_KEY and type(f) in COMPARE:
                self.wanted.append((type(f), column, f.value))
            elif not (column in WINDOW_KEY and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[Window]:
        return [w for w in self.windows(self.start, self.last_day())
                if all(COMPARE[kind](getattr(w, column), value) for kind, column, value in self.wanted)]


class _StreamReader(_Requests, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"through": (self.start - DAY).isoformat()}

    def latestOffset(self) -> dict:
        return {"through": max(self.last_day(), self.start - DAY).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Window]:
        return self.windows(dt.date.fromisoformat(start["through"]) + DAY,
                            dt.date.fromisoformat(end["through"]), "day")


class GridDocuments(DataSource):
    """Documents of the grid operator's API, as landing rows."""

    @classmethod
    def name(cls) -> str:
        return "grid_documents"

    def schema(self):
        return API_RESPONSES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format "grid_documents" known to a session, with filters reaching it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(GridDocuments)
