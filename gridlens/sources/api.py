"""Fetching API documents with Spark.

A fetch plan is a DataFrame of request windows (dataset, area, first and last
day). Its rows are spread over the executors, which request one document per
window. The result has the layout of the landing table (`api_responses`), so
it feeds the document check and the flattening jobs directly, and can be
appended to the landing as it is.

- ``http(s)://`` base URLs call the public API, one GET per window, with a
  timeout and a few retries on server errors and dropped connections; a
  window that never answers gets a null status and is quarantined by the
  document check like any other failed fetch.
- Any other base URL is a mirror of earlier fetches, as written by
  `write_mirror`, on any store that Spark reads; a missing window reads as
  status 404.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.schemas import API_RESPONSES_SCHEMA

# Public address of the grid operator's open data API (Spanish locale).
DEFAULT_BASE_URL = "https://apidatos.ree.es/es/datos"

# Endpoint path and time granularity of each dataset.
ENDPOINTS = {
    "generation": ("generacion/estructura-generacion", "day"),
    "demand": ("demanda/evolucion", "day"),
    "emissions": ("generacion/estructura-generacion-emisiones-asociadas", "day"),
    "prices": ("mercados/precios-mercados-tiempo-real", "hour"),
    "exchanges": ("intercambios/todas-fronteras-programados", "day"),
}

# Windows are requested from the first minute of their first day to the last
# minute of their last day.
START_SUFFIX = "T00:00"
END_SUFFIX = "T23:59"

WINDOW_KEY = ("dataset", "geo_id", "window_start", "window_end")
MIRROR_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("geo_id", T.LongType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
])


def request_url(base_url: str, dataset: str, geo_id: int, first: dt.date, last: dt.date,
                geo_limit: str | None = None) -> str:
    """The GET URL of one window. Daily datasets name the area; prices are
    requested hourly for the whole market."""
    path, trunc = ENDPOINTS[dataset]
    params = {"start_date": f"{first.isoformat()}{START_SUFFIX}",
              "end_date": f"{last.isoformat()}{END_SUFFIX}",
              "time_trunc": trunc}
    if trunc == "day":
        if geo_limit:
            params["geo_limit"] = geo_limit
        params["geo_ids"] = str(geo_id)
    return f"{base_url.rstrip('/')}/{path}?{urllib.parse.urlencode(params)}"


def response_id(dataset: str, geo_id: int, first: dt.date, last: dt.date,
                fetched_at: dt.datetime) -> int:
    """A stable 63-bit id of one fetch, so reruns of the same fetch agree."""
    key = f"{dataset}|{geo_id}|{first.isoformat()}|{last.isoformat()}|{fetched_at.isoformat()}"
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest(), "big") >> 1


def http_get(url: str, timeout: float, attempts: int, backoff: float) -> tuple[int | None, str | None]:
    """Status and body of one GET, both null if the server never answers."""
    for attempt in range(attempts):
        last = attempt == attempts - 1
        try:
            req = urllib.request.Request(url, headers={"Accept": "application/json"})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace")
            if err.code < 500 or last:
                return err.code, body
        except (urllib.error.URLError, OSError):
            if last:
                return None, None
        time.sleep(backoff * 2 ** attempt)
    return None, None


def fetch_windows(spark: SparkSession, plan: DataFrame, base_url: str = DEFAULT_BASE_URL,
                  geo_limits: dict[int, str] | None = None, timeout: float = 60,
                  attempts: int = 4, backoff: float = 2) -> DataFrame:
    """The document of every distinct window of `plan` (dataset, geo_id,
    window_start, window_end). Each use of the result fetches again, so write
    it before working on it."""
    # A window without a dataset, area or day cannot be requested.
    windows = (plan.select(*WINDOW_KEY).dropna()
               .filter(F.col("dataset").isin(list(ENDPOINTS))).distinct())
    if not base_url.startswith(("http://", "https://")):
        found = read_mirror(spark, base_url)
        number = F.xxhash64(*WINDOW_KEY)
        return windows.join(found, list(WINDOW_KEY), "left").select(
            F.coalesce("response_id", F.greatest(number, -(number + 1))).alias("response_id"),
            *WINDOW_KEY, F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"),
            F.coalesce("status", F.lit(404)).alias("status"), "body")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for w in batch.itertuples(index=False):
                url = request_url(base_url, *w, (geo_limits or {}).get(w.geo_id))
                now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
                status, body = http_get(url, timeout, attempts, backoff)
                yield pd.DataFrame([(response_id(*w, now), *w, now, status, body)],
                                   columns=API_RESPONSES_SCHEMA.names)

    return windows.repartition(*WINDOW_KEY).mapInPandas(fetch, API_RESPONSES_SCHEMA)


def write_mirror(responses: DataFrame, path: str) -> None:
    """Keep the latest successful document of every window as a mirror: one
    text file per window, in folders partitioned by dataset, area and window
    (read back by `read_mirror`, or by `fetch_windows` with its path)."""
    latest = (responses.filter(F.col("status") == 200)
              .groupBy(*WINDOW_KEY)
              .agg(F.max_by("body", F.struct("fetched_at", "response_id")).alias("body")))
    (latest.select(*WINDOW_KEY, F.coalesce("body", F.lit("")).alias("value"))
     .write.mode("errorifexists").partitionBy(*WINDOW_KEY).text(path))


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a mirror as landing rows (status 200), each file
    read whole; dataset, area and window come from the folder names."""
    files = (spark.read.schema(MIRROR_SCHEMA).text(path, wholetext=True)
             .select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    # The text writer ends every document with one line break.
    body = F.when(F.col("value").endswith("\n"),
                  F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    rid = F.xxhash64("_file", "fetched_at")
    return files.select(
        F.when(rid < 0, -(rid + 1)).otherwise(rid).alias("response_id"),
        "dataset", "geo_id", "window_start", "window_end", "fetched_at",
        F.lit(200).alias("status"), body.alias("body"))
