"""Catching up: find every day that a table lacks, ask the source for it, and
add what arrives.

Unlike the daily run, which looks only past each table's last day, this also
finds holes inside the history. Stored rows are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, EPOCH, LOAD_TIME, WINDOW_UNIT
from gridlens.operators import load as L
from gridlens.plans.loads import stage_documents
from gridlens.schemas import FACT_TABLES
from gridlens.session import new_work_dir
from gridlens.sources.api import DEFAULT_BASE_URL, fetch_windows
from gridlens.sources.store import Store, attach_tables
from gridlens.sources.tables import read_table

# Takes request windows (dataset, geo_id, window_start, window_end) and returns
# landed documents that answer them.
Source = Callable[[DataFrame], DataFrame]


def missing_windows(tables: dict[str, DataFrame], areas: DataFrame, as_of: dt.date = AS_OF,
                    epoch: dt.date = EPOCH) -> DataFrame:
    """Every unbroken run of days through `as_of` without a row, per table and
    area, from the area's first stored day in that table, or from `epoch`
    where it has none. `areas` adds areas that no table holds yet. Columns
    dataset, geo_id, window_start, window_end."""
    days = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("dataset"), "geo_id", "day").distinct() for name, df in tables.items()])
    names = F.explode(F.array(*[F.lit(name) for name in tables])).alias("dataset")
    # One row without a day opens each table and area, so that empty ones show too.
    opening = (days.select("geo_id").union(areas.select("geo_id")).distinct()
               .select(names, "geo_id", F.lit(None).cast("date").alias("day")))
    order = Window.partitionBy("dataset", "geo_id").orderBy(F.col("day").asc_nulls_first())
    following = F.lead("day").over(order)
    start = (F.when(F.col("day").isNotNull(), F.date_add("day", 1))
             .when(F.col("following").isNull(), F.lit(epoch)))
    end = F.least(F.coalesce(F.date_sub("following", 1), F.lit(as_of)), F.lit(as_of))
    return (days.where("day IS NOT NULL").unionByName(opening).withColumn("following", following)
            .select("dataset", "geo_id", start.alias("window_start"), end.alias("window_end"))
            .where("window_start <= window_end"))


def within_periods(windows: DataFrame) -> DataFrame:
    """Windows cut where a calendar year ends, or a month for prices, as the API
    answers no longer ones."""
    unit = F.create_map(*[F.lit(x) for pair in WINDOW_UNIT.items() for x in pair])[F.col("dataset")]
    by_month = unit == "month"
    first = F.when(by_month, F.trunc("window_start", "month")).otherwise(F.trunc("window_start", "year"))
    starts = F.when(by_month, F.sequence(first, "window_end", F.expr("interval 1 month"))).otherwise(
        F.sequence(first, "window_end", F.expr("interval 1 year")))
    last = F.date_sub(F.add_months("period", F.when(by_month, 1).otherwise(12)), 1)
    return windows.withColumn("period", F.explode(starts)).select(
        "dataset", "geo_id", F.greatest("period", "window_start").alias("window_start"),
        F.least(last, "window_end").alias("window_end"))


def api_source(spark: SparkSession, landing: str, base_url: str = DEFAULT_BASE_URL, **options) -> Source:
    """The API, or a mirror of it, as the source of a run. What it answers is
    written to the new folder `landing`; options are those of fetch_windows."""
    def answers(windows: DataFrame) -> DataFrame:
        return L.stage(fetch_windows(spark, within_periods(windows), base_url, **options), landing)
    return answers


def catch_up(store: Store, source: Source, areas: DataFrame, work: str, as_of: dt.date = AS_OF,
             epoch: dt.date = EPOCH, loaded_time: str = LOAD_TIME) -> DataFrame:
    """Request every missing day and add the points that arrive.

    Each day takes its points from the latest accepted document that covers it.
    All tables are published together; a rerun requests only the days still
    open. Returns one row per run of missing days: its status (404 if no
    accepted document covers any of its days, else 200), the rows added and the
    days still without rows.
    """
    version = store.manifest()["version"]
    requests = L.stage(missing_windows(store.tables(), areas, as_of, epoch), f"{work}/requests")
    docs = stage_documents(source(requests), work)
    key = ["dataset", "geo_id", "day"]
    asked = requests.select("*", F.explode(F.sequence("window_start", "window_end")).alias("day"))
    asked = L.stage(asked.join(L.covering_winners(docs), key, "left"), f"{work}/asked")
    points = L.stage(L.latest_points(docs, asked.where("response_id IS NOT NULL")), f"{work}/points")

    appended, max_ids = {}, {}
    for name, rows in points.groupBy("dataset").count().collect():
        spec, base = FACT_TABLES[name], store.max_id(name)
        new = L.number_rows(L.dataset_batch(points, name), "day", base)
        appended[name] = store.write_months(name, L.stamp(new, as_of, loaded_time).select(*spec.columns))
        max_ids[name] = base + rows
    if appended:
        store.commit({}, max_ids, base_version=version, appended=appended)

    received = points.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return (asked.join(received, key, "left")
            .groupBy(F.col("dataset").alias("table_name"), "geo_id", F.col("window_start").alias("request_start"),
                     F.col("window_end").alias("request_end"))
            .agg(F.when(F.count("response_id") == 0, 404).otherwise(200).alias("status"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("added_rows"),
                 F.count_if(F.col("n").isNull()).alias("open_days")))


def run_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Attach the stored tables to a fresh store and fill their missing days from
    the landed documents."""
    work = new_work_dir(spark, "catch-up")
    landed = read_table(spark, root, "api_responses")
    return catch_up(attach_tables(spark, root, f"{work}/store"), lambda windows: landed, landed, f"{work}/load")
