"""The whole daily run: ask for each area's pending and recent days, judge the
answers, and load what arrived.

Tables are requested in load order. After a failed answer an area's later
tables wait for the next run, while its earlier ones stay loaded.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, DATASETS, EPOCH, LOAD_TIME, REFRESH_DAYS
from gridlens.operators import load as L
from gridlens.plans.loads import (commit_tables, latest_batch_points, stage_documents,
                                  touched_months)
from gridlens.session import new_work_dir
from gridlens.sources.store import Store, attach_tables
from gridlens.sources.tables import read_table


def plan_requests(last_days: DataFrame, docs: DataFrame, as_of: dt.date = AS_OF,
                  epoch: dt.date = EPOCH, refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """One request per table and area with its first day and what became of it.

    A request starts after the table's latest day of that area (at `epoch`
    without one), but always covers the last `refresh_days` days. Its answer is
    the latest document that covers `as_of`. Columns table_name, geo_id,
    first_day, state ('answered', 'failed', 'stopped') and reason.
    """
    turns = F.posexplode(F.array(*[F.lit(name) for name in DATASETS])).alias("turn", "table_name")
    areas = last_days.select("geo_id").union(docs.select("geo_id")).distinct()
    answers = (docs.where(F.lit(as_of).between(F.col("window_start"), F.col("window_end")))
               .groupBy(F.col("dataset").alias("table_name"), "geo_id")
               .agg(F.max(F.struct("fetched_at", "response_id", "reason")).alias("answer")))
    failure = F.when(F.col("answer").isNull(), "missing").otherwise(F.col("answer.reason"))
    first_failure = F.min(F.when(F.col("failure").isNotNull(), F.col("turn"))).over(
        Window.partitionBy("geo_id"))
    state = (F.when(F.col("turn") > first_failure, "stopped")
             .when(F.col("turn") == first_failure, "failed").otherwise("answered"))
    pending = F.coalesce(F.date_add("last_day", 1), F.lit(epoch))
    return (areas.select("geo_id", turns)
            .join(last_days, ["table_name", "geo_id"], "left")
            .join(answers, ["table_name", "geo_id"], "left")
            .withColumn("failure", failure).withColumn("state", state)
            .select("table_name", "geo_id",
                    F.least(pending, F.lit(as_of - dt.timedelta(days=refresh_days - 1)))
                    .alias("first_day"),
                    "state", F.when(F.col("state") == "failed", F.col("failure")).alias("reason")))


def daily_run(store: Store, raw: DataFrame, work: str, as_of: dt.date = AS_OF,
              loaded_time: str = LOAD_TIME) -> DataFrame:
    """Load the requested days of every area from the landed documents `raw`.

    Each day takes its points from the latest accepted document that covers it.
    The points of a table and area replace its stored rows from their first
    through their last day; all tables are published together. Returns one row
    per table and area: the request, its outcome, and rows removed and added.
    """
    version = store.manifest()["version"]
    docs = stage_documents(raw, work)
    requests = L.stage(plan_requests(store.last_days(), docs, as_of), f"{work}/requests")
    answered = requests.where("state = 'answered'").select(
        F.col("table_name").alias("dataset"), "geo_id", "first_day")
    due = L.stage(latest_batch_points(docs, work).join(answered, ["dataset", "geo_id"])
                  .where(F.col("day").between(F.col("first_day"), F.lit(as_of))).drop("first_day"),
                  f"{work}/due")
    plan = {}
    for name in DATASETS:
        batch = L.dataset_batch(due, name)
        plan[name] = (batch, L.range_days(batch))
    counts = [due.groupBy(F.col("dataset").alias("table_name"), "geo_id").agg(
        F.lit(0).cast("long").alias("removed"), F.count(F.lit(1)).alias("added"))]
    touched = touched_months(plan)
    for name, (months, _) in touched.items():
        replaced = store.read(name, months).join(plan[name][1], ["geo_id", "day"], "left_semi")
        counts.append(replaced.groupBy("geo_id").agg(F.count(F.lit(1)).alias("removed")).select(
            F.lit(name).alias("table_name"), "geo_id", "removed", F.lit(0).cast("long").alias("added")))
    changed = L.stage(reduce(DataFrame.unionByName, counts).groupBy("table_name", "geo_id").agg(
        F.sum("removed").alias("removed"), F.sum("added").alias("added")), f"{work}/changed")
    commit_tables(store, plan, as_of, loaded_time, version, touched=touched)
    outcome = (F.when(F.col("state") != "answered", F.col("state"))
               .when(F.col("added") > 0, "loaded").otherwise("empty"))
    return requests.join(changed, ["table_name", "geo_id"], "left").select(
        "table_name", "geo_id",
        F.concat(F.col("first_day").cast("string"), F.lit("T00:00")).alias("request_start"),
        F.lit(f"{as_of}T23:59").alias("request_end"), outcome.alias("outcome"), "reason",
        F.coalesce("removed", F.lit(0)).alias("removed_rows"),
        F.coalesce("added", F.lit(0)).alias("added_rows"))


def run_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Attach the stored tables to a fresh store and run the day's load on it,
    with the landed documents as the source's answers."""
    work = new_work_dir(spark, "daily-run")
    store = attach_tables(spark, root, f"{work}/store")
    return daily_run(store, read_table(spark, root, "api_responses"), f"{work}/load")
