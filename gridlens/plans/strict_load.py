"""All-or-nothing loads: the documents fetched on one day form a run, and one
failed answer stops the whole run before anything of it is published.

A backlog of runs is worked out in one pass. Every row has a life: the run that
adds it and the run that replaces it. The state of a month after each run is
written from these lives, and the runs are then published one by one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, LOAD_TIME
from gridlens.operators import load as L
from gridlens.operators.ingest import flat_points, shape_points
from gridlens.plans.loads import stage_documents
from gridlens.schemas import FACT_TABLES
from gridlens.session import new_work_dir
from gridlens.sources.store import Store, attach_tables, month_key
from gridlens.sources.tables import read_table

REPORT = ("run_day date, outcome string, documents bigint, rejected bigint, first_rejected bigint, "
          "removed_rows bigint, added_rows bigint")


def utc_day(c: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"unix_micros({c}) div 86400000000").cast("int"))


def judge_runs(docs: DataFrame) -> DataFrame:
    """One row per run of checked documents, with its first rejected one."""
    rejected = F.col("reason").isNotNull()
    return docs.groupBy(utc_day("fetched_at").alias("run_day")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(rejected).alias("rejected"),
        F.min(F.when(rejected, F.struct("fetched_at", "response_id")))["response_id"].alias("first_rejected"))


def replaced_days(points: DataFrame) -> DataFrame:
    """The document that holds each day after each run, and the next run to replace it.

    A document replaces the days from the first through the last of its points;
    within a run the latest one wins. Columns dataset, geo_id, day, run_day,
    response_id, until.
    """
    spans = (points.where("day IS NOT NULL").groupBy("dataset", "geo_id", "run_day", "fetched_at", "response_id")
             .agg(F.min("day").alias("lo"), F.max("day").alias("hi")))
    won = (spans.select("*", F.explode(F.sequence("lo", "hi")).alias("day"))
           .groupBy("dataset", "geo_id", "day", "run_day")
           .agg(F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")))
    later = Window.partitionBy("dataset", "geo_id", "day").orderBy("run_day")
    return won.withColumn("until", F.lead("run_day").over(later))


def strict_load(store: Store, raw: DataFrame, work: str, loaded_date: dt.date = AS_OF,
                loaded_time: str = LOAD_TIME) -> DataFrame:
    """Load landed documents run by run, each whole or not at all.

    Rejected documents are kept with their reason in `work`/quarantine. Points
    whose day does not exist are stored without a day and never replaced.
    Returns one row per run; what is brought to the driver is bounded by runs,
    tables and months.
    """
    spark, version = store.spark, store.manifest()["version"]
    docs = stage_documents(raw, work)
    runs = sorted(judge_runs(docs).collect())
    loaded = [r["run_day"] for r in runs if not r["rejected"]]
    points = L.stage(flat_points(docs.where(utc_day("fetched_at").isin(loaded)))
                     .withColumn("run_day", utc_day("fetched_at")), f"{work}/points")
    turns = L.stage(replaced_days(points), f"{work}/turns")
    held = points.join(turns.drop("run_day"), ["dataset", "geo_id", "day", "response_id"]).unionByName(
        points.where("day IS NULL").withColumn("until", F.lit(None).cast("date")))
    # Later runs get higher ids, and within a run later days.
    new = L.stage(held.withColumn("turn", F.concat_ws(" ", "run_day", "day")), f"{work}/new-rows")
    firsts = turns.groupBy("dataset", "geo_id", "day").agg(F.min("run_day").alias("until"))

    touched: dict[str, set[tuple[dt.date, str]]] = {name: set() for name in FACT_TABLES}
    days = turns.select("dataset", "run_day", "day").union(
        new.where("day IS NULL").select("dataset", "run_day", "day"))
    for t, run, month in days.select("dataset", "run_day", month_key("prices")).distinct().collect():
        touched[t].add((run, month))
    added = {(t, run): n for t, run, n in new.groupBy("dataset", "run_day").count().collect()}
    ends = [new.select("until")]
    folders, tops = {}, {}
    for name, versions in touched.items():
        if not versions:
            continue
        spec, tops[name] = FACT_TABLES[name], store.max_id(name)
        stored = store.read(name, {month for _, month in versions}).join(
            firsts.where(F.col("dataset") == name).drop("dataset"), ["geo_id", "day"], "left")
        ends.append(stored.select("until"))
        batch = L.number_rows(shape_points(new, name, ("run_day", "until", "turn")), "turn", tops[name])
        lives = stored.withColumn("run_day", F.lit(None).cast("date")).unionByName(
            L.stamp(batch, loaded_date, loaded_time), allowMissingColumns=True)
        # Runs x months, so bounded by the calendar.
        states = spark.createDataFrame(sorted(versions), "state date, state_month string")
        alive = (F.coalesce(F.col("run_day") <= F.col("state"), F.lit(True))
                 & F.coalesce(F.col("until") > F.col("state"), F.lit(True)))
        rows = lives.join(F.broadcast(states), month_key(name) == F.col("state_month")).where(alive)
        folders[name] = store.write_months(name, rows.select(*spec.columns, "state"),
                                           F.concat_ws("_", "state", month_key(name)))
    removed = dict(reduce(DataFrame.union, ends).where("until IS NOT NULL").groupBy("until").count().collect())

    for run in loaded:
        replaced = {name: {month: folders[name].get(f"{run}_{month}") for r, month in versions if r == run}
                    for name, versions in touched.items() if any(r == run for r, _ in versions)}
        for name in replaced:
            tops[name] += added.get((name, run), 0)
        if replaced:
            version = store.commit(replaced, {name: tops[name] for name in replaced}, base_version=version)
    return spark.createDataFrame(
        [(r["run_day"], "stopped" if r["rejected"] else "loaded", r["documents"], r["rejected"],
          r["first_rejected"], removed.get(r["run_day"], 0),
          sum(added.get((name, r["run_day"]), 0) for name in FACT_TABLES)) for r in runs], REPORT)


def run_strict_load(spark: SparkSession, root: str) -> DataFrame:
    """Attach the stored tables to a fresh store and load the landed documents run
    by run."""
    work = new_work_dir(spark, "strict-load")
    return strict_load(attach_tables(spark, root, f"{work}/store"), read_table(spark, root, "api_responses"),
                       f"{work}/load")
