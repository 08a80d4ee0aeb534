"""Ingest jobs: request windows, document checks with quarantine, typed
flattening of each dataset, per-window load summary and column conformance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, BACKFILL_START, DATASETS, WINDOW_UNIT
from gridlens.operators import ingest
from gridlens.operators.load import stage
from gridlens.session import new_work_dir
from gridlens.sources.tables import read_table


def _first_period_start(start: dt.date, unit: str) -> dt.date:
    if unit == "year":
        return start if (start.month, start.day) == (1, 1) else dt.date(start.year + 1, 1, 1)
    if start.day == 1:
        return start
    return dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)


def plan_windows(areas: DataFrame, start: dt.date = BACKFILL_START, as_of: dt.date = AS_OF,
                 datasets: tuple[str, ...] = DATASETS) -> DataFrame:
    """Request windows of a backfill for every area: calendar years for the
    daily datasets and calendar months for prices, whose first day lies in
    [start, as_of]. A window ends on its period's last day, even past
    as_of."""
    parts = []
    base = areas.select("geo_id").distinct()
    for ds in datasets:
        unit = WINDOW_UNIT[ds]
        first = _first_period_start(start, unit)
        if first > as_of:
            continue
        step = F.expr(f"interval 1 {unit}")
        starts = F.explode(F.sequence(F.lit(first), F.lit(as_of), step)).alias("window_start")
        w = base.select(F.lit(ds).alias("dataset"), "geo_id", starts)
        months = 12 if unit == "year" else 1
        w = w.withColumn("window_end", F.date_sub(F.add_months("window_start", months), 1))
        parts.append(w)
    if not parts:
        return areas.sparkSession.createDataFrame(
            [], "dataset string, geo_id bigint, window_start date, window_end date, "
                "request_start string, request_end string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dataset", "geo_id", "window_start", "window_end",
        F.concat(F.date_format("window_start", "yyyy-MM-dd"), F.lit("T00:00")).alias("request_start"),
        F.concat(F.date_format("window_end", "yyyy-MM-dd"), F.lit("T23:59")).alias("request_end"))


def load_summary(parsed: DataFrame) -> DataFrame:
    """Outcome and flattened row count of every fetched window, with running
    totals of rows and failures per dataset and area in fetch order."""
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("points") > 0, "ok").otherwise("empty"))
    s = parsed.select("response_id", "dataset", "geo_id", "window_start", "window_end",
                      "fetched_at", outcome.alias("outcome"),
                      F.when(F.col("reason").isNull(), F.col("points")).otherwise(0)
                      .cast("bigint").alias("rows"))
    w = (Window.partitionBy("dataset", "geo_id").orderBy("fetched_at", "response_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    failed = F.when(~F.col("outcome").isin("ok", "empty"), 1).otherwise(0)
    return s.select("*", F.sum("rows").over(w).cast("bigint").alias("running_rows"),
                    F.sum(failed).over(w).cast("bigint").alias("running_failed"))


def run_plan_windows(spark: SparkSession, root: str) -> DataFrame:
    return plan_windows(read_table(spark, root, "api_responses"))


def run_check_responses(spark: SparkSession, root: str) -> DataFrame:
    """Classify every landed document and keep the rejected ones, with their
    reason, in a quarantine beside the verdicts under the shared checkpoint
    folder. Bodies are parsed once."""
    work = new_work_dir(spark, "check-responses")
    parsed = stage(ingest.parse_responses(read_table(spark, root, "api_responses")).drop("pts"),
                   f"{work}/verdicts")
    ingest.quarantine(parsed).write.mode("errorifexists").parquet(f"{work}/quarantine")
    return ingest.check_responses(parsed)


def _flatten_job(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    raw = read_table(spark, root, "api_responses").filter(F.col("dataset") == dataset)
    return ingest.flatten(ingest.parse_responses(raw), dataset)


def run_flatten_generation(spark: SparkSession, root: str) -> DataFrame:
    return _flatten_job(spark, root, "generation")


def run_flatten_demand(spark: SparkSession, root: str) -> DataFrame:
    return _flatten_job(spark, root, "demand")


def run_flatten_emissions(spark: SparkSession, root: str) -> DataFrame:
    return _flatten_job(spark, root, "emissions")


def run_flatten_prices(spark: SparkSession, root: str) -> DataFrame:
    return _flatten_job(spark, root, "prices")


def run_flatten_exchanges(spark: SparkSession, root: str) -> DataFrame:
    return _flatten_job(spark, root, "exchanges")


def run_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return load_summary(ingest.parse_responses(read_table(spark, root, "api_responses")))


def run_conform_batch(spark: SparkSession, root: str) -> DataFrame:
    """Count flattened points of all datasets by conformance reason; the
    rejected points are written apart, with their reason, under the shared
    checkpoint folder."""
    points = ingest.flat_points(ingest.parse_responses(read_table(spark, root, "api_responses")))
    work = new_work_dir(spark, "conform")
    staged = points.withColumn("reason", ingest.conform_reason(points))
    staged.write.mode("errorifexists").parquet(work)
    staged = spark.read.parquet(work)
    staged.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(work + "-rejected")
    return staged.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("points"))
