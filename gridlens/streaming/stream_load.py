"""Streaming load of landed API documents.

The landing table is read as a file stream without a watermark, so late
documents are never dropped. Each micro-batch is applied with foreachBatch:
its documents are checked and staged, the latest fetch covering each
(dataset, area, day) is chosen, and a day is replaced only when that fetch is
newer than the one whose rows the store already holds (the load marks), so
the result does not depend on arrival order. The store commit records the
micro-batch id, which makes a replayed micro-batch a no-op, and the stream
checkpoint makes a restart skip processed files.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, LOAD_TIME
from gridlens.operators import load as L
from gridlens.plans.loads import commit_tables, stage_documents
from gridlens.plans.quality import coverage
from gridlens.schemas import API_RESPONSES_SCHEMA, FACT_TABLES
from gridlens.session import new_work_dir
from gridlens.sources.store import LOAD_MARKS, Store, attach_tables, month_key
from gridlens.sources.tables import is_file, table_path

MARK_KEY = ["dataset", "geo_id", "day"]


def newer_than_marks(winners: DataFrame, marks: DataFrame) -> DataFrame:
    """Winning fetches of a batch that are newer (by fetched_at, then
    response_id) than the fetch already applied to the same day."""
    m = marks.select(*MARK_KEY, F.struct("fetched_at", "response_id").alias("applied"))
    j = winners.join(m, MARK_KEY, "left")
    newer = F.col("applied").isNull() | (F.struct("fetched_at", "response_id") > F.col("applied"))
    return j.filter(newer).drop("applied")


def apply_documents(store: Store, raw: DataFrame, work: str, batch_id: str,
                    loaded_date: dt.date = AS_OF, loaded_time: str = LOAD_TIME,
                    stream: str | None = None) -> bool:
    """Apply one batch of landed documents to the store; False when the
    batch was applied before. `stream` names the stream it belongs to."""
    if store.applied(batch_id):
        return False
    version = store.manifest()["version"]
    docs = stage_documents(raw, work)
    winners = L.stage(L.covering_winners(docs), f"{work}/winners")
    covered = [r["m"] for r in winners.select(month_key(LOAD_MARKS).alias("m")).distinct().collect()]
    fresh = L.stage(newer_than_marks(winners, store.read(LOAD_MARKS, covered)), f"{work}/fresh")
    points = L.stage(L.latest_points(docs, fresh), f"{work}/points")
    plan = {name: (L.dataset_batch(points, name),
                   fresh.filter(F.col("dataset") == name).select("geo_id", "day"))
            for name in FACT_TABLES}
    extra = {}
    mark_rows = fresh.select("dataset", "geo_id", "day", "fetched_at", "response_id")
    mark_months = sorted({r["m"] for r in mark_rows.select(
        F.date_format(F.trunc("day", "month"), "yyyy-MM-dd").alias("m")).distinct().collect()})
    if mark_months:
        kept = store.read(LOAD_MARKS, mark_months).join(mark_rows.select(*MARK_KEY), MARK_KEY,
                                                        "left_anti")
        folders = store.write_months(LOAD_MARKS, kept.unionByName(mark_rows))
        extra[LOAD_MARKS] = {m: folders.get(m) for m in mark_months}
    commit_tables(store, plan, loaded_date, loaded_time, version, batch_id=batch_id, extra=extra,
                  stream=stream)
    return True


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed documents as a stream; `landing` is a Parquet file or a folder that receives files."""
    reader = spark.readStream.schema(API_RESPONSES_SCHEMA)
    if is_file(landing):  # a stream reads folders only
        landing, name = landing.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stream_name(checkpoint: str) -> str:
    """The name under which a store remembers the last batch of a stream."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def stream_load(spark: SparkSession, landing: str, store: Store, checkpoint: str, work: str,
                files_per_batch: int | None = None,
                loaded_date: dt.date = AS_OF, loaded_time: str = LOAD_TIME) -> None:
    """Run the streaming load over everything landed so far (`landing` is a
    Parquet file or a folder that receives files) and stop
    (trigger availableNow); rerun it on the same checkpoint to pick up new
    files only."""
    source = landing_stream(spark, landing, files_per_batch)
    stream_key = stream_name(checkpoint)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_documents(store, batch, f"{work}/batch-{epoch_id}", f"stream-{stream_key}-{epoch_id}",
                        loaded_date, loaded_time, stream_key)

    query = (source.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Import the stored tables into a fresh store, stream the landed
    documents of `root` into it, and report the store's coverage."""
    work = new_work_dir(spark, "stream")
    store = attach_tables(spark, root, f"{work}/store")
    stream_load(spark, table_path(root, "api_responses"), store, f"{work}/checkpoint",
                f"{work}/batches")
    return coverage(store.tables()).select("table_name", "row_count", "first_day", "last_day")
