"""Recovery of an interrupted load.

A load writes its new month folders first and publishes the store manifest
last. If it stops before publishing, the store still names the previous
folders, so every table equals its state before the load; rerunning the
load then completes it. The drill below exercises exactly that on a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.plans.loads import load_incremental
from gridlens.plans.quality import coverage
from gridlens.session import new_work_dir
from gridlens.sources.store import Store, attach_tables
from gridlens.sources.tables import read_table


class LoadStopped(RuntimeError):
    """Raised to stop a load after its data files are written."""


def recovery_drill(store: Store, raw: DataFrame, work: str) -> DataFrame:
    """Stop an incremental load just before it publishes, check the store
    still shows the state before the load, then rerun it to completion.

    One row per table: rows before the load, after the stop, after the
    rerun, whether the stop left the table untouched, and how many
    unpublished folders the stop left behind."""
    spark = store.spark
    before = {r["table_name"]: r["row_count"] for r in coverage(store.tables()).collect()}

    def stop() -> None:
        raise LoadStopped("load stopped before publishing")

    try:
        load_incremental(store, raw, f"{work}/attempt-1", before_publish=stop)
    except LoadStopped:
        pass
    stopped = {r["table_name"]: r["row_count"] for r in coverage(Store(spark, store.root).tables())
               .collect()}
    leftovers = store.unpublished_folders()
    after = {r["table_name"]: r["row_count"]
             for r in load_incremental(store, raw, f"{work}/attempt-2").collect()}
    rows = []
    for name in before:
        left = sum(1 for p in leftovers if p.startswith(f"{store.root}/{name}/"))
        rows.append((name, before[name], stopped[name], after[name],
                     stopped[name] == before[name], left))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after_stop bigint, "
                                       "rows_after_rerun bigint, unchanged_by_stop boolean, "
                                       "unpublished_folders bigint")


def run_load_recovery(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "recovery")
    store = attach_tables(spark, root, f"{work}/store")
    return recovery_drill(store, read_table(spark, root, "api_responses"), f"{work}/load")
