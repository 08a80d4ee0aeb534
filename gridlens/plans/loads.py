"""Load jobs: range operations on stored prices, the daily incremental load,
the backfill and the audited update, all committed through the store.

Every job stages the parsed documents once (so bodies are parsed once),
quarantines rejected documents, writes a per-window load summary, builds
each table's batch from the winning document of every area-day, and
publishes all rewritten months of all tables in one manifest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, EPOCH, LOAD_TIME, WINDOW_UNIT
from gridlens.operators import ingest
from gridlens.operators import load as L
from gridlens.operators.audit import AUDIT_COLUMNS, paired_changes, reload_changes
from gridlens.plans.ingest import load_summary
from gridlens.plans.quality import coverage
from gridlens.schemas import FACT_TABLES, PRICES
from gridlens.session import new_work_dir
from gridlens.sources.store import AUDIT_LOG, Store, attach_tables, month_key
from gridlens.sources.tables import read_table

PRICE_COLUMNS = ["geo_id", "day", "local_time", "utc_offset", "series", "price"]


# -- documents and batches ---------------------------------------------------

class RejectedDocuments(RuntimeError):
    """A load met documents that the check rejects and was told to stop there.

    `rejected` counts them and `quarantine` is the folder that holds them.
    """

    def __init__(self, rejected: int, first: list[str], quarantine: str):
        super().__init__(f"{rejected} documents were rejected, first {', '.join(first)}; "
                         f"all are in {quarantine}")
        self.rejected, self.quarantine = rejected, quarantine


def stage_documents(raw: DataFrame, work: str, on_error: str = "quarantine") -> DataFrame:
    """Parse the landed documents once, keep the rejected ones in a
    quarantine and the per-window summary beside them, and return the staged
    parsed documents.

    With `on_error` "fail" instead of "quarantine", any rejected document
    raises RejectedDocuments. They are counted while the documents are written.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    seen = Observation()
    parsed = ingest.parse_responses(raw).observe(
        seen, F.count(F.lit(1)).alias("documents"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    docs = L.stage(parsed, f"{work}/documents")
    ingest.quarantine(docs).write.mode("errorifexists").parquet(f"{work}/quarantine")
    if on_error == "fail" and seen.get["rejected"]:
        rejected = raw.sparkSession.read.parquet(f"{work}/quarantine")
        first = [f"{r['response_id']} ({r['reason']})" for r in
                 rejected.select("fetched_at", "response_id", "reason").sort("fetched_at", "response_id").take(20)]
        raise RejectedDocuments(seen.get["rejected"], first, f"{work}/quarantine")
    load_summary(docs).write.mode("errorifexists").parquet(f"{work}/load_summary")
    return docs


def latest_batch_points(docs: DataFrame, work: str) -> DataFrame:
    """Points of the winning document of every dataset, area and day,
    staged once for all tables."""
    return L.stage(L.latest_points(docs), f"{work}/points")


def price_batch(spark: SparkSession, root: str) -> DataFrame:
    """The price batch of the landed documents: flattened prices of the
    latest fetch covering each area and day."""
    work = new_work_dir(spark, "price-batch")
    raw = read_table(spark, root, "api_responses").filter(F.col("dataset") == "prices")
    docs = stage_documents(raw, work)
    return L.dataset_batch(latest_batch_points(docs, work), "prices")


# -- range operations on prices ----------------------------------------------

def run_delete_range(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 1, 1),
                     end: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """Stored prices after removing the rows of an inclusive day range."""
    return L.delete_range(read_table(spark, root, "prices"), start, end)


def run_replace_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices with each area's batch day range replaced by the
    batch; in-range days the batch lacks disappear."""
    batch = price_batch(spark, root)
    return L.replace_days(read_table(spark, root, "prices"), batch, L.range_days(batch),
                          PRICE_COLUMNS)


def run_replace_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices with every calendar month touched by the batch
    replaced whole, per area."""
    batch = price_batch(spark, root)
    return L.replace_days(read_table(spark, root, "prices"), batch, L.month_days(batch),
                          PRICE_COLUMNS)


def append_with_ids(stored: DataFrame, batch: DataFrame, work: str,
                    loaded_date: dt.date = AS_OF, loaded_time: str = LOAD_TIME) -> DataFrame:
    """The batch rows as they are appended: fresh ids above the stored
    maximum, increasing with the day, and the load stamp."""
    base = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    base_value = base.first()["m"]
    rows = L.number_rows(batch.select(*PRICE_COLUMNS), "day", base_value)
    return L.stamp(rows, loaded_date, loaded_time).select(*PRICES.columns)


def run_append_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Append the price batch to a store made from the stored prices and
    return the appended rows."""
    work = new_work_dir(spark, "append")
    store = attach_tables(spark, root, f"{work}/store", names=("prices",))
    batch = price_batch(spark, root)
    rows = append_with_ids(store.read("prices"), batch, work)
    staged = L.stage(rows, f"{work}/appended")
    months = store.write_months("prices", staged)
    top = staged.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    store.commit({}, {"prices": top}, appended={"prices": months})
    return staged


def run_audit_price_reload(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices whose value differs from the latest fetched value of
    the same natural key."""
    stored = read_table(spark, root, "prices")
    key = list(PRICES.natural_key)
    diff = reload_changes(stored, price_batch(spark, root).select(*key, "price"), key, "price")
    return diff.select(F.col("id").alias("row_id"), *key, F.col("price").alias("old_price"),
                       F.col("new_value").alias("new_price"))


# -- store loads ---------------------------------------------------------------

def _month(col: str = "day"):
    return F.date_format(F.trunc(col, "month"), "yyyy-MM-dd")


def touched_months(plan: dict[str, tuple[DataFrame, DataFrame]]) -> dict[str, tuple[list[str], int]]:
    """For every table of a load, the calendar months its batch or its
    cleared days touch and the number of batch rows, found in one job. The
    result is bounded by tables x months of the load's span, not by rows."""
    parts = []
    for name, (batch, cleared) in plan.items():
        parts.append(batch.groupBy(_month().alias("m")).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("t"), "m", "n"))
        parts.append(cleared.select(_month().alias("m")).distinct()
                     .select(F.lit(name).alias("t"), "m", F.lit(0).cast("bigint").alias("n")))
    rows = reduce(DataFrame.unionByName, parts).collect()
    out: dict[str, tuple[set, int]] = {name: (set(), 0) for name in plan}
    for r in rows:
        months, n = out[r["t"]]
        if r["m"] is not None:
            months.add(r["m"])
        out[r["t"]] = (months, n + int(r["n"]))
    return {name: (sorted(m), n) for name, (m, n) in out.items()}


def rewrite_months(store: Store, name: str, batch: DataFrame, cleared: DataFrame,
                   months: list[str], rows: int, loaded_date: dt.date, loaded_time: str
                   ) -> tuple[dict[str, str | None], int]:
    """Rewrite the given months of one table: stored rows outside the
    cleared area-days stay, batch rows are added with new ids above the
    table's high id and the load stamp. `batch` must be a deterministic
    scan (staged). Returns month -> new folder (None when the month became
    empty) and the new high id."""
    spec = FACT_TABLES[name]
    base = store.max_id(name)
    new = L.number_rows(batch.select("geo_id", *spec.business_names), "day", base)
    new = L.stamp(new, loaded_date, loaded_time).select(*spec.columns)
    kept = L.remove_days(store.read(name, months), cleared).select(*spec.columns)
    folders = store.write_months(name, kept.unionByName(new))
    return {m: folders.get(m) for m in months}, base + rows


def commit_tables(store: Store, plan: dict[str, tuple[DataFrame, DataFrame]],
                  loaded_date: dt.date, loaded_time: str, base_version: int,
                  batch_id: str | None = None,
                  before_publish: Callable[[], None] | None = None,
                  extra: dict[str, dict[str, str | None]] | None = None,
                  stream: str | None = None,
                  touched: dict[str, tuple[list[str], int]] | None = None) -> None:
    """Rewrite every table of `plan` (table -> (batch, cleared area-days))
    and publish them, with any `extra` month folders, in one manifest.
    `touched` is the plan's touched_months where the caller has them."""
    replaced, max_ids = dict(extra or {}), {}
    for name, (months, rows) in (touched or touched_months(plan)).items():
        if not months:
            continue
        batch, cleared = plan[name]
        replaced[name], max_ids[name] = rewrite_months(store, name, batch, cleared, months, rows,
                                                       loaded_date, loaded_time)
    if before_publish is not None:
        before_publish()
    store.commit(replaced, max_ids, batch_id=batch_id, base_version=base_version, stream=stream)


def load_incremental(store: Store, raw: DataFrame, work: str, as_of: dt.date = AS_OF,
                     epoch: dt.date = EPOCH, loaded_time: str = LOAD_TIME,
                     before_publish: Callable[[], None] | None = None,
                     on_error: str = "quarantine") -> DataFrame:
    """Daily load. Each table keeps its own high-water mark per area: only
    points on days after that table's latest stored day (from `epoch` where
    it has none, as for a new area or an empty store) through `as_of` count. For each table and area the batch's own
    first-to-last day range is replaced, missing days included. With `on_error`
    "fail", a rejected document stops the load before anything is published
    (see stage_documents). Returns the coverage of the store after the load."""
    version = store.manifest()["version"]
    docs = stage_documents(raw, work, on_error)
    points = latest_batch_points(docs, work)
    last = store.last_days().withColumnRenamed("table_name", "dataset")
    start = F.coalesce(F.date_add("last_day", 1), F.lit(epoch))
    due = L.stage(points.join(last, ["dataset", "geo_id"], "left").filter(
        F.col("day").between(start, F.lit(as_of))).drop("last_day"), f"{work}/due")
    plan = {}
    for name in FACT_TABLES:
        batch = L.dataset_batch(due, name)
        plan[name] = (batch, L.range_days(batch))
    commit_tables(store, plan, as_of, loaded_time, version, before_publish=before_publish)
    return coverage(store.tables(), as_of)


def backfill(store: Store, raw: DataFrame, work: str, as_of: dt.date = AS_OF,
             loaded_time: str = LOAD_TIME,
             before_publish: Callable[[], None] | None = None,
             on_error: str = "quarantine") -> DataFrame:
    """Reload history: every calendar window (year, or month for prices)
    of an area that receives a point is replaced whole; failed windows are
    skipped, or stop the load with `on_error` "fail", and other windows keep
    their rows. Returns the coverage of the
    store after the load."""
    version = store.manifest()["version"]
    docs = stage_documents(raw, work, on_error)
    points = latest_batch_points(docs, work).filter(F.col("day") <= F.lit(as_of))
    plan = {}
    for name in FACT_TABLES:
        batch = L.dataset_batch(points, name)
        plan[name] = (batch, L.window_days(batch, WINDOW_UNIT[name]))
    commit_tables(store, plan, as_of, loaded_time, version, before_publish=before_publish)
    return coverage(store.tables(), as_of)


def update_audited(store: Store, updates: dict[str, DataFrame], work: str,
                   as_of: dt.date = AS_OF, loaded_time: str = LOAD_TIME,
                   batch_id: str | None = None) -> DataFrame:
    """Apply update batches (new images keyed by id) to the stored tables
    and append one audit row per changed audited cell; facts and audit rows
    are published together. Applying the same images again changes and logs
    nothing, so a rerun after a stop is safe; a batch with a `batch_id` that
    was applied before is skipped. Returns the appended audit rows."""
    spark = store.spark
    empty = spark.createDataFrame([], "audit_id bigint, table_name string, row_id bigint, "
                                      "column_name string, old_value string, "
                                      "new_value string, loaded_date date")
    if batch_id is not None and store.applied(batch_id):
        return empty
    version = store.manifest()["version"]
    # New images of stored rows only, beside the old values of the audited
    # columns, with the month each row leaves and the month it lands in; one
    # scan of these columns per table. An id given twice in a batch keeps one
    # image (the greatest), so a stored row never doubles.
    matched = {}
    for name, spec in FACT_TABLES.items():
        if name not in updates:
            continue
        up = (updates[name].groupBy("id")
              .agg(F.max(F.struct(*spec.business_names)).alias("u")).select("id", "u.*"))
        where = store.read(name).select("id", month_key(name).alias("old_month"),
                                        *[F.col(c).alias(f"o_{c}") for c in spec.audited])
        matched[name] = L.stage(up.join(where, "id", "inner").withColumn("new_month", month_key(name)),
                                f"{work}/{name}-matched")
    parts = [m.select(F.lit(n).alias("t"), F.explode(F.array("old_month", "new_month")).alias("m"))
             for n, m in matched.items()]
    months: dict[str, list[str]] = {n: [] for n in matched}
    if parts:
        for r in reduce(DataFrame.unionByName, parts).distinct().collect():
            months[r["t"]].append(r["m"])
    replaced, changes = {}, []
    for name, up in matched.items():
        if not months[name]:
            continue
        spec = FACT_TABLES[name]
        stored = store.read(name, sorted(months[name]))
        images = up.select("id", *[F.col(c).alias(f"n_{c}") for c in spec.business_names],
                           F.lit(True).alias("_hit"))
        # The audit needs the matched rows alone. One scan of the touched months
        # rewrites them, in which a matched row takes its new business columns.
        changes.append(paired_changes(up.select(
            F.col("id").alias("row_id"), *[f"o_{c}" for c in spec.audited],
            *[F.col(c).alias(f"n_{c}") for c in spec.audited]), spec))
        business = set(spec.business_names)
        content = stored.join(images, "id", "left").select(*[
            F.when(F.col("_hit"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
            if c in business else F.col(c) for c in spec.columns])
        folders = store.write_months(name, content)
        replaced[name] = {m: folders.get(m) for m in sorted(months[name])}
    if not changes:
        store.commit(replaced, {}, batch_id=batch_id, base_version=version)
        return empty
    cells = L.stage(reduce(DataFrame.unionByName, changes), f"{work}/audit-cells")
    base = store.max_id(AUDIT_LOG)
    audit = L.number_rows(cells, "table_name", base, name="audit_id")
    audit = L.stamp(audit, as_of, loaded_time).select(
        "audit_id", *AUDIT_COLUMNS, "loaded_date", "loaded_time")
    audit = L.stage(audit, f"{work}/audit")
    appended = store.write_months(AUDIT_LOG, audit)
    rows = audit.count()
    store.commit(replaced, {AUDIT_LOG: base + rows}, batch_id=batch_id, base_version=version,
                 appended={AUDIT_LOG: appended})
    return audit.select("audit_id", *AUDIT_COLUMNS, "loaded_date")


# -- jobs over an export -----------------------------------------------------------

def _fresh_store(spark: SparkSession, root: str, purpose: str) -> tuple[Store, str]:
    work = new_work_dir(spark, purpose)
    return attach_tables(spark, root, f"{work}/store"), work


def run_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Import the stored tables into a fresh store and run the daily load
    of the landed documents against it."""
    store, work = _fresh_store(spark, root, "incremental")
    return load_incremental(store, read_table(spark, root, "api_responses"), f"{work}/load")


def run_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Import the stored tables into a fresh store and backfill the landed
    documents into it."""
    store, work = _fresh_store(spark, root, "backfill")
    return backfill(store, read_table(spark, root, "api_responses"), f"{work}/load")


def run_update_audited(spark: SparkSession, root: str) -> DataFrame:
    """Import the stored tables into a fresh store and apply the pending
    update batches with their audit rows."""
    store, work = _fresh_store(spark, root, "update")
    updates = {n: read_table(spark, root, f"{n}_updates") for n in FACT_TABLES}
    return update_audited(store, updates, f"{work}/update")
