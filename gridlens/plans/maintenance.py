"""Upkeep of the stored tables: removing points that were loaded more than
once, and rebuilding the tables as they stood at the end of a past day."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.labels import RESTORE_DAY
from gridlens.operators import load as L
from gridlens.operators.parts import PART_ROWS, in_parts
from gridlens.schemas import FACT_TABLES, TableSpec
from gridlens.session import new_work_dir
from gridlens.sources.store import Store, attach_tables, month_key
from gridlens.sources.tables import read_facts, read_table

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: The folder of removed rows beside those of the months.
SURPLUS = "surplus"


# -- points loaded more than once ----------------------------------------------

def _key_number(spec: TableSpec) -> Column:
    """A number that rows with the same natural key share. A row with a null in
    its key has its own."""
    return F.xxhash64(*spec.natural_key, _alone(spec))


def _alone(spec: TableSpec) -> Column:
    """The id of a row with a null in its natural key, else null."""
    return F.when(reduce(Column.__or__, [F.col(c).isNull() for c in spec.natural_key]), F.col("id"))


def repeating_months(stored: DataFrame, spec: TableSpec) -> dict[str, int]:
    """The months that hold a natural key more than once, with their numbers of rows.

    Only a number for each key is compared. Two keys can share one, so a month
    may be named in vain, but none is missed.
    """
    keys = stored.select("day", _key_number(spec).alias("key"), _alone(spec).isNull().alias("whole"))
    months = (in_parts(keys, "key", most=stored.count()).groupBy("day", "key", "whole")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("day")
              .agg(F.sum("n").alias("rows"), F.max(F.col("whole") & (F.col("n") > 1)).alias("repeats"))
              .groupBy(month_key(spec.name).alias("month"))
              .agg(F.sum("rows").alias("rows"), F.max("repeats").alias("repeats")))
    return {r["month"]: r["rows"] for r in months.where("repeats").collect()}


def with_kept(stored: DataFrame, spec: TableSpec, months: dict[str, int]) -> DataFrame:
    """Stored rows of these months with kept_id and kept_value of the last loaded row of
    their natural key, which is the row itself if there is a null in its key.

    One shuffle brings equal keys together and leaves few months to a task, so
    that the rows can be written by month from there.
    """
    shares = max(months.values()) * 4 // PART_ROWS + 1
    dealt = in_parts(
        stored.withColumns({"_month": month_key(spec.name), "_share": F.pmod(_key_number(spec), F.lit(shares)),
                            "_alone": _alone(spec)}), "_month", "_share", most=sum(months.values()))
    last_first = Window.partitionBy("_month", "_share", *spec.natural_key, "_alone").orderBy(
        *[F.desc(c) for c in ("loaded_date", "loaded_time", "id", spec.measure)])
    return dealt.withColumns({"kept_id": F.first("id").over(last_first),
                              "kept_value": F.first(spec.measure).over(last_first)})


def deduplicate_store(store: Store, work: str) -> DataFrame:
    """Keep only the last loaded row of each natural key in all five tables.

    Months that hold a repeated key are written anew, and their surplus rows apart;
    these go with all their columns to `work`/removed/<table> before all months are
    published together. Returns one row per removed row.
    """
    version = store.manifest()["version"]
    replaced, removed = {}, []
    for name, spec in FACT_TABLES.items():
        months = repeating_months(store.read(name), spec)
        folders = {}
        if months:
            rows = with_kept(store.read(name, months), spec, months)
            folders = store.write_months(
                name, rows, F.when(F.col("id") != F.col("kept_id"), SURPLUS).otherwise(F.col("_month")),
                dealt=True, more=["kept_id", "kept_value"])
            replaced[name] = {m: folders.get(m) for m in months}
        schema = T.StructType([*spec.schema, T.StructField("kept_id", T.LongType()),
                               T.StructField("kept_value", T.DoubleType())])
        surplus = L.stage(store.spark.read.schema(schema).parquet(folders[SURPLUS]) if SURPLUS in folders
                          else store.spark.createDataFrame([], schema), f"{work}/removed/{name}")
        removed.append(surplus.select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "kept_id",
            F.col(spec.measure).alias("old_value"), "kept_value"))
    if replaced:
        store.commit(replaced, {}, base_version=version)
    return reduce(DataFrame.unionByName, removed)


# -- a past state ----------------------------------------------------------------

#: The type of every business column, by table and column.
CELL_TYPES = {(name, c): t.typeName() for name, spec in FACT_TABLES.items() for c, t in spec.business}


def _one_of(columns: list[tuple[str, str]]) -> Column:
    return F.struct("table_name", "column_name").isin(
        [F.struct(F.lit(t), F.lit(c)) for t, c in columns]) if columns else F.lit(False)


def readable(text: Column) -> Column:
    """Whether a logged text is null or a value of its column's type; the row
    names the column by table_name and column_name."""
    return text.isNull() | (
        F.when(_one_of([k for k, t in CELL_TYPES.items() if t == "date"]),
               text.rlike(DATE_TEXT) & text.try_cast("date").isNotNull())
        .when(_one_of([k for k, t in CELL_TYPES.items() if t == "double"]), text.rlike(NUMBER_TEXT))
        .otherwise(True))


def undone_cells(audit_log: DataFrame, day: dt.date) -> DataFrame:
    """Cells changed after `day` with the value they had then: the old value
    of the first later change. Columns table_name, row_id, column_name,
    restored_value, undone_changes and readable, which tells whether the text
    is a value of the column's type."""
    first = F.min(F.struct("loaded_date", "loaded_time", "audit_id", "old_value"))
    return (audit_log.where((F.col("loaded_date") > F.lit(day)) & _one_of(list(CELL_TYPES)))
            .groupBy("table_name", "row_id", "column_name")
            .agg(first["old_value"].alias("restored_value"),
                 F.count(F.lit(1)).alias("undone_changes"))
            .withColumn("readable", readable(F.col("restored_value"))))


def restored_table(stored: DataFrame, cells: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of a table that existed, with their readable cells set back."""
    per_row = cells.where(F.col("readable") & (F.col("table_name") == spec.name)).groupBy(
        F.col("row_id").alias("id")).agg(*[
            F.max(F.when(F.col("column_name") == c, F.struct("restored_value"))).alias(f"_old_{c}")
            for c in spec.business_names])
    types = dict(spec.business)
    return stored.join(per_row, "id", "left").select(*[
        F.when(F.col(f"_old_{c}").isNotNull(),
               F.col(f"_old_{c}.restored_value").try_cast(types[c])).otherwise(F.col(c)).alias(c)
        if c in types else F.col(c) for c in spec.columns])


def restore_as_of(tables: dict[str, DataFrame], audit_log: DataFrame, day: dt.date,
                  work: str) -> DataFrame:
    """Write each table as it stood at the end of `day` to `work`/restored/<table>
    and return one row per cell that the audit log sets back.

    Rows loaded later are left out, and rows deleted since cannot return. A
    cell whose logged text is no value of its type keeps its stored value and
    is reported as unreadable. The given tables are only read.
    """
    cells = L.stage(undone_cells(audit_log, day), f"{work}/cells")
    reports = []
    for name, spec in FACT_TABLES.items():
        existed = in_parts(tables[name].where(F.col("loaded_date") <= F.lit(day)), "id",
                           most=tables[name].count())
        restored_table(existed, cells, spec).write.parquet(f"{work}/restored/{name}")
        reports.append(cells.where(F.col("table_name") == name).join(
            existed.select(F.col("id").alias("row_id")), "row_id", "left_semi"))
    return reduce(DataFrame.unionByName, reports).select(
        "table_name", "row_id", "column_name", "restored_value", "undone_changes",
        F.when(F.col("readable"), "restored").otherwise("unreadable").alias("status"))


# -- jobs over an export -----------------------------------------------------------

def run_deduplicate_store(spark: SparkSession, root: str) -> DataFrame:
    """Attach the stored tables to a fresh store and clean it of repeated points."""
    work = new_work_dir(spark, "deduplicate")
    return deduplicate_store(attach_tables(spark, root, f"{work}/store"), work)


def run_restore_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored tables as of the restore day beside the originals."""
    return restore_as_of(read_facts(spark, root), read_table(spark, root, "audit_log"), RESTORE_DAY,
                         new_work_dir(spark, "restore"))
