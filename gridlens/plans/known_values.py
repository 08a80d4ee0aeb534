"""What was known when: every stored figure with the days on which the store
held that value.

Rows of all tables share one layout here. A stored row is one or more versions,
each true from one day to the next change of the audit log; the versions of a
figure's rows are then laid over each other, the last loaded row on top.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.plans.maintenance import readable
from gridlens.schemas import FACT_TABLES, TableSpec
from gridlens.sources.tables import read_facts, read_table

#: Columns that name a figure, and those of them that a correction can change.
FIGURE = ("table_name", "geo_id", "day", "label", "flow", "local_time", "utc_offset")
CELLS = {"day": "date", "label": "string", "flow": "string", "local_time": "string",
         "utc_offset": "string", "value": "double"}


def _shared_names(spec: TableSpec) -> dict[str, str]:
    """The table's columns by their names in the shared layout."""
    own = {"label": spec.label, "value": spec.measure}
    return {cell: own.get(cell, cell) for cell in CELLS if own.get(cell, cell) in spec.business_names}


def _in_shared_layout(stored: DataFrame, spec: TableSpec) -> DataFrame:
    names = _shared_names(spec)
    return stored.select(
        F.lit(spec.name).alias("table_name"), "id", "geo_id", "loaded_date", "loaded_time",
        *[(F.col(names[c]) if c in names else F.lit(None)).cast(t).alias(c) for c, t in CELLS.items()])


def _changes(audit_log: DataFrame) -> DataFrame:
    """Per changed row, the value that each cell had before each day of changes."""
    cells = F.create_map(*[F.lit(text) for spec in FACT_TABLES.values()
                           for cell, column in _shared_names(spec).items()
                           for text in (f"{spec.name}.{column}", cell)])
    first = F.min(F.struct("loaded_time", "audit_id", "old_value", "readable"))["old_value"]
    known = F.min(F.struct("loaded_time", "audit_id", "old_value", "readable"))["readable"]
    return (audit_log.withColumn("readable", readable(F.col("old_value")))
            .withColumn("cell", F.try_element_at(cells, F.concat_ws(".", "table_name", "column_name")))
            .where("cell IS NOT NULL")
            .groupBy("table_name", F.col("row_id").alias("id"), "cell", "loaded_date")
            .agg(first.alias("old_value"), known.alias("readable"))
            .groupBy("table_name", "id")
            .agg(F.collect_list(F.struct(F.col("loaded_date").alias("changed"), "cell", "old_value",
                                         "readable")).alias("changes")))


def row_versions(rows: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Rows in the shared layout, once for each span of days without a change:
    from known_from until the day before `until`, which is null for the present."""
    changes, loaded = F.col("changes"), F.col("loaded_date")

    def as_of(day: Column, until: Column) -> Column:
        def cell(name: str, kind: str) -> Column:
            later = F.array_min(F.filter(changes, lambda c: (c["cell"] == name) & (c["changed"] > day)))
            return F.when(F.coalesce(later["readable"], F.lit(False)),
                          later["old_value"].try_cast(kind)).otherwise(F.col(name)).alias(name)
        return F.struct(day.alias("known_from"), until.alias("until"),
                        *[cell(c, t) for c, t in CELLS.items()])

    def true_from(name: str) -> Column:
        own = {"known_from": loaded, "until": F.lit(None).cast("date")}.get(name, F.col(name))
        return F.when(changes.isNull(), own).otherwise(F.col("version")[name]).alias(name)

    # Most rows never changed; they pass without an array of versions.
    starts = F.when(changes.isNotNull(), F.array_sort(F.array_union(F.array(loaded), F.transform(
        F.filter(changes, lambda c: c["changed"] > loaded), lambda c: c["changed"]))))
    return (rows.join(_changes(audit_log), ["table_name", "id"], "left").withColumn("starts", starts)
            .withColumn("version", F.explode_outer(F.when(changes.isNotNull(), F.transform(
                "starts", lambda day, i: as_of(day, F.get("starts", i + 1))))))
            .select("table_name", "id", "geo_id", "loaded_date", "loaded_time",
                    *[true_from(c) for c in ("known_from", "until", *CELLS)]))


def known_values(tables: dict[str, DataFrame], audit_log: DataFrame) -> DataFrame:
    """One row per figure and unbroken run of days on which the store held the
    same value for it. known_to is null while the value still stands.

    A figure is a natural key without nulls; its value is that of the last loaded
    row, as the audit log tells for each past day. Logged texts that are no value
    of their column change nothing, and rows deleted since are unknown.
    """
    rows = reduce(DataFrame.unionByName, [
        _in_shared_layout(tables[name], spec) for name, spec in FACT_TABLES.items()])
    named = (F.col("geo_id").isNotNull() & F.col("day").isNotNull() & F.col("label").isNotNull()
             & ((F.col("table_name") != "exchanges") | F.col("flow").isNotNull())
             & ((F.col("table_name") != "prices")
                | (F.col("local_time").isNotNull() & F.col("utc_offset").isNotNull())))
    # Of rows with the same span only the top one matters, so a figure's versions
    # are bounded by the calendar. One shuffle and one sort serve both steps. A number for
    # each figure comes first, as rows sort faster by it than by texts that are mostly alike.
    span = Window.partitionBy("figure", *FIGURE, "known_from", "until").orderBy(
        *[F.desc(c) for c in ("loaded_date", "loaded_time", "id", "value")])
    own = Window.partitionBy("figure", *FIGURE).orderBy("known_from", "until")
    version = F.struct(F.struct("loaded_date", "loaded_time", "id", "value").alias("top"), "known_from", "until")
    versions = (row_versions(rows, audit_log).where(named).repartition(*FIGURE)
                .withColumn("figure", F.xxhash64(*FIGURE))
                .withColumn("place", F.row_number().over(span)).where("place = 1")
                .select(*FIGURE, F.row_number().over(own).alias("nth"), F.collect_list(version).over(
                    own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("versions"))
                .where("nth = 1"))

    def holder(day: Column) -> Column:
        """The last loaded version that is true on a day, if any."""
        return F.array_max(F.filter("versions", lambda v: (v["known_from"] <= day) & (
            v["until"].isNull() | (day < v["until"]))))["top"]

    def turns(state: Column, i: Column) -> Column:
        last = F.get("states", i - 1)
        return (i == 0) | ~state["top"]["value"].eqNullSafe(last["top"]["value"]) | (
            state["top"].isNull() != last["top"].isNull())

    # Most figures have a single version, which is their only period.
    single, only = F.size("versions") == 1, F.get("versions", F.lit(0))
    days = F.when(~single, F.array_sort(F.array_distinct(F.array_compact(F.concat(
        F.transform("versions", lambda v: v["known_from"]), F.transform("versions", lambda v: v["until"]))))))
    period = F.explode_outer(F.transform("turns", lambda s, i: F.struct(
        s["day"].alias("known_from"), F.get("turns", i + 1)["day"].alias("until"), s["top"].alias("top"))))

    def of_period(name: str) -> Column:
        return F.when(single, only[name]).otherwise(F.col("period")[name])

    return (versions
            .withColumn("states", F.transform(days, lambda d: F.struct(d.alias("day"), holder(d).alias("top"))))
            .withColumn("turns", F.filter("states", turns))
            .withColumn("period", period).where(of_period("top").isNotNull())
            .select(*FIGURE, of_period("top")["value"].alias("value"), of_period("known_from").alias("known_from"),
                    F.date_sub(of_period("until"), 1).alias("known_to")))


def run_known_values(spark: SparkSession, root: str) -> DataFrame:
    """Every stored figure of an export with its periods of validity."""
    return known_values(read_facts(spark, root), read_table(spark, root, "audit_log"))
