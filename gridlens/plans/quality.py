"""Coverage and data-quality reports over the stored tables: row counts and
date spans, missing days, pending fetch ranges, repeated natural keys, price
slot completeness and audit-log activity."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.labels import AS_OF, EPOCH
from gridlens.operators.parts import in_parts
from gridlens.schemas import FACT_TABLES
from gridlens.sources.tables import read_facts, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def coverage(tables: dict[str, DataFrame], as_of: dt.date | None = None) -> DataFrame:
    """Row count and first and last day of each table, one row per table
    even when empty; with `as_of`, also the rows written on that day."""
    parts = []
    for name in FACT_TABLES:
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if as_of is not None:
            aggs.append(F.coalesce(F.count_if(F.col("loaded_date") == F.lit(as_of)),
                                   F.lit(0)).cast("bigint").alias("loaded_today"))
        aggs += [F.min("day").alias("first_day"), F.max("day").alias("last_day")]
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def pending_ranges(tables: dict[str, DataFrame], as_of: dt.date = AS_OF,
                   epoch: dt.date = EPOCH) -> DataFrame:
    """Days still to fetch per table and area: from the day after that
    table's own latest day (epoch when it has none) through as_of."""
    last = _union([tables[n].groupBy("geo_id").agg(F.max("day").alias("last_day"))
                   .select(F.lit(n).alias("table_name"), "geo_id", "last_day")
                   for n in FACT_TABLES])
    return pending_after(last, as_of, epoch)


def pending_after(last: DataFrame, as_of: dt.date = AS_OF, epoch: dt.date = EPOCH) -> DataFrame:
    """Pending ranges from each table's latest day per area (`last`:
    table_name, geo_id, last_day). Every area known to any table gets a
    range for every table; rows without an area always start at the epoch."""
    def known(name: str):
        return F.max(F.when((F.col("table_name") == name) & F.col("geo_id").isNotNull(),
                            F.col("last_day")))

    areas = last.groupBy("geo_id").agg(F.array(*[
        F.struct(F.lit(n).alias("table_name"), known(n).alias("last_day")) for n in FACT_TABLES
    ]).alias("tables"))
    start = F.coalesce(F.date_add("last_day", 1), F.lit(epoch))
    out = areas.select("geo_id", F.inline("tables")).select(
        "table_name", "geo_id", "last_day", start.alias("pending_start"),
        F.lit(as_of).alias("pending_end"))
    out = out.filter(F.col("pending_start") <= F.col("pending_end"))
    return out.withColumn("pending_days",
                          (F.datediff("pending_end", "pending_start") + 1).cast("int"))


def data_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing days of each table and area between its first and last day.

    One pass per table: the distinct stored days of each area, each paired
    with the next stored day; the days strictly between them are the gaps.
    The window holds one row per stored day of an area, a calendar bound."""
    parts = []
    for name in FACT_TABLES:
        present = (tables[name].filter(F.col("day").isNotNull())
                   .select("geo_id", "day").distinct())
        nxt = F.lead("day").over(Window.partitionBy("geo_id").orderBy("day"))
        pairs = present.select("geo_id", "day", nxt.alias("next_day")).filter(
            F.datediff("next_day", "day") > 1)
        gaps = pairs.select("geo_id", F.explode(F.sequence(
            F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"))
        parts.append(gaps.select(F.lit(name).alias("table_name"), "geo_id", "day"))
    return _union(parts)


def duplicate_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct natural keys, keys held by two or more rows, and
    the surplus rows beyond the first of each key (nulls compare equal)."""
    parts = []
    for name, spec in FACT_TABLES.items():
        key = spec.natural_key
        per_key = in_parts(tables[name], *key).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        agg = per_key.agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
            F.sum(F.col("n") - 1).alias("surplus_rows"))
        parts.append(agg.select(
            F.lit(name).alias("table_name"), F.col("keys").cast("bigint"),
            F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
            F.coalesce(F.col("surplus_rows"), F.lit(0)).cast("bigint").alias("surplus_rows")))
    return _union(parts)


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Price natural keys stored more than once, with the competing values
    and the most recently loaded row. Aggregates per key and price first, so
    the distinct price count needs no distinct aggregate; one shuffle by key
    serves both steps."""
    key = list(FACT_TABLES["prices"].natural_key)
    latest = F.struct("loaded_date", "loaded_time", "id", "price")
    per_price = in_parts(prices, *key).groupBy(*key, "price").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.max(latest).alias("latest"))
    per_key = per_price.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.min("min_id").alias("min_id"), F.max("max_id").alias("max_id"),
        F.count("price").alias("distinct_prices"), F.max("latest").alias("latest"))
    return per_key.filter(F.col("rows") >= 2).select(
        *key, F.col("rows").cast("bigint"), "min_id", "max_id",
        F.col("distinct_prices").cast("bigint"),
        F.col("latest.id").alias("latest_id"), F.col("latest.price").alias("latest_price"))


def _hours_in_day(day: str = "day"):
    d = F.col(day)
    last_sunday = (F.dayofweek(d) == 1) & (F.month(F.date_add(d, 7)) != F.month(d))
    return (F.when(last_sunday & (F.month(d) == 3), 23)
            .when(last_sunday & (F.month(d) == 10), 25).otherwise(24))


def price_slot_completeness(prices: DataFrame) -> DataFrame:
    """Per area, day and series: distinct (time, offset) slots against the
    expected hourly or quarter-hourly count, allowing for clock changes. One
    shuffle by area, day and series serves both the slots and their count."""
    rows = prices.filter(F.col("day").isNotNull() & F.col("local_time").isNotNull()
                         & F.col("series").isNotNull())
    per_slot = in_parts(rows, "geo_id", "day", "series", most=prices.count()).groupBy(
        "geo_id", "day", "series", "local_time", "utc_offset").agg(F.count(F.lit(1)).alias("n"))
    agg = per_slot.groupBy("geo_id", "day", "series").agg(
        F.count(F.lit(1)).alias("slots"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
        F.max(F.substring("local_time", 4, 2) != F.lit("00")).alias("sub_hourly"))
    per_hour = F.when(F.col("sub_hourly"), 4).otherwise(1)
    out = agg.select("geo_id", "day", "series", _hours_in_day().alias("hours_in_day"),
                     per_hour.alias("per_hour"), F.col("slots").cast("bigint"),
                     F.col("extra_rows").cast("bigint"))
    out = out.withColumn("expected_slots", (F.col("hours_in_day") * F.col("per_hour")).cast("bigint"))
    return out.select("geo_id", "day", "series", "hours_in_day", "per_hour", "slots",
                      "expected_slots", (F.col("slots") == F.col("expected_slots")).alias("complete"),
                      "extra_rows")


def audit_log_activity(audit_log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Audit rows per table, column and month, with the changes whose row no
    longer exists in the named table."""
    keys = audit_log.select("table_name", "row_id").distinct()
    ids = _union([tables[n].select(F.lit(n).alias("table_name"), F.col("id").alias("row_id"))
                  for n in FACT_TABLES])
    # Stream the fact ids against the (smaller) distinct audited keys.
    alive = ids.join(keys, ["table_name", "row_id"], "left_semi").distinct() \
        .withColumn("alive", F.lit(True))
    a = audit_log.join(alive, ["table_name", "row_id"], "left")
    return a.groupBy("table_name", "column_name",
                     F.trunc("loaded_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("row_id").alias("changed_rows"),
        F.count_if(F.col("alive").isNull()).alias("orphan_changes"),
        F.count_if(F.col("old_value").isNotNull() & F.col("new_value").isNull()).alias("to_null"),
        F.count_if(F.col("old_value").isNull() & F.col("new_value").isNotNull()).alias("from_null"))


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(read_facts(spark, root))


def run_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    return coverage(read_facts(spark, root), as_of=AS_OF)


def run_pending_ranges(spark: SparkSession, root: str) -> DataFrame:
    return pending_ranges(read_facts(spark, root))


def run_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    return data_gaps(read_facts(spark, root))


def run_duplicate_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_key_counts(read_facts(spark, root))


def run_duplicate_price_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_price_keys(read_table(spark, root, "prices"))


def run_price_slot_completeness(spark: SparkSession, root: str) -> DataFrame:
    return price_slot_completeness(read_table(spark, root, "prices"))


def run_audit_log_activity(spark: SparkSession, root: str) -> DataFrame:
    return audit_log_activity(read_table(spark, root, "audit_log"), read_facts(spark, root))
