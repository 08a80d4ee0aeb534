"""The flagship annual report and its headline figures.

The annual breakdown joins three yearly summaries (generation, demand and
exchange partners), each already aggregated to one row per area and year, so
the joins run on small inputs whatever the size of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.expressions import exact_pct, round_half_up
from gridlens.labels import AS_OF, BASE_YEAR, RECENT_SINCE_YEAR
from gridlens.operators.ranking import rank_within
from gridlens.plans.exchanges import top_partners
from gridlens.plans.generation import demand_year_totals, generation_year_summary
from gridlens.sources.tables import read_table


def annual_breakdown(generation: DataFrame, demand: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per area and year present in generation: renewable and total output,
    renewable share, demand, demand ratios, top sources and top partners."""
    gen = generation_year_summary(generation)
    gen = rank_within(gen, ["geo_id"], [F.col("year").asc()], "id")
    dem = demand_year_totals(demand)
    partners = top_partners(exchanges)
    j = (gen.join(dem, ["geo_id", "year"], "left")
         .join(partners, ["geo_id", "year"], "left"))
    return j.select(
        "geo_id", F.col("id").cast("int"), "year",
        round_half_up("renewable").alias("renewable_generation"),
        round_half_up("total").alias("total_generation"),
        exact_pct("renewable", "total").alias("pct_renewable"),
        round_half_up("consumption").alias("total_consumption"),
        exact_pct("renewable", "consumption").alias("pct_renewable_consumption"),
        exact_pct("consumption", "total").alias("pct_consumption"),
        "top_source",
        round_half_up("top_source_total").alias("top_source_mwh"),
        "top_renewable",
        round_half_up("top_renewable_total").alias("top_renewable_mwh"),
        "top_exporter", "top_importer")


def generation_kpis(annual: DataFrame, current_year: int = AS_OF.year,
                    base_year: int = BASE_YEAR, since_year: int = RECENT_SINCE_YEAR) -> DataFrame:
    """Headline generation figures per area from the rounded annual rows:
    mean output of the years before the current one (millions of MWh),
    mean consumption ratio since `since_year` through the current year, and
    the renewable share and top source of the base and current years."""
    year = F.col("year")
    before = year < current_year
    base = year == base_year
    cur = year == current_year
    agg = annual.groupBy("geo_id").agg(
        F.sum(F.when(before, F.col("total_generation").cast("decimal(38,2)"))).alias("gen_sum"),
        F.count(F.when(before, F.col("total_generation"))).alias("gen_n"),
        F.avg(F.when((year >= since_year) & (year <= current_year),
                     F.col("pct_consumption"))).alias("mean_pct_consumption"),
        F.max(F.when(base, F.col("pct_renewable"))).alias("pct_renewable_base"),
        F.max(F.when(base, F.col("top_source"))).alias("top_source_base"),
        F.max(F.when(cur, F.col("pct_renewable"))).alias("pct_renewable_current"),
        F.max(F.when(cur, F.col("top_source"))).alias("top_source_current"),
        F.max(F.when(cur, F.col("pct_renewable_consumption")))
        .alias("pct_renewable_consumption_current"))
    mean_gen = F.when(F.col("gen_n") > 0,
                      F.col("gen_sum").cast("double") / F.col("gen_n") / F.lit(1_000_000.0))
    return agg.select(
        "geo_id", mean_gen.alias("mean_generation_mm"), "mean_pct_consumption",
        "pct_renewable_base", "top_source_base", "pct_renewable_current",
        "top_source_current", "pct_renewable_consumption_current")


def run_annual_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return annual_breakdown(read_table(spark, root, "generation"),
                            read_table(spark, root, "demand"),
                            read_table(spark, root, "exchanges"))


def run_generation_kpis(spark: SparkSession, root: str) -> DataFrame:
    return generation_kpis(annual_breakdown(read_table(spark, root, "generation"),
                                            read_table(spark, root, "demand"),
                                            read_table(spark, root, "exchanges")))
