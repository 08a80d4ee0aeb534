"""Helpers that the corpus operators share: reading, staging and word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import new_work_dir

#: A word is a run of characters other than space and the ASCII controls tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder; the path may be on any store Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Relay:
    """A table staged again and again, of which the disk keeps only the last state."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose, self._path = spark, purpose, None

    def stage(self, df: DataFrame) -> DataFrame:
        before, self._path = self._path, new_work_dir(self._spark, self._purpose)
        df.write.parquet(self._path)
        if before is not None:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(self._path)


def word_count(text: Column) -> Column:
    """Words of a text as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
