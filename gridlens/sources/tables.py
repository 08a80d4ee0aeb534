"""Scans of exported tables: one Parquet file or folder per table under a root
folder, read with the declared schema so that a missing optional column or a
drifted physical type never changes a report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.schemas import (API_RESPONSES_SCHEMA, AUDIT_LOG_SCHEMA, FACT_TABLES,
                              LIFE_SIGNS_SCHEMA, LOAD_MARKS_SCHEMA, MONTHLY_SUMS, SILENCE_LOG_SCHEMA)


def _on_store(path: str):
    """The file system of a path, as the active session reads it, and the path on it."""
    sc = SparkSession.getActiveSession().sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()), target


def _exists(path: str) -> bool:
    if SparkSession.getActiveSession() is None:
        return os.path.exists(path)
    store, target = _on_store(path)
    return store.exists(target)


def is_file(path: str) -> bool:
    store, target = _on_store(path)
    return store.exists(target) and store.getFileStatus(target).isFile()


def table_path(root: str, name: str) -> str:
    """A table's Parquet file or folder: name.parquet, else name."""
    path = f"{root.rstrip('/')}/{name}"
    return path if not _exists(f"{path}.parquet") and _exists(path) else f"{path}.parquet"


def schema_of(name: str) -> T.StructType:
    if name in FACT_TABLES:
        return FACT_TABLES[name].schema
    if name.endswith("_updates") and name[: -len("_updates")] in FACT_TABLES:
        return FACT_TABLES[name[: -len("_updates")]].update_schema
    if name == "audit_log":
        return AUDIT_LOG_SCHEMA
    if name == "api_responses":
        return API_RESPONSES_SCHEMA
    if name == "load_marks":
        return LOAD_MARKS_SCHEMA
    if name == "life_signs":
        return LIFE_SIGNS_SCHEMA
    if name == "silence_log":
        return SILENCE_LOG_SCHEMA
    sums = dict(MONTHLY_SUMS.values())
    if name in sums:
        return sums[name]
    raise KeyError(f"unknown table {name!r}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    schema = schema_of(name)
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_facts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five fact tables of an export, by name."""
    return {name: read_table(spark, root, name) for name in FACT_TABLES}
