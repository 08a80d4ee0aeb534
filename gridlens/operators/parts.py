"""Dealing rows into parts that fit into a task's memory, however large the table.

Spark sizes its parts by packed bytes. Columns that repeat pack so well that one
part can hold tens of millions of rows, whose keys a task then has to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a part, on average, while there are few enough parts.
PART_ROWS = 1 << 19
#: Up to so many parts, Spark writes dealt rows straight to disk. With more, each task
#: first gathers all that it read in memory.
MOST_PARTS = 200


def in_parts(rows: DataFrame, *key: str, most: int | None = None) -> DataFrame:
    """The rows dealt by key, about PART_ROWS to a part. `most` is a number that they
    don't exceed, if known; else they are counted, which costs little for a file.

    There are two parts at least: a union of tables with one part each is a single
    task, which would keep the keys of all these tables at once."""
    count = rows.count() if most is None else most
    return rows.repartition(max(2, min(MOST_PARTS, count // PART_ROWS + 1)), *key)
