"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, without null or non-finite
    components, and not all zeros."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    return np.stack(column.to_numpy()).astype(float)


def directions(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def planes(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Normals of random hyperplanes, as columns; the same wherever they are drawn."""
    return np.random.default_rng([seed, dimensions]).normal(size=(dimensions, count))


def agreement(cosine: np.ndarray | float) -> np.ndarray | float:
    """The probability that a random hyperplane has two vectors on one side."""
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
