"""Packing vector columns into blocks of bounded size for numpy work inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding), one row per id, of vectors that are not null and hold only finite numbers.

    Of several vectors under one id the smallest in array order counts. Rows without vec_id are left out.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def width(vectors: DataFrame, vector: str) -> int:
    """Components of the longest vector; shorter ones count as filled up with zeros."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def stacked(rows, dimensions: int, dtype) -> np.ndarray:
    """Matrix of a series of vectors, filled up with zeros."""
    if all(len(r) == dimensions for r in rows):
        return np.array(rows.tolist() if len(rows) else np.zeros((0, dimensions)), dtype).reshape(-1, dimensions)
    out = np.zeros((len(rows), dimensions), dtype)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out
