"""Reproducible global shuffle into shards by a keyed permutation of row numbers.

Rows are numbered in the order of their id. A Feistel network permutes the
numbers; results beyond the row count walk on through the permutation until they
fall inside it. Shard and slot of a row follow from its number alone, and the
inverse names the row at any shard and slot, so no shuffled copy is needed to
find one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ranking import global_position

ROUNDS = 6
SEED = 20_240_229
MASK = 2 ** 64 - 1


def _mixed(half: np.ndarray, round_key: int, mask: np.uint64) -> np.ndarray:
    """Pseudo-random function of one half under a round key (a 64-bit multiply-and-shift mixer)."""
    x = half + np.uint64(round_key)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) & mask


def permute(numbers: np.ndarray, count: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Permutation of 0..count-1 chosen by ``seed``, applied to each number; ``inverse`` undoes it."""
    bits = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask, shift = np.uint64(2 ** bits - 1), np.uint64(bits)
    keys = [(seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) & MASK for r in range(1, ROUNDS + 1)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ _mixed(left, key, mask), left
        else:
            for key in keys:
                left, right = right, left ^ _mixed(right, key, mask)
        return (left << shift) | right

    out = once(np.asarray(numbers).astype(np.uint64))
    while len(outside := np.flatnonzero(out >= count)):
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, count: int, seed: int = SEED) -> int:
    """Number of the row that stands at ``slot`` of ``shard``."""
    return int(permute(np.array([slot * shards + shard]), count, seed, inverse=True)[0])


def assign_shards(rows: DataFrame, order: list[Column], shards: int, seed: int = SEED) -> DataFrame:
    """``rows`` with columns shard (0..shards-1) and slot (gapless from 0 in each shard).

    ``order`` numbers the rows; rows equal in it may swap places. Shard sizes
    differ by at most one row. All columns are carried through one shuffle, so
    pass narrow rows and join wide ones afterwards where needed.
    """
    numbered = global_position(rows, order, "_number")
    count = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    placed = numbered.withColumn("_place", place("_number"))
    return (placed.withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards)).drop("_number", "_place"))
