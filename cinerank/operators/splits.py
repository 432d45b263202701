"""Train/test splits and per-user holdouts.

Per-user reductions (eligibility, holdout, seed, latest movie) are grouped
aggregates over ``struct`` keys rather than windows, so a user holding a large
share of all ratings is combined map-side instead of sorted in one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

# Largest number of rows whose distinct values are counted on the driver to finish an exact quantile.
EXACT_QUANTILE_FINISH = 200_000


def exact_quantile_disc(df: DataFrame, col: str, p: float, buckets: int = 1024,
                        finish_at: int = EXACT_QUANTILE_FINISH):
    """Smallest value ``c`` of an integer column such that at least ``p`` of the rows
    have ``col <= c``. Returns ``(value, n)``.

    Exact and distributed, like a radix select: each round counts the rows of the
    current value band in ``buckets`` equal-width buckets (one small row per
    bucket reaches the driver), keeps the bucket holding the wanted position,
    and stops once the band holds at most ``finish_at`` rows or one value. A
    value holding many rows only ends the search sooner.
    """
    # Each round is a pass over the column: keep just that column rather than
    # recomputing the input's lineage (deduplication included) every pass.
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull()) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        n = stats["n"]
        if n == 0:
            return None, 0
        target = max(1, math.ceil(p * n - 1e-9))  # 1-based position of the answer
        lo, hi, below, band_n = stats["lo"], stats["hi"], 0, n
        while band_n > finish_at and lo < hi:
            width = (hi - lo) // buckets + 1
            band = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
            counts = sorted((r["b"], r["c"]) for r in band.groupBy(
                F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).alias("b")).agg(
                F.count(F.lit(1)).alias("c")).collect())
            for b, c in counts:
                if below + c >= target:
                    lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                    band_n = c
                    break
                below += c
        band = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        running = below
        for row in band.groupBy("v").agg(F.count(F.lit(1)).alias("c")).orderBy("v").collect():
            running += row["c"]
            if running >= target:
                return row["v"], n
        raise AssertionError("quantile search ran past the band")
    finally:
        values.unpersist()


def time_cutoff_exact(ratings: DataFrame, test_ratio: float = 0.2) -> int | None:
    cutoff, _ = exact_quantile_disc(ratings, "ts", 1.0 - test_ratio)
    return cutoff


def time_cutoff_approx(ratings: DataFrame, test_ratio: float = 0.2, relative_error: float = 0.001) -> int | None:
    """Approximate ``1 - test_ratio`` quantile of ts (Greenwald-Khanna sketch)."""
    got = ratings.approxQuantile("ts", [1.0 - test_ratio], relative_error)
    return int(got[0]) if got else None


def split_summary(ratings: DataFrame, cutoff: int | None) -> DataFrame:
    """One row: cutoff, rows with ts <= cutoff (train), rows after it (test)."""
    c = F.lit(cutoff).cast("long")
    return ratings.agg(
        c.alias("cutoff"),
        F.count_if(F.col("ts") <= c).cast("long").alias("train_rows"),
        F.count_if(F.col("ts") > c).cast("long").alias("test_rows"),
    )


def split_by_time(ratings: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    return ratings.where(F.col("ts") <= F.lit(cutoff)), ratings.where(F.col("ts") > F.lit(cutoff))


def eligible_users(ratings: DataFrame, min_history: int = 8) -> DataFrame:
    """Users with at least ``min_history`` clean rating rows; no cap, no sampling."""
    return (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
            .where(F.col("n_ratings") >= min_history))


def latest_per_user(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating by ts, ties to the larger movie_id: ``user_id, ts, movie_id``."""
    last = F.max(F.struct("ts", "movie_id")).alias("last")
    return ratings.groupBy("user_id").agg(last).select("user_id", "last.ts", "last.movie_id")


def latest_truth(ratings: DataFrame) -> DataFrame:
    return latest_per_user(ratings).select("user_id", "movie_id")


def leave_last_out(ratings: DataFrame, min_history: int = 8) -> DataFrame:
    """Each eligible user's latest row (ts desc, movie_id desc) is the holdout; the rest is history.

    Row count and latest row come from one aggregate. It is stored before the join,
    so both join sides are plain shuffles and a user with very many rows can be split.
    """
    users = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("ts", "movie_id")).alias("last"))
             .where(F.col("n") >= min_history))
    last = materialize(users.select("user_id", F.col("last.ts").alias("_hts"), F.col("last.movie_id").alias("_hmid")))
    is_holdout = (F.col("ts") == F.col("_hts")) & (F.col("movie_id") == F.col("_hmid"))
    return ratings.join(last, "user_id").select(
        "user_id", "movie_id", "ts", "rating",
        F.when(is_holdout, F.lit("holdout")).otherwise(F.lit("history")).alias("role"))


def history(split: DataFrame) -> DataFrame:
    """Distinct history movies per user."""
    return split.where(F.col("role") == "history").select("user_id", "movie_id").distinct()


def holdout(split: DataFrame) -> DataFrame:
    return split.where(F.col("role") == "holdout").select("user_id", "movie_id")


def seed_items(split: DataFrame, like_threshold: float = 4.0) -> DataFrame:
    """Latest liked history row per user, else the latest history row."""
    key = F.max(F.struct((F.col("rating") >= like_threshold).alias("liked"), "ts", "movie_id")).alias("k")
    return (split.where(F.col("role") == "history").groupBy("user_id").agg(key)
            .select("user_id", F.col("k.movie_id").alias("seed_id"), F.col("k.liked").alias("seed_liked")))
