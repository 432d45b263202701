"""Cleaning raw ratings, catalog rows and tags into the typed tables later jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000  # ratings that one task groups, about


def clean_ratings(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (user_id, movie_id, ts) carrying the highest rating.

    Rows with a null in any column are dropped. Exact repeats collapse; re-ratings
    at another ts stay separate rows. Values are not range-checked. The grouping
    aggregates partially before the shuffle, so a bulk-import user with many
    repeats does not make a hot partition. With ``tasks``, rows are first dealt to so
    many tasks, which bounds the rows that one of them holds while it groups.
    """
    rows = raw.select("user_id", "movie_id", "rating", "ts").dropna(how="any")
    if tasks:
        rows = rows.repartition(tasks, "user_id", "movie_id", "ts")
    return (
        rows.groupBy("user_id", "movie_id", "ts")
        .agg(F.max("rating").alias("rating"))
        .select("user_id", "movie_id", "rating", "ts")
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """One row per movie_id with a title.

    Null titles are dropped; null genres stay. Among rows sharing an id, the
    smallest title in code-point order wins, then the smallest genres with null
    first. Text is kept exactly as written.
    """
    best = F.min(F.struct(F.col("title"), F.col("genres")))
    return (
        raw.select("movie_id", "title", "genres")
        .where(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("movie_id")
        .agg(best.alias("b"))
        .select("movie_id", F.col("b.title").alias("title"), F.col("b.genres").alias("genres"))
    )


def clean_tags(raw: DataFrame) -> DataFrame:
    """Drop tag rows with any null column. Repeats stay; empty tags stay."""
    return raw.select("user_id", "movie_id", "tag", "ts").dropna(how="any")
