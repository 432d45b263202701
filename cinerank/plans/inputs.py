"""Cleaned inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.titles import genre_list, release_year
from cinerank.operators.catalog import build_catalog
from cinerank.operators.clean import clean_movies, clean_ratings, clean_tags
from cinerank.sources.tables import TAGS, read_optional, read_table, table_path


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, tables_dir, "ratings"))


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_movies(read_table(spark, tables_dir, "movies"))


def tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_tags(read_optional(spark, table_path(tables_dir, "movie_tags"), TAGS))


def described_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean movies with year and genre list; no ratings are read."""
    return movies(spark, tables_dir).select("movie_id", "title", release_year(F.col("title")).alias("year"),
                                            genre_list(F.col("genres")).alias("genre_list"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_catalog(movies(spark, tables_dir), ratings(spark, tables_dir))
