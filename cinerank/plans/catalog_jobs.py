"""Catalog jobs: cleaning, the scored catalog and its browsing views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import catalog as cat
from cinerank.operators.clean import ROWS_PER_TASK, clean_movies, clean_ratings, clean_tags
from cinerank.plans import inputs
from cinerank.session import work_path
from cinerank.sources.tables import (
    MOVIES,
    RATINGS,
    TAGS,
    read_optional,
    read_parquet,
    table_path,
    write_table,
)


def prepare_ratings(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean raw ratings, overwrite ``out_path`` and return the written table."""
    out_path = out_path or work_path(spark, "ratings")
    raw = read_parquet(spark, table_path(tables_dir, "ratings"), RATINGS)
    # Few ratings repeat, so grouping needs memory for nearly every row: more rows get more tasks.
    tasks = raw.count() // ROWS_PER_TASK + 1
    write_table(clean_ratings(raw, max(tasks, spark.sparkContext.defaultParallelism)), out_path)
    return read_parquet(spark, out_path, RATINGS)


def prepare_movies(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the raw catalog, overwrite ``out_path`` and return the written table."""
    out_path = out_path or work_path(spark, "movies")
    write_table(clean_movies(read_parquet(spark, table_path(tables_dir, "movies"), MOVIES)), out_path)
    return read_parquet(spark, out_path, MOVIES)


def clean_tags_file(spark: SparkSession, tags_path: str, out_path: str) -> DataFrame:
    """Clean optional tags: a missing input gives an empty table, a broken one fails."""
    write_table(clean_tags(read_optional(spark, tags_path, TAGS)), out_path)
    return read_parquet(spark, out_path, TAGS)


def prepare_tags(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the ``movie_tags`` table of a folder of tables (absent is allowed)."""
    return clean_tags_file(spark, table_path(tables_dir, "movie_tags"), out_path or work_path(spark, "tags"))


def movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.catalog(spark, tables_dir)


def catalog_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_priors(inputs.catalog(spark, tables_dir))


def top_weighted_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.top_weighted(inputs.catalog(spark, tables_dir))


def catalog_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_facets(inputs.described_movies(spark, tables_dir))


def catalog_filter(spark: SparkSession, tables_dir: str, genres=("Comedy", "Drama"), year_min: int = 1990,
                   year_max: int = 2010, min_avg: float = 3.5, min_votes: int = 200) -> DataFrame:
    filtered = cat.filter_catalog(inputs.catalog(spark, tables_dir), genres, year_min, year_max, min_avg, min_votes)
    return filtered.select("movie_id", "title", "year", "genre_list", "avg_rating", "rating_count",
                           "weighted_score")


def rank_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = cat.rank_strategies(cat.default_candidates(inputs.catalog(spark, tables_dir)))
    return scored.drop("avg_rating")


def strategy_top_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.strategy_top_lists(cat.rank_strategies(cat.default_candidates(inputs.catalog(spark, tables_dir))))


def result_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.result_table(cat.default_candidates(inputs.catalog(spark, tables_dir)))


def explanation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.explanation_reasons(inputs.catalog(spark, tables_dir))


def popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.popularity_rank(inputs.catalog(spark, tables_dir))


def convert_legacy_dumps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the legacy export, write the three headed CSV datasets and return the kept lines."""
    from cinerank.sources.legacy import split_legacy_lines, write_legacy_csv
    from cinerank.sources.tables import read_table

    out_dir = out_dir or work_path(spark, "legacy-csv")
    fields = split_legacy_lines(read_table(spark, tables_dir, "legacy_lines"))
    write_legacy_csv(fields, out_dir)
    return fields


def check_legacy_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the legacy export that break a rule of its documentation, before anything is converted."""
    from cinerank.sources.legacy_rules import broken_lines
    from cinerank.sources.tables import read_table

    return broken_lines(read_table(spark, tables_dir, "legacy_lines"))
