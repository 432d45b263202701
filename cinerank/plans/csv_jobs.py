"""Jobs that start from headed CSV files: cleaned tables, and first lists for viewers without ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.catalog import build_catalog, catalog_priors, weighted_score
from cinerank.operators.clean import clean_movies, clean_ratings, clean_tags
from cinerank.operators.ranking import rounded, top_k_per_group
from cinerank.plans.catalog_jobs import convert_legacy_dumps
from cinerank.session import work_path
from cinerank.sources.csv_tables import read_csv_table, read_optional_csv
from cinerank.sources.tables import MOVIES, RATINGS, TAGS, read_parquet, write_table

VIEWERS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("gender", T.StringType()),
                        T.StructField("age", T.IntegerType())])


def prepare_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ratings.csv, movies.csv and tags.csv of a folder into Parquet tables under ``out_dir``.

    tags.csv may be missing; the others must be there. Earlier cleaned tables are
    overwritten. Returns the rows of all three with their ``source``.
    """
    out_dir = out_dir or work_path(spark, "prepared")
    cleaned = {"ratings": (clean_ratings(read_csv_table(spark, f"{csv_dir}/ratings.csv", RATINGS)), RATINGS),
               "movies": (clean_movies(read_csv_table(spark, f"{csv_dir}/movies.csv", MOVIES)), MOVIES),
               "tags": (clean_tags(read_optional_csv(spark, f"{csv_dir}/tags.csv", TAGS)), TAGS)}
    rows = None
    for source, (table, schema) in cleaned.items():
        write_table(table, f"{out_dir}/{source}.parquet")
        part = read_parquet(spark, f"{out_dir}/{source}.parquet", schema).withColumn("source", F.lit(source))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.select("source", "user_id", "movie_id", "rating", "ts", "title", "genres", "tag")


def audience_top_lists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best movies of each viewer group by gender and age, from the legacy export.

    Movies are scored by the group's own ratings, drawn toward the priors of all
    ratings where the group gave few. A viewer listed in several groups counts in each.
    """
    csv_dir = work_path(spark, "legacy-csv")
    convert_legacy_dumps(spark, tables_dir, csv_dir)
    ratings = clean_ratings(read_csv_table(spark, f"{csv_dir}/ratings.csv", RATINGS))
    movies = clean_movies(read_csv_table(spark, f"{csv_dir}/movies.csv", MOVIES))
    viewers = read_csv_table(spark, f"{csv_dir}/users.csv", VIEWERS).dropna().distinct()

    priors = catalog_priors(build_catalog(movies, ratings)).first()
    by_group = (ratings.join(viewers, "user_id").groupBy("gender", "age", "movie_id")
                .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")))
    score = weighted_score(F.col("rating_count").cast("double"), F.col("avg_rating"),
                           F.lit(priors["vote_prior"]).cast("double"), F.lit(priors["mean_of_means"]).cast("double"))
    scored = by_group.join(movies.select("movie_id", "title"), "movie_id").withColumn("weighted_score", score)
    order = [rounded("weighted_score").desc(), rounded("avg_rating").desc(), F.col("movie_id").asc()]
    return top_k_per_group(scored, ["gender", "age"], order, k).select(
        "gender", "age", "rank", "movie_id", "title", "avg_rating", "rating_count", "weighted_score")
