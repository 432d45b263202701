"""Typed readers and writers for the recommender's tables.

Every input is read with a declared schema: columns are selected by name and cast,
so extra columns are pruned at the Parquet scan and type drift fails loudly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])
FEEDBACK = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("at", T.TimestampType()),
])
LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("at", T.TimestampType()),
])
RATING_EVENTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
LEGACY_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.BinaryType()),
])
POSTER_RESULTS = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("poster_path", T.StringType()),
])
POSTER_CACHE = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("url", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "movie_tags": TAGS,
    "feedback": FEEDBACK,
    "lookups": LOOKUPS,
    "rating_events": RATING_EVENTS,
    "legacy_lines": LEGACY_LINES,
    "poster_results": POSTER_RESULTS,
    "poster_cache": POSTER_CACHE,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables, with its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet input that may legitimately be absent.

    Only a missing path yields an empty table of ``schema``; an input that exists
    but cannot be read still fails the job.
    """
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)
