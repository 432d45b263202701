"""Headed CSV files of movies, ratings, tags and viewers, read as typed tables.

Columns are found by header name. Empty fields are null, and so is text that is
no number where a number belongs; other text is kept exactly, line breaks
included.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.sources.legacy import CSV_OPTIONS

WHOLE = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# CSV header of each table column.
HEADERS = {"user_id": "userId", "movie_id": "movieId", "ts": "timestamp"}


def number(text: Column, pattern: str, kind: str) -> Column:
    """``text`` as a number of type ``kind``; outer white space is ignored, other text is null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(kind))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a headed CSV file or folder."""
    raw = (spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
           .options(multiLine="true", lineSep="\n").csv(path))

    def typed(field: T.StructField) -> Column:
        text = F.nullif(F.col(f"`{HEADERS.get(field.name, field.name)}`"), F.lit(""))
        if field.dataType == T.StringType():
            return text.alias(field.name)
        pattern = DECIMAL if field.dataType == T.DoubleType() else WHOLE
        return number(text, pattern, field.dataType.simpleString()).alias(field.name)

    return raw.select(*map(typed, schema))


def read_optional_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``read_csv_table``, with an empty table where nothing lies at ``path``."""
    try:
        return read_csv_table(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
