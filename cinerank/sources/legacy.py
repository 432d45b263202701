"""The legacy ``::``-separated Latin-1 export and its conversion to headed CSV.

Each line decodes byte-for-byte as Latin-1, loses one trailing carriage return
and splits on the literal ``::``. Lines with the wrong field count for their file
(titles that contained ``::``, short users lines, three-field ratings) are left
out; fields stay text exactly as split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names, in field order, of each legacy file's CSV conversion.
LEGACY_HEADERS = {
    "movies.dat": ["movieId", "title", "genres"],
    "users.dat": ["userId", "gender", "age", "occupation", "zip"],
    "ratings.dat": ["userId", "movieId", "rating", "timestamp"],
}

# CSV options that round-trip any string: quotes doubled, white space kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}
# Reading: no text stands for null, and only a line feed ends a row, so files stay splittable.
CSV_READ_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}, "nullValue": "\x00", "lineSep": "\n"}


def legacy_fields(lines: DataFrame) -> DataFrame:
    """(line_id, file, fields) for every non-empty line, whatever its number of fields."""
    text = F.regexp_replace(F.decode(F.col("line"), "ISO-8859-1"), r"\r\z", "")
    return lines.select("line_id", "file", text.alias("text")).where(F.col("text") != "").select(
        "line_id", "file", F.split(F.col("text"), "::", -1).alias("fields"))


def split_legacy_lines(lines: DataFrame) -> DataFrame:
    """(line_id, file, fields) for every non-empty line with its file's field count."""
    counts = F.create_map(*[x for f, cols in LEGACY_HEADERS.items() for x in (F.lit(f), F.lit(len(cols)))])
    return legacy_fields(lines).where(F.size("fields") == F.element_at(counts, F.col("file")))


def legacy_table(fields: DataFrame, file: str) -> DataFrame:
    """One file's rows as named string columns."""
    cols = LEGACY_HEADERS[file]
    return fields.where(F.col("file") == file).select(
        *[F.col("fields")[i].alias(name) for i, name in enumerate(cols)])


def write_legacy_csv(fields: DataFrame, out_dir: str) -> None:
    """Write movies.csv, users.csv and ratings.csv (Spark CSV datasets with header rows)."""
    for file in LEGACY_HEADERS:
        name = file.replace(".dat", ".csv")
        legacy_table(fields, file).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/{name}")


def read_legacy_csv(spark: SparkSession, path: str, file: str) -> DataFrame:
    """Read a converted CSV back as strings, exactly as written."""
    schema = ", ".join(f"`{c}` string" for c in LEGACY_HEADERS[file])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_dat_file(spark: SparkSession, path: str, file: str) -> DataFrame:
    """Read a raw ``::``-separated Latin-1 text export as named string columns."""
    schema = ", ".join(f"`{c}` string" for c in LEGACY_HEADERS[file])
    return (spark.read.schema(schema).option("sep", "::").option("encoding", "ISO-8859-1")
            .option("quote", "").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
