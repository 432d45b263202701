"""Rules that the documentation of the legacy export sets for its lines, and the lines that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.titles import release_year
from cinerank.sources.csv_tables import DECIMAL, WHOLE, number
from cinerank.sources.legacy import LEGACY_HEADERS, legacy_fields

# Values that the export's documentation permits.
GENRES = ("Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
          "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western")
GENDERS = ("F", "M")
AGES = (1, 18, 25, 35, 45, 50, 56)  # the youngest age of each group
OCCUPATIONS = 21  # numbered from 0
STARS = (1, 2, 3, 4, 5)
FEWEST_RATINGS = 20


def _among(value: Column, permitted) -> Column:
    return F.coalesce(value.isin(*permitted), F.lit(False))


def _broken(lines: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per line and rule whose condition holds."""
    names = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]))
    return lines.select("line_id", "file", F.explode(names).alias("rule"))


def broken_lines(lines: DataFrame) -> DataFrame:
    """Lines of the export that break a rule: line_id, file, rule.

    Lines with a wrong number of fields break the rule ``fields`` and count nowhere
    else: the ids that ratings refer to, and the ratings of a viewer, come from the
    other lines. Empty lines are ignored.
    """
    split = legacy_fields(lines)
    sizes = F.create_map(*[x for file, names in LEGACY_HEADERS.items() for x in (F.lit(file), F.lit(len(names)))])
    whole = F.size("fields") == sizes[F.col("file")]

    def table(file: str) -> DataFrame:
        fields = [F.col("fields")[i].alias(name) for i, name in enumerate(LEGACY_HEADERS[file])]
        ids = {name: number(F.col(name), WHOLE, "bigint") for name in ("userId", "movieId") if name in LEGACY_HEADERS[file]}
        return split.where((F.col("file") == file) & whole).select("line_id", "file", *fields).withColumns(ids)

    movies, users, ratings = map(table, LEGACY_HEADERS)
    counts = ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("rated"))
    known_users = users.select("userId").distinct().withColumn("user_known", F.lit(True))
    known_movies = movies.select("movieId").distinct().withColumn("movie_known", F.lit(True))
    no_user, no_movie = F.col("userId").isNull(), F.col("movieId").isNull()
    return (
        split.where(~whole).select("line_id", "file", F.lit("fields").alias("rule"))
        .unionByName(_broken(movies, {
            "id": no_movie,
            "year": release_year(F.col("title")).isNull(),
            "genres": F.exists(F.split("genres", r"\|", -1), lambda genre: ~genre.isin(*GENRES))}))
        .unionByName(_broken(users.join(counts, "userId", "left"), {
            "id": no_user,
            "gender": ~F.col("gender").isin(*GENDERS),
            "age": ~_among(number(F.col("age"), WHOLE, "bigint"), AGES),
            "occupation": ~_among(number(F.col("occupation"), WHOLE, "bigint"), range(OCCUPATIONS)),
            "few_ratings": ~no_user & (F.coalesce("rated", F.lit(0)) < FEWEST_RATINGS)}))
        .unionByName(_broken(ratings.join(known_users, "userId", "left").join(known_movies, "movieId", "left"), {
            "id": no_user | no_movie,
            "rating": ~_among(number(F.col("rating"), DECIMAL, "double"), STARS),
            "time": number(F.col("timestamp"), WHOLE, "bigint").isNull(),
            "unknown_user": ~no_user & F.col("user_known").isNull(),
            "unknown_movie": ~no_movie & F.col("movie_known").isNull()})))
