"""Column expressions over movie titles and genre strings.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is four digits in parentheses at the very end of a title,
# optionally followed by white space.
_YEAR_AT_END = r"\((\d{4})\)\s*$"


def release_year(title: Column) -> Column:
    """Year of a trailing ``(YYYY)``; null when the title has none."""
    digits = F.regexp_extract(title, _YEAR_AT_END, 1)
    return F.when(digits != "", digits.cast("int"))


def genres_or_unknown(genres: Column) -> Column:
    """A missing genres string reads as ``Unknown``."""
    return F.coalesce(genres, F.lit("Unknown"))


def genre_list(genres: Column) -> Column:
    """Genres split on ``|``; empty pieces, case and spaces are kept."""
    return F.split(genres_or_unknown(genres), r"\|", -1)


def search_text(title: Column, genres: Column) -> Column:
    """Lower-cased title and genres, the text catalog searches run against."""
    return F.lower(F.concat(title, F.lit(" "), genres_or_unknown(genres)))


def display_name(title: Column) -> Column:
    """Title without its trailing year, backticks and outer white space.

    This is the key stored artwork searches are filed under.
    """
    no_year = F.regexp_replace(title, r"\s*\(\d{4}\)\s*$", "")
    no_ticks = F.regexp_replace(no_year, "`", "")
    return F.regexp_replace(no_ticks, r"^\s+|\s+$", "")


def is_blank(s: Column) -> Column:
    """True for an empty or white-space-only string."""
    return F.regexp_replace(s, r"(?U)\s", "") == ""
