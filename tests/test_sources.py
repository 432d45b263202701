"""Cleaning rules, optional inputs and the legacy export conversion."""

from __future__ import annotations

import os

import pytest

from cinerank.operators.clean import clean_movies, clean_ratings
from cinerank.plans import csv_jobs
from cinerank.plans.catalog_jobs import clean_tags_file
from cinerank.sources.legacy import read_legacy_csv, split_legacy_lines, write_legacy_csv
from tests import fixtures


def test_ratings_dedup_keeps_highest_and_rerating(spark):
    raw = fixtures.ratings(spark, [(1, 1, 3.0, 10), (1, 1, 5.0, 10), (1, 1, 2.0, 20), (1, None, 4.0, 30),
                                   (2, 2, 10.0, 5)])
    got = sorted(tuple(r) for r in clean_ratings(raw).collect())
    assert got == [(1, 1, 2.0, 20), (1, 1, 5.0, 10), (2, 2, 10.0, 5)]


def test_movies_keep_smallest_title_then_null_genres(spark):
    raw = fixtures.movies(spark, [(1, "B", "X"), (1, "A", "Y"), (1, "A", None), (2, None, "X"), (3, "C ", " x")])
    got = sorted(tuple(r) for r in clean_movies(raw).collect())
    assert got == [(1, "A", None), (3, "C ", " x")]


def test_missing_tags_give_empty_table_and_broken_tags_fail(spark, tmp_path):
    out = clean_tags_file(spark, str(tmp_path / "absent"), str(tmp_path / "out1"))
    assert out.count() == 0 and out.columns == ["user_id", "movie_id", "tag", "ts"]
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not parquet")  # deliberately corrupt, made up for the test
    with pytest.raises(Exception):
        clean_tags_file(spark, str(broken), str(tmp_path / "out2")).collect()


def test_legacy_lines_split_and_round_trip(spark, tmp_path):
    # Made-up legacy export lines, Latin-1 encoded.
    lines = [
        (1, "movies.dat", "1::Café: One, The (1999)::A|B".encode("latin-1")),
        (2, "movies.dat", 'A "b", c (1999)'.join(["2::", "::Drama"]).encode("latin-1")),
        (3, "movies.dat", "3::Bad::Title (2000)::Drama".encode("latin-1")),
        (4, "ratings.dat", b"1::2::3::4\r"),
        (5, "ratings.dat", b" 1 :: 2 ::3.7::9"),
        (6, "ratings.dat", b""),
        (7, "ratings.dat", b"1::2::3"),
        (8, "users.dat", b"1::F::1::10::48067"),
        (9, "users.dat", b"2::M::56::16"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file string, line binary")
    fields = {r["line_id"]: r["fields"] for r in split_legacy_lines(df).collect()}
    assert fields == {1: ["1", "Café: One, The (1999)", "A|B"], 2: ["2", 'A "b", c (1999)', "Drama"],
                      4: ["1", "2", "3", "4"], 5: [" 1 ", " 2 ", "3.7", "9"],
                      8: ["1", "F", "1", "10", "48067"]}
    write_legacy_csv(split_legacy_lines(df), str(tmp_path))
    back = read_legacy_csv(spark, str(tmp_path / "movies.csv"), "movies.dat").collect()
    assert sorted(tuple(r) for r in back) == [("1", "Café: One, The (1999)", "A|B"), ("2", 'A "b", c (1999)', "Drama")]
    rat = read_legacy_csv(spark, str(tmp_path / "ratings.csv"), "ratings.dat").collect()
    assert sorted(tuple(r) for r in rat) == [(" 1 ", " 2 ", "3.7", "9"), ("1", "2", "3", "4")]
    assert os.path.isdir(tmp_path / "users.csv")


def test_legacy_csv_returns_the_same_strings(spark, tmp_path):
    # Made-up lines with empty fields, inner line breaks, quotes and repeated carriage returns.
    lines = ["1::::Drama", "2::a\rb::", '3::say "x", y::Comedy\r\r', "4:: pad ::x\r"]
    raw = spark.createDataFrame([(i, "movies.dat", line.encode("latin-1")) for i, line in enumerate(lines)],
                                "line_id long, file string, line binary")
    fields = split_legacy_lines(raw)
    write_legacy_csv(fields, str(tmp_path))
    back = read_legacy_csv(spark, f"{tmp_path}/movies.csv", "movies.dat").collect()
    assert sorted(tuple(r) for r in back) == [("1", "", "Drama"), ("2", "a\rb", ""), ("3", 'say "x", y', "Comedy\r"), ("4", " pad ", "x")]


def test_csv_tables_by_header_name(spark, tmp_path):
    # Made-up rows: other column order, numbers with spaces, bad numbers, empty fields, an inner line break.
    (tmp_path / "ratings.csv").write_text("movieId,userId,timestamp,rating\n 10 ,1,5,4.5\n11,1,6.0,4\n12,x,7,3\n13,1,8,NaN\n14,2,9,.5\n")
    (tmp_path / "movies.csv").write_text('movieId,title,genres\n1,"Say ""x"", y\nz (1999)",\n2,,Drama\n3, pad ,"A|B"\n')
    rows = csv_jobs.prepare_from_csv(spark, str(tmp_path), str(tmp_path / "out")).collect()
    ratings = sorted((r["user_id"], r["movie_id"], r["rating"], r["ts"]) for r in rows if r["source"] == "ratings")
    assert ratings == [(1, 10, 4.5, 5), (2, 14, 0.5, 9)]
    movies = sorted((r["movie_id"], r["title"], r["genres"]) for r in rows if r["source"] == "movies")
    assert movies == [(1, 'Say "x", y\nz (1999)', None), (3, " pad ", "A|B")]
    assert not [r for r in rows if r["source"] == "tags"]
    (tmp_path / "tags.csv").write_text("userId,movieId,tag,timestamp\n1,10,fun,5\n1,10,fun,5\n1,10,,5\n")
    again = csv_jobs.prepare_from_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert again.where("source = 'tags'").count() == 2


def test_audience_lists_match_a_plain_count(spark, sf01):
    rows = csv_jobs.audience_top_lists(spark, sf01).toPandas()
    kept = {name: [f["fields"] for f in split_legacy_lines(spark.read.parquet(f"{sf01}/legacy_lines.parquet"))
                   .where(f"file = '{name}.dat'").select("fields").collect()] for name in ("users", "ratings")}
    first = rows.iloc[0]
    group = {f[0].strip() for f in kept["users"] if f[1] == first["gender"] and f[2].strip() == str(first["age"])}
    best = {}
    for user, movie, rating, ts in kept["ratings"]:
        if user.strip() in group and movie.strip() == str(first["movie_id"]) and rating.strip() and ts.strip():
            key = (user.strip(), ts.strip())
            best[key] = max(best.get(key, 0), float(rating))
    assert len(best) == first["rating_count"] and abs(sum(best.values()) / len(best) - first["avg_rating"]) < 1e-9
    for _, part in rows.groupby(["gender", "age"]):
        assert part["rank"].tolist() == list(range(1, len(part) + 1)) and len(part) <= 10
        assert part["weighted_score"].round(9).is_monotonic_decreasing
