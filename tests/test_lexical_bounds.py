"""Lexical neighbors against all products, and how much of the index they read (made-up term weights)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import postings, similarity


def made_weights(spark, count, terms=400):
    """Unit rows of a few terms each, some of them in a large share of all movies, some movies without any."""
    rng = np.random.default_rng(4)
    matrix = np.zeros((count, terms))
    for row in matrix[: count - 5]:
        chosen = np.unique(np.minimum(rng.zipf(1.4, 6) - 1, terms - 1))
        row[chosen] = 0.2 + np.log1p(chosen) * rng.uniform(0.8, 1.2, len(chosen))
        row /= np.linalg.norm(row)
    rows = [(int(m) + 1, f"t{t}", float(matrix[m, t])) for m, t in zip(*np.nonzero(matrix), strict=True)]
    weights = spark.createDataFrame(rows, "movie_id long, term string, weight double")
    return matrix, weights, spark.range(1, count + 1).withColumnRenamed("id", "movie_id")


@pytest.mark.parametrize("n", [3, 40, 400])
def test_neighbors_equal_all_products(spark, n):
    matrix, weights, movies = made_weights(spark, 300)
    scores = np.round(matrix @ matrix.T, 6)
    found = {}
    for r in similarity.lexical_neighbors(weights, movies, n).collect():
        found.setdefault(r["seed_id"], []).append((r["rank"], r["movie_id"], r["score"]))
    assert len(found) == 300
    for seed, rows in found.items():
        order = sorted((-scores[seed - 1, m], m + 1) for m in range(300) if m != seed - 1)[:n]
        assert [m for _, m, _ in sorted(rows)] == [m for _, m in order]
        assert np.allclose([s for *_, s in sorted(rows)], [-s for s, _ in order], atol=1.1e-6)


def test_postings_read_grow_slower_than_pairs(spark):
    read = []
    for count in (200, 2000):
        _, weights, movies = made_weights(spark, count)
        seeds = movies.select(F.col("movie_id").alias("seed_id"))
        row = (similarity.bounded_terms(weights, seeds, 5).agg(F.sum(F.when(~F.col("skipped"), F.col("movies"))), F.sum("movies")).first())
        read.append(row)
    assert read[1][0] < 0.5 * read[1][1]
    assert read[1][0] / read[0][0] < 0.75 * read[1][1] / read[0][1]


def test_pairs_stay_inside_tasks(spark, monkeypatch, capsys):
    """Lists gathered from many blocks of movies are whole, and no join makes rows of pairs on the way."""
    monkeypatch.setattr(postings, "SEEDS_PER_PART", 60)
    monkeypatch.setattr(postings, "MOVIES_PER_BLOCK", 40)
    matrix, weights, movies = made_weights(spark, 120)
    lists = similarity.lexical_neighbors(weights, movies, 10)
    found = {(r["seed_id"], r["rank"]): r["movie_id"] for r in lists.collect()}
    scores = np.round(matrix @ matrix.T, 6)
    expected = {(seed + 1, rank + 1): movie + 1 for seed in range(120) for rank, movie in enumerate(
        sorted(set(range(120)) - {seed}, key=lambda m: (-scores[seed, m], m))[:10])}
    assert found == expected
    lists.explain()
    assert "Join" not in capsys.readouterr().out
