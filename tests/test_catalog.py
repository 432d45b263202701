"""Catalog scoring, filters, strategies and boosts on the worked example."""

from __future__ import annotations

import pytest

from cinerank.operators import catalog
from tests import fixtures


@pytest.fixture(scope="module")
def cat(spark):
    return catalog.build_catalog(fixtures.movies(spark), fixtures.ratings(spark)).cache()


def by_id(df, col):
    return {r["movie_id"]: r[col] for r in df.collect()}


def test_weighted_scores_and_priors(cat):
    got = by_id(cat, "weighted_score")
    want = {1: 3.44, 2: 3.55, 3: 3.05, 4: 2.066667, 5: 2.6}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    pri = catalog.catalog_priors(cat).first()
    assert pri["mean_of_means"] == pytest.approx(2.6)
    assert pri["vote_prior"] == pytest.approx(2.0)
    assert pri["catalog_size"] == 5 and pri["rated_movies"] == 4


def test_catalog_columns(cat):
    rows = {r["movie_id"]: r for r in cat.collect()}
    assert rows[4]["year"] is None and rows[4]["genres"] == "Unknown" and rows[4]["genre_list"] == ["Unknown"]
    assert rows[5]["rating_count"] == 0 and rows[5]["avg_rating"] == 0.0
    assert rows[3]["search_text"] == "quiet garden, the (2001) drama|romance"


def test_blend_strategy_without_filter(cat):
    unfiltered = catalog.filter_catalog(cat, min_avg=0.0, min_votes=0)
    got = by_id(catalog.rank_strategies(unfiltered), "score_blend")
    want = {1: 3.27, 2: 3.45, 3: 2.85, 4: 1.433333, 5: 1.3}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_year_filter_keeps_unknown_years(cat):
    kept = catalog.filter_catalog(cat, year_min=1996, year_max=2000, min_avg=0.0, min_votes=0)
    assert sorted(r["movie_id"] for r in kept.collect()) == [2, 4]


def test_genre_filter_is_any_of_and_case_sensitive(cat):
    kept = catalog.filter_catalog(cat, genres=["Drama", "comedy"], min_avg=0.0, min_votes=0)
    assert sorted(r["movie_id"] for r in kept.collect()) == [1, 3]


def test_popularity_order(cat):
    pos = {r["movie_id"]: r["position"] for r in catalog.popularity_rank(cat).collect()}
    assert [m for m, _ in sorted(pos.items(), key=lambda kv: kv[1])] == [2, 1, 3, 5, 4]


def test_no_ratings_scores_zero(spark):
    empty = fixtures.ratings(spark, [])
    cat = catalog.build_catalog(fixtures.movies(spark), empty)
    assert {r["weighted_score"] for r in cat.collect()} == {0.0}


def test_facets_keep_entries_as_written(spark):
    mv = fixtures.movies(spark, [(1, "A (1990)", "Drama| Drama|"), (2, "B", "drama")])
    cat = catalog.build_catalog(mv, fixtures.ratings(spark, []))
    row = catalog.catalog_facets(cat).first()
    assert row["genres"] == [" Drama", "Drama", "drama"]
    assert (row["year_min"], row["year_max"]) == (1990, 1990)


def test_year_allows_trailing_space(spark):
    mv = fixtures.movies(spark, [(1, "Blue Garden (1980) ", "Comedy"), (2, "Heart (2023-2026)", "Drama")])
    years = by_id(catalog.build_catalog(mv, fixtures.ratings(spark, [])), "year")
    assert years == {1: 1980, 2: None}


def test_top_list_breaks_ties_by_average_then_id(spark):
    mv = fixtures.movies(spark, [(1, "A", "X"), (2, "B", "X"), (3, "C", "X")])
    r = fixtures.ratings(spark, [(1, 1, 4.0, 1), (1, 2, 4.0, 1), (1, 3, 4.0, 1)])
    top = catalog.top_weighted(catalog.build_catalog(mv, r), n=2, min_avg=0.0, min_votes=0)
    assert [(x["rank"], x["movie_id"]) for x in top.collect()] == [(1, 1), (2, 2)]
