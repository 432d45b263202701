"""Text features, neighbors and LSA against brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest


from cinerank.operators import similarity, term_space
from tests import fixtures

# Made-up catalog rows for the tests.
TEXT_ROWS = [
    (1, "Red Harbor (1995)", "Action|Drama"), (2, "Red Harbor II (1998)", "Action"),
    (3, "Quiet Garden, The (2001)", "Drama|Romance"), (4, "Café Lights", None),
    (5, "Blue Garden (1980)", "Comedy"), (6, "Red Harbor (1995)", "Action|Drama"),
    (7, "Night Garden Lights", "Comedy|Drama"), (8, "Harbor Night", "Action"),
]


def dense(weights_rows, ids):
    terms = sorted({t for _, t, _ in weights_rows})
    col = {t: i for i, t in enumerate(terms)}
    row = {m: i for i, m in enumerate(ids)}
    x = np.zeros((len(ids), len(terms)))
    for m, t, w in weights_rows:
        x[row[m], col[t]] = w
    return x


def brute_neighbors(x, ids, n):
    out = {}
    s = np.round(x @ x.T, 6)
    for i, seed in enumerate(ids):
        cand = [(-s[i, j], ids[j]) for j in range(len(ids)) if ids[j] != seed]
        out[seed] = [m for _, m in sorted(cand)[:n]]
    return out


def test_lexical_neighbors_match_brute_force(spark):
    mv = fixtures.movies(spark, TEXT_ROWS)
    w = similarity.lexical_tfidf(mv, min_df=2)
    rows = [(r["movie_id"], r["term"], r["weight"]) for r in w.collect()]
    ids = [m for m, _, _ in TEXT_ROWS]
    want = brute_neighbors(dense(rows, ids), ids, 5)
    got = {}
    for r in similarity.lexical_neighbors(w, mv, n=5, salt=3).collect():
        got.setdefault(r["seed_id"], []).append((r["rank"], r["movie_id"], r["score"]))
    assert {k: [m for _, m, _ in sorted(v)] for k, v in got.items()} == want
    # identical text: each is the other's neighbor with score 1, never its own
    assert sorted(got[1])[0][1:] == (6, 1.0) and sorted(got[6])[0][1:] == (1, 1.0)


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    ids = list(range(100, 160))
    vecs = np.round(rng.normal(size=(len(ids), 5)), 2)
    vecs[5] = vecs[9]  # a tied pair
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in zip(ids, vecs)], "id long, vec array<double>")
    got = similarity.blocked_top_k(df, df, 7, "id", "vec", exclude_self=True, decimals=6,
                                   query_rows_per_block=9, item_rows_per_block=13)
    have = {}
    for r in got.collect():
        have.setdefault(r["query_id"], []).append((r["rank"], r["item_id"]))
    assert {k: [m for _, m in sorted(v)] for k, v in have.items()} == brute_neighbors(vecs, ids, 7)


def test_lsa_dot_products_match_numpy_svd(spark):
    mv = fixtures.movies(spark, TEXT_ROWS)
    w = similarity.lexical_tfidf(mv, min_df=1, stop_words=())
    ids = [m for m, _, _ in TEXT_ROWS]
    x = dense([(r["movie_id"], r["term"], r["weight"]) for r in w.collect()], ids)
    k = 4
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    proj = x @ vt[:k].T
    proj /= np.linalg.norm(proj, axis=1, keepdims=True)
    lat = {r["movie_id"]: np.array(r["latent"]) for r in similarity.lsa_vectors(w, mv, k=k).collect()}
    got = np.vstack([lat[m] for m in ids])
    assert got.shape == (len(ids), k)
    assert np.allclose(got @ got.T, proj @ proj.T, atol=1e-6)


def test_leading_directions_match_full_decomposition():
    rng = np.random.default_rng(3)
    x = rng.random((300, 200)) * (rng.random((300, 200)) < 0.1)
    x[:, :20] = x[:, 20:40]  # repeated columns lower the rank
    products = []

    def multiply(block):
        products.append(block.shape[1])
        return x.T @ (x @ block)

    vt = np.linalg.svd(x)[2]
    for k in (5, 40):  # a narrow block that has to be filtered
        basis = similarity.leading_directions(multiply, 200, k)
        assert np.allclose(basis @ basis.T, vt[:k].T @ vt[:k], atol=1e-7)
    assert max(products) < 200
    assert similarity.leading_directions(multiply, 200, 190).shape == (200, 180)  # no more than the rank


def test_gramian_product_adds_up_all_rows(spark):
    w = similarity.lexical_tfidf(fixtures.movies(spark, TEXT_ROWS), min_df=1, stop_words=())
    rows, size = similarity.term_rows(w)
    x = dense([(r["movie_id"], r["term"], r["weight"]) for r in w.collect()], [m for m, _, _ in TEXT_ROWS])
    block = np.random.default_rng(1).random((size, 3))
    assert np.allclose(similarity.gramian_times(rows.repartition(3), block), x.T @ (x @ block))
    assert similarity.lsa_vectors(w.limit(0), fixtures.movies(spark, TEXT_ROWS)).first()["latent"] == []


def test_directions_stay_in_the_cluster_for_a_large_vocabulary(spark):
    rng = np.random.default_rng(5)
    x = rng.random((800, 700)) * (rng.random((800, 700)) < 0.02)
    rows = spark.createDataFrame([(i, np.flatnonzero(r).tolist(), r[r > 0].tolist()) for i, r in enumerate(x) if r.any()],
                                 "movie_id long, cols array<int>, ws array<double>")
    space = term_space.SpreadRows(rows, 700)
    basis = similarity.leading_directions(term_space.Gramian(rows, space, similarity.block_width(700, 5)).times, 700, 5, space)
    got = [part for _, part in sorted(basis.collect(), key=lambda b: b[0])]
    assert [len(part) for part in got] == [512, 188]  # blocks of rows, never one matrix as long as the vocabulary
    vt = np.linalg.svd(x)[2][:5]
    assert np.allclose(np.vstack(got) @ np.vstack(got).T, vt.T @ vt, atol=1e-7)


def test_latent_dimension_rule():
    assert similarity.latent_dimension(500) == 128
    assert similarity.latent_dimension(100) == 99
    assert similarity.latent_dimension(5) == 16
