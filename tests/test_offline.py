"""Splits, leave-last-out, popularity lists, fusion and metrics on the worked example."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from cinerank.operators import catalog, offline, splits
from tests import fixtures


@pytest.fixture(scope="module")
def parts(spark):
    r = fixtures.ratings(spark)
    cat = catalog.build_catalog(fixtures.movies(spark), r)
    elig = splits.eligible_users(r, min_history=1)
    split = splits.leave_last_out(r, min_history=1)
    return r, cat, elig, split


def test_exact_and_approx_cutoff(spark, parts):
    r = parts[0]
    cut = splits.time_cutoff_exact(r)
    assert cut == 220
    row = splits.split_summary(r, cut).first()
    assert (row["train_rows"], row["test_rows"]) == (7, 1)


def test_exact_cutoff_on_larger_input_uses_the_band(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 9973).alias("ts"))
    values = sorted(v % 9973 for v in range(50_000))
    want = values[math.ceil(0.8 * len(values)) - 1]
    got, n = splits.exact_quantile_disc(df, "ts", 0.8, buckets=16, finish_at=100)
    assert (got, n) == (want, 50_000)


def test_exact_cutoff_with_a_hot_value(spark):
    # a third of the rows share one value
    df = spark.range(0, 30_000).select(F.when(F.col("id") % 3 == 0, F.lit(5000)).otherwise(F.col("id")).alias("ts"))
    values = sorted(5000 if v % 3 == 0 else v for v in range(30_000))
    for p in (0.2, 0.5, 0.8):
        want = values[math.ceil(p * len(values)) - 1]
        assert splits.exact_quantile_disc(df, "ts", p, buckets=8, finish_at=50)[0] == want


def test_holdouts_and_seeds(parts):
    _, _, _, split = parts
    hold = {r["user_id"]: r["movie_id"] for r in splits.holdout(split).collect()}
    assert hold == {1: 3, 2: 3, 3: 4}
    seeds = {r["user_id"]: r["seed_id"] for r in splits.seed_items(split).collect()}
    assert seeds == {1: 2, 2: 1, 3: 2}


def test_popular_lists_metrics_and_coverage(spark, parts):
    r, cat, elig, split = parts
    pop = catalog.popularity_rank(cat)
    lists = offline.popular_recommendations(pop, splits.history(split), elig, k=2)
    got = {}
    for row in lists.collect():
        got.setdefault(row["user_id"], []).append((row["rank"], row["movie_id"]))
    assert {u: [m for _, m in sorted(v)] for u, v in got.items()} == {1: [3, 5], 2: [2, 3], 3: [3, 5]}
    curves = offline.metric_curves("popularity", lists, elig, splits.holdout(split), ks=[2]).first()
    assert curves["hit_rate"] == pytest.approx(2 / 3)
    assert curves["mrr"] == pytest.approx(0.5)
    assert curves["ndcg"] == pytest.approx(0.543643, abs=1e-6)
    cov = offline.catalog_coverage("popularity", lists, cat, k=2).first()
    assert cov["coverage"] == pytest.approx(0.6)


def test_curves_are_null_without_users(spark, parts):
    r, cat, elig, split = parts
    none = elig.where(F.lit(False))
    lists = spark.createDataFrame([], "user_id long, rank int, movie_id long")
    rows = offline.metric_curves("x", lists, none, splits.holdout(split)).collect()
    assert len(rows) == 4 and all(x["hit_rate"] is None for x in rows)


def test_fusion_reorders_semantic_and_popular(spark, parts):
    _, cat, _, _ = parts
    pop = catalog.popularity_rank(cat)
    users = spark.createDataFrame([(1,)], "user_id long")
    sem = spark.createDataFrame([(1, 1, 4), (1, 2, 3)], "user_id long, rank int, movie_id long")
    popular = spark.createDataFrame([(1, 1, 2), (1, 2, 1)], "user_id long, rank int, movie_id long")
    fused = offline.fuse_ranks(users, sem, popular, pop, k=4).orderBy("rank").collect()
    assert [(x["movie_id"], round(x["score"], 6)) for x in fused] == [(3, 1.55), (4, 2.2), (2, 4500.0),
                                                                     (1, 4500.55)]


def test_lift_and_headline(spark):
    summary = spark.createDataFrame(
        [("popularity", 0.1, 0.05, 0.07, 0.2), ("lexical", 0.2, 0.04, 0.08, 0.5),
         ("semantic", 0.15, 0.03, 0.06, 0.4), ("fused", 0.3, 0.06, 0.0, 0.25)],
        "model string, hit_rate double, mrr double, ndcg double, coverage double")
    lift = {r["metric"]: r["lift_percent"] for r in offline.lift_report(summary).collect()}
    assert lift["hit_rate"] == pytest.approx(50.0) and lift["mrr"] == pytest.approx(20.0)
    assert lift["coverage"] == pytest.approx(-50.0)
    head = offline.headline(summary).first()
    assert head["hit_rate_spread"] == pytest.approx(0.2) and head["best_coverage"] == pytest.approx(0.5)


def test_headline_without_users_is_null(spark):
    summary = spark.createDataFrame([("a", None, None, 0.0)], "model string, hit_rate double, mrr double, coverage double")
    assert all(v is None for v in offline.headline(summary).first())
