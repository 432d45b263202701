"""Vector searches against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import exact_search, nearest


@pytest.fixture(scope="module")
def odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 0.0]),
               (7, [0.0, 0.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.25]), (0, [1.0, 0.0]), (9, [1.0])]
    return spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))


def test_exact_products_of_odd_vectors(odd_vectors):
    rows = exact_search.top_inner_products(odd_vectors, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in rows] == [(1, 2 ** 20), (9, 2 ** 20), (2, 2 ** 19), (7, 0)]
    everything = exact_search.top_inner_products(odd_vectors, F.col("vec_id") == 0, k=50)
    assert everything.count() == 5
    assert exact_search.top_inner_products(odd_vectors.limit(0), F.lit(True)).count() == 0


def test_nearest_of_odd_vectors(odd_vectors):
    rows = nearest.nearest_neighbors(odd_vectors, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [r["vec_id"] for r in rows] == [1, 9, 2, 8]
    assert abs(rows[2]["score"] - 2 ** -0.5) < 1e-12
    assert nearest.nearest_neighbors(odd_vectors.limit(0), F.lit(True)).count() == 0


def test_exact_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 300)
    points = np.random.default_rng(2).integers(-3, 4, (1000, 6)) / 2
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = exact_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0).toPandas()
    whole = np.floor(points * 1024).astype(int)
    for query in range(0, 1000, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1000), -scores)) if i != query][:10]
        rows = found[found["query_id"] == query].sort_values("rank")
        assert rows["vec_id"].tolist() == order and rows["score"].tolist() == scores[order].tolist()


def test_recall_of_nearest(spark, data_root_dir, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 50)  # 40 lists
    vectors = spark.read.parquet(os.path.join(data_root_dir, "sf0.1", "embeddings.parquet"))
    found = nearest.nearest_neighbors(vectors, F.col("vec_id") % 50 == 0).toPandas()
    rows = vectors.toPandas()
    ids, x = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query in np.flatnonzero(ids % 50 == 0):
        cosine = x @ x[query]
        cosine[query] = -2
        hits += len(set(ids[np.argsort(-cosine)[:5]]) & set(found[found["query_id"] == ids[query]]["vec_id"]))
    assert hits >= 0.9 * len(found) and len(found) == 5 * (ids % 50 == 0).sum()


def test_query_blocks_are_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 20)
    vectors = spark.range(100).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = exact_search.top_inner_products(vectors, F.col("vec_id") % 10 == 0, k=3)
    assert len(found.collect()) == 30
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [shard" in plan and "BroadcastHashJoin [shard" not in plan
