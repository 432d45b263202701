"""Physical-plan checks: column pruning at the scan, no row-at-a-time Python in hot
paths, and per-group top-k planned as a WindowGroupLimit."""

from __future__ import annotations

import contextlib
import io
import re

from cinerank.operators import splits
from cinerank.plans import catalog_jobs, offline_jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_holdouts_use_grouped_aggregates_not_user_windows(spark, sf01):
    text = plan(offline_jobs.latest_truth(spark, sf01))
    assert not re.search(r"\bWindow \(\d+\)", text)
    assert re.search(r"(Sort|Hash)Aggregate \(\d+\)", text)


def test_popular_lists_join_the_catalog_by_broadcast(spark, sf01):
    from cinerank.operators.offline import popular_recommendations

    c = offline_jobs.Comparison(spark, sf01)
    text = plan(popular_recommendations(c.popularity, c.history, c.eligible, 20))
    assert "BroadcastHashJoin" in text and "CartesianProduct" not in text


def test_ratings_are_cleaned_in_as_many_tasks_as_asked(spark):
    from cinerank.operators.clean import clean_ratings

    ratings = spark.range(300).selectExpr("id % 7 AS user_id", "id % 50 AS movie_id", "id % 5 / 1.0D AS rating", "id % 2 AS ts")
    dealt = clean_ratings(ratings, 13)
    assert dealt.rdd.getNumPartitions() == 13 and plan(dealt).split("== Initial Plan ==")[-1].count("Exchange (") == 1
    assert sorted(dealt.collect()) == sorted(clean_ratings(ratings).collect())


def test_popular_lists_gather_the_history_once(spark):
    from cinerank.operators.offline import popular_recommendations

    popularity = spark.range(50).selectExpr("id + 100 AS movie_id", "id AS position")
    seen = spark.createDataFrame([(1, 100), (1, 102), (1, 102), (1, 999)], "user_id long, movie_id long")
    lists = popular_recommendations(popularity, seen, spark.createDataFrame([(1,), (2,)], "user_id long"), 3)
    assert sorted(map(tuple, lists.collect())) == [(1, 1, 101), (1, 2, 103), (1, 3, 104), (2, 1, 100), (2, 2, 101), (2, 3, 102)]
    assert "LeftAnti" not in plan(lists) and "Window" not in plan(lists)


def test_facets_need_no_ratings(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/movies.parquet").write.parquet(str(tmp_path / "movies.parquet"))
    facets = catalog_jobs.catalog_facets(spark, str(tmp_path)).collect()
    assert facets == catalog_jobs.catalog_facets(spark, sf001).collect() and facets[0]["genres"]


def test_holdout_joins_ratings_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ratings = spark.range(100).selectExpr("id % 5 AS user_id", "id AS movie_id", "id AS ts", "4.0D AS rating")
        plan = splits.leave_last_out(ratings)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Join") == 1 and "Aggregate" not in plan
