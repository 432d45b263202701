"""Factor-model jobs: train and save ALS, score held-out ratings, recommend, hybrid lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import content, offline, splits
from cinerank.operators.catalog import build_catalog, popularity_rank
from cinerank.operators.content_blocks import content_similarity
from cinerank.operators.factors import FactorModel, fit_als, rmse
from cinerank.operators.hybrid import rerank_scored
from cinerank.operators.ranking import top_k_per_group
from cinerank.plans import inputs
from cinerank.session import materialize, work_path
from cinerank.sources.tables import write_table

CANDIDATE_FACTOR = 5
HYBRID_K = 20


def _split(spark: SparkSession, tables_dir: str):
    # Cleaned ratings feed the cutoff, both id indexes, the fit and the test scoring:
    # store them rather than re-reading and re-deduplicating the raw table each pass.
    r = materialize(inputs.ratings(spark, tables_dir))
    cutoff = splits.time_cutoff_approx(r)
    train, test = splits.split_by_time(r, cutoff)
    return r, train, test


def fit_and_save(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """Split by the approximate 80% time cutoff, fit ALS on the older part and save it."""
    model_path = model_path or work_path(spark, "als")
    r, train, test = _split(spark, tables_dir)
    fm = fit_als(train)
    fm.save(model_path)
    return FactorModel.load(spark, model_path), train, test, model_path


def train_als(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save and report: train_rows, test_rows, scored_rows and test RMSE."""
    fm, train, test, _ = fit_and_save(spark, tables_dir, model_path)
    n = train.agg(F.count(F.lit(1)).alias("train_rows")).crossJoin(
        test.agg(F.count(F.lit(1)).alias("test_rows")))
    return n.crossJoin(rmse(fm.predict(test))).select(
        F.col("train_rows").cast("long"), F.col("test_rows").cast("long"), F.col("scored_rows").cast("long"),
        "rmse")


def als_predict_pairs(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    fm, train, test, _ = fit_and_save(spark, tables_dir, model_path)
    return fm.predict(test).select("user_id", "movie_id", "ts", "rating", F.col("prediction").cast("float"))


def als_recommend_all_users(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            k: int = 20) -> DataFrame:
    fm, train, test, _ = fit_and_save(spark, tables_dir, model_path)
    return fm.recommend(fm.users, k)


def blend(candidates: DataFrame, ratings: DataFrame, movies: DataFrame, tags: DataFrame, k: int = HYBRID_K) -> DataFrame:
    """Re-rank (user_id, movie_id, als_score) by content similarity to the movies each user liked in ``ratings``.

    Features are used several times, so they are stored once.
    """
    features = materialize(content.tfidf_long(movies, tags))
    return rerank_scored(content_similarity(candidates, content.liked(ratings), features), movies, k)


def blend_candidates(spark: SparkSession, tables_dir: str, candidates: DataFrame, k: int = HYBRID_K) -> DataFrame:
    """``blend`` with the ratings, movies and tags of a folder."""
    return blend(candidates, inputs.ratings(spark, tables_dir), inputs.movies(spark, tables_dir),
                 inputs.tags(spark, tables_dir), k)


def hybrid_recommendations(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           model_path: str | None = None, k: int = HYBRID_K) -> DataFrame:
    """Blend ALS candidates (5k per user) with content similarity; write and return the lists."""
    out_path = out_path or work_path(spark, "hybrid")
    fm, _, _, _ = fit_and_save(spark, tables_dir, model_path)
    # Only users the model knows get candidates; its saved index already lists
    # them once, so the ratings need no second scan and distinct for user ids.
    cands = materialize(fm.recommend(fm.users, CANDIDATE_FACTOR * k).select(
        "user_id", "movie_id", F.col("score").alias("als_score")))
    write_table(blend_candidates(spark, tables_dir, cands, k), out_path)
    return spark.read.parquet(out_path)


def evaluate_hybrid(spark: SparkSession, tables_dir: str, lists_path: str | None = None, k: int = HYBRID_K) -> DataFrame:
    """Precision, recall and NDCG at k of written hybrid lists against each user's latest movie."""
    lists = spark.read.parquet(lists_path) if lists_path else hybrid_recommendations(spark, tables_dir)
    truth = splits.latest_truth(inputs.ratings(spark, tables_dir)).select(
        "user_id", F.array("movie_id").alias("truth"))
    per_user = offline.ranking_metrics(offline.list_arrays(lists), truth, k)
    return offline.ranking_report(per_user)


def unseen_recommendations(model: FactorModel, seen: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best movies by predicted score that are not in ``seen`` (user_id, movie_id).

    A user with h seen movies finds them among the k + h best. Users are served in
    classes of similar h, so the lists stay in proportion to the users' histories.
    """
    counts = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("h")).join(users.select("user_id"), "user_id", "left_semi")
    step = F.ceil(F.log(4.0, (F.col("h") + k) / k)).cast("int")
    classes = materialize(counts.select("user_id", step.alias("step")))
    found = None
    for row in classes.select("step").distinct().orderBy("step").collect():  # one per power of four
        members = classes.where(F.col("step") == row["step"])
        part = model.recommend(members, k * 4 ** row["step"]).select("user_id", "movie_id", "score")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return users.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, score float")
    unseen = found.join(seen, ["user_id", "movie_id"], "left_anti")
    return top_k_per_group(unseen, ["user_id"], [F.desc("score"), F.asc("movie_id")], k).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")


def evaluate_on_future(spark: SparkSession, tables_dir: str, k: int = HYBRID_K) -> DataFrame:
    """Precision, recall and NDCG at k of popular, factor-model and hybrid lists on later ratings.

    Everything is learned from ratings and tags up to the 80% time cutoff. The truth
    is what a user rated after it and not before; lists leave out what was rated
    before. Users without a list count with 0.
    """
    ratings = materialize(inputs.ratings(spark, tables_dir))
    cutoff = splits.time_cutoff_exact(ratings)
    older, newer = splits.split_by_time(ratings, cutoff)
    movies = inputs.movies(spark, tables_dir)
    tags = inputs.tags(spark, tables_dir).where(F.col("ts") <= F.lit(cutoff))
    seen = materialize(older.select("user_id", "movie_id").distinct())
    truth = materialize(newer.select("user_id", "movie_id").distinct().join(seen, ["user_id", "movie_id"], "left_anti")
                        .join(seen.select("user_id"), "user_id", "left_semi")
                        .groupBy("user_id").agg(F.collect_list("movie_id").alias("truth")))

    best = materialize(unseen_recommendations(fit_als(older), seen, truth, CANDIDATE_FACTOR * k))
    lists = {
        "popular": offline.popular_recommendations(popularity_rank(build_catalog(movies, older)), seen, truth, k),
        "factors": best.where(F.col("rank") <= k),
        "hybrid": blend(best.select("user_id", "movie_id", F.col("score").alias("als_score")), older, movies, tags, k),
    }
    reports = None
    for name, found in lists.items():
        recs = truth.select("user_id").join(offline.list_arrays(found), "user_id", "left").select(
            "user_id", F.coalesce("recs", F.array().cast("array<long>")).alias("recs"))
        report = offline.ranking_report(offline.ranking_metrics(recs, truth, k)).select(F.lit(name).alias("model"), "*")
        reports = report if reports is None else reports.unionByName(report)
    return reports


def tune_factor_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                      ranks: Sequence[int] = (20, 40), regularizations: Sequence[float] = (0.04, 0.08, 0.16)) -> DataFrame:
    """Try every setting on held-out ratings, then fit the best one on all older ratings, save and test it.

    The older 80% of ratings are split the same way again: settings learn from the
    oldest part and are compared on the middle one. The newest part only serves the
    final test of the saved model.
    """
    ratings = materialize(inputs.ratings(spark, tables_dir))
    older, newest = splits.split_by_time(ratings, splits.time_cutoff_exact(ratings))
    oldest, middle = splits.split_by_time(older, splits.time_cutoff_exact(older))
    tried = []
    for rank in ranks:
        for regularization in regularizations:
            error = rmse(fit_als(oldest, rank=rank, reg=regularization).predict(middle)).first()
            tried.append((rank, regularization, error["scored_rows"], error["rmse"]))
    best = min((t for t in tried if t[3] is not None), key=lambda t: (t[3], t[0], -t[1]), default=tried[0])
    model_path = model_path or work_path(spark, "tuned-als")
    fit_als(older, rank=best[0], reg=best[1]).save(model_path)
    test = rmse(FactorModel.load(spark, model_path).predict(newest)).first()["rmse"]
    return spark.createDataFrame([(*t, t == best, test if t == best else None) for t in tried],
                                 "rank int, regularization double, scored_rows long, rmse double, chosen boolean, test_rmse double")
