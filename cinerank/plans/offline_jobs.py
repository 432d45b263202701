"""Offline evaluation jobs: time splits, leave-last-out and the four-model comparison."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import offline, similarity, splits
from cinerank.operators.catalog import popularity_rank as _popularity_rank
from cinerank.plans import inputs
from cinerank.session import materialize

EVAL_K = 10
LIST_LENGTH = 20


def time_split(spark: SparkSession, tables_dir: str, test_ratio: float = 0.2) -> DataFrame:
    r = inputs.ratings(spark, tables_dir)
    return splits.split_summary(r, splits.time_cutoff_exact(r, test_ratio))


def time_cutoff_approx(spark: SparkSession, tables_dir: str, test_ratio: float = 0.2,
                       relative_error: float = 0.001) -> DataFrame:
    r = inputs.ratings(spark, tables_dir)
    return splits.split_summary(r, splits.time_cutoff_approx(r, test_ratio, relative_error))


class Comparison:
    """The shared inputs of the leave-last-out comparison, built lazily once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        # Reused by every list and metric of the comparison.
        self.ratings = inputs.ratings(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
        self.movies = inputs.movies(spark, tables_dir)
        self._tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key, build, keep: bool = False):
        """Build a shared table once; ``keep`` checkpoints it to the shared folder, so
        later uses read it back instead of recomputing its lineage."""
        if key not in self._cache:
            df = build()
            self._cache[key] = materialize(df) if keep else df
        return self._cache[key]

    @property
    def catalog(self) -> DataFrame:
        return self._get("catalog", lambda: inputs.catalog(self.spark, self._tables_dir))

    @property
    def eligible(self) -> DataFrame:
        return self._get("eligible", lambda: splits.eligible_users(self.ratings))

    @property
    def split(self) -> DataFrame:
        return self._get("split", lambda: splits.leave_last_out(self.ratings), keep=True)

    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: splits.history(self.split))

    @property
    def holdout(self) -> DataFrame:
        return self._get("holdout", lambda: splits.holdout(self.split))

    @property
    def seeds(self) -> DataFrame:
        return self._get("seeds", lambda: splits.seed_items(self.split))

    @property
    def popularity(self) -> DataFrame:
        return self._get("popularity", lambda: _popularity_rank(self.catalog))

    @property
    def lexical_weights(self) -> DataFrame:
        return self._get("lexical_weights", lambda: similarity.lexical_tfidf(self.movies))

    @property
    def lexical_neighbors(self) -> DataFrame:
        return self._get("lexical_neighbors", lambda: similarity.lexical_neighbors(
            self.lexical_weights, self.movies, seeds=self._seed_movies()), keep=True)

    @property
    def semantic_neighbors(self) -> DataFrame:
        return self._get("semantic_neighbors", lambda: similarity.semantic_neighbors(
            similarity.lsa_vectors(self.lexical_weights, self.movies), seeds=self._seed_movies()), keep=True)

    def _seed_movies(self) -> DataFrame:
        """Only the users' seed movies need neighbor lists."""
        return self.seeds.select(F.col("seed_id").alias("movie_id")).distinct()

    def recommendations(self, model: str) -> DataFrame:
        def build():
            if model == "popularity":
                seen = self.split.where(F.col("role") == "history")
                return offline.popular_recommendations(self.popularity, seen, self.eligible, LIST_LENGTH)
            if model == "lexical":
                return offline.seeded_recommendations(self.seeds, self.lexical_neighbors, self.history,
                                                      self.movies, LIST_LENGTH)
            if model == "semantic":
                return offline.seeded_recommendations(self.seeds, self.semantic_neighbors, self.history,
                                                      self.movies, LIST_LENGTH)
            if model == "fused":
                users = self.seeds.join(self.movies.select(F.col("movie_id").alias("seed_id")), "seed_id",
                                        "left_semi")
                return offline.fuse_ranks(users, self.recommendations("semantic"),
                                          self.recommendations("popularity"), self.popularity, LIST_LENGTH)
            raise ValueError(f"unknown model {model!r}")
        return self._get(f"recs:{model}", build, keep=True)

    def curves(self, model: str) -> DataFrame:
        return offline.metric_curves(model, self.recommendations(model), self.eligible, self.holdout)

    def coverage(self, model: str) -> DataFrame:
        return offline.catalog_coverage(model, self.recommendations(model), self.catalog, EVAL_K)

    def summary(self) -> DataFrame:
        def build():
            curves = None
            cov = None
            for m in offline.MODELS:
                curves = self.curves(m) if curves is None else curves.unionByName(self.curves(m))
                cov = self.coverage(m) if cov is None else cov.unionByName(self.coverage(m))
            return offline.model_summary(curves, cov, EVAL_K)
        return self._get("summary", build)


def eligible_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).eligible


def evaluated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).eligible.agg(F.count(F.lit(1)).alias("users"))


def leave_last_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).split


def seed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).seeds


def popular_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).recommendations("popularity")


def lexical_seeded_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).recommendations("lexical")


def semantic_seeded_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).recommendations("semantic")


def fused_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).recommendations("fused")


def popularity_metric_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).curves("popularity")


def lexical_metric_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).curves("lexical")


def semantic_metric_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).curves("semantic")


def fused_metric_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).curves("fused")


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Comparison(spark, tables_dir)
    out = None
    for m in offline.MODELS:
        out = c.coverage(m) if out is None else out.unionByName(c.coverage(m))
    return out


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Comparison(spark, tables_dir).summary()


def lift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offline.lift_report(Comparison(spark, tables_dir).summary())


def headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offline.headline(Comparison(spark, tables_dir).summary())


def latest_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.latest_truth(inputs.ratings(spark, tables_dir))


def ranking_metrics_per_user(spark: SparkSession, tables_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Precision, recall and NDCG at k of the global popularity list against each user's latest movie."""
    c = Comparison(spark, tables_dir)
    head = c.popularity.where(F.col("position") < k)
    shared = head.agg(F.sort_array(F.collect_list(F.struct("position", "movie_id"))).alias("_l")).select(
        F.transform("_l", lambda s: s["movie_id"]).alias("recs"))
    truth = splits.latest_truth(c.ratings).select("user_id", F.array("movie_id").alias("truth"))
    recs = truth.select("user_id").crossJoin(F.broadcast(shared))
    return offline.ranking_metrics(recs, truth, k)


def ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offline.ranking_report(ranking_metrics_per_user(spark, tables_dir))
