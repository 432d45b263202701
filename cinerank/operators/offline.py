"""Offline comparison of recommenders under leave-last-out.

Every recommender emits ``(user_id, rank, movie_id)`` lists, so any list feeds
any metric. Lists are built with equi-joins against the fixed-size catalog (or
its neighbor table) and per-user top-k windows over at most a few hundred rows
per user; nothing emits users x catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.metrics import ndcg_at_k, precision_at_k, recall_at_k
from cinerank.operators.ranking import broadcast_if_small, top_k_per_group

MODELS = ("popularity", "lexical", "semantic", "fused")
CURVE_KS = (5, 10, 15, 20)
# Rank fusion: weights of the semantic position and the global popularity position,
# and the position given to a movie missing from the semantic list.
FUSION_WEIGHTS = (0.45, 0.55)
FUSION_MISSING = 10000


def popular_recommendations(popularity: DataFrame, hist: DataFrame, users: DataFrame, k: int = 20) -> DataFrame:
    """Each user's first ``k`` movies in popularity order that are not in their history.

    The answer lies within the first ``k + h`` positions, h being the user's
    history movies, so each user's seen positions are gathered once and the gaps
    between them are read off; history rows may repeat.
    """
    pop = broadcast_if_small(popularity.select("movie_id", "position"))
    seen = hist.join(pop, "movie_id").groupBy("user_id").agg(F.collect_set("position").alias("seen"))
    taken = F.coalesce("seen", F.array().cast("array<long>"))
    first = F.sequence(F.lit(0).cast("long"), F.size(taken) + F.lit(k - 1).cast("long"))
    unseen = users.select("user_id").join(seen, "user_id", "left").select(
        "user_id", F.posexplode(F.slice(F.array_except(first, taken), 1, k)).alias("before", "position"))
    return unseen.join(pop, "position").select("user_id", (F.col("before") + 1).alias("rank"), "movie_id")


def seeded_recommendations(seeds: DataFrame, neighbors: DataFrame, hist: DataFrame, movies: DataFrame,
                           k: int = 20, pool: int = 299) -> DataFrame:
    """Walk the seed's first ``pool`` neighbors in rank order and keep ``k`` unseen movies.

    The pool is cut before exclusion, so a list can be shorter than ``k``. Users
    whose seed is not a clean movie get no rows.
    """
    s = seeds.join(movies.select(F.col("movie_id").alias("seed_id")), "seed_id", "left_semi")
    near = neighbors.where(F.col("rank") <= pool).select("seed_id", "movie_id", F.col("rank").alias("nrank"))
    cand = s.select("user_id", "seed_id").join(near, "seed_id").join(hist, ["user_id", "movie_id"], "left_anti")
    return top_k_per_group(cand, ["user_id"], [F.col("nrank").asc()], k).select(
        "user_id", F.col("rank").cast("int"), "movie_id")


def fuse_ranks(users: DataFrame, semantic: DataFrame, popular: DataFrame, popularity: DataFrame,
               k: int = 20, weights: tuple[float, float] = FUSION_WEIGHTS, missing: int = FUSION_MISSING) -> DataFrame:
    """Distinct union of the semantic and popular lists, ordered by
    ``w1 * semantic position (0-based, else missing) + w2 * global popularity position``."""
    w1, w2 = weights
    u = users.select("user_id")
    sem = semantic.join(u, "user_id", "left_semi").select("user_id", "movie_id", (F.col("rank") - 1).alias("sem_pos"))
    pop = popular.join(u, "user_id", "left_semi").select("user_id", "movie_id")
    cand = sem.select("user_id", "movie_id").unionByName(pop).distinct()
    positions = broadcast_if_small(popularity.select("movie_id", F.col("position").alias("pop_pos")))
    scored = (cand.join(sem, ["user_id", "movie_id"], "left").join(positions, "movie_id", "left")
              .withColumn("score", F.lit(w1) * F.coalesce(F.col("sem_pos"), F.lit(missing)).cast("double")
                          + F.lit(w2) * F.col("pop_pos").cast("double")))
    best = top_k_per_group(scored, ["user_id"], [F.col("score").asc(), F.col("movie_id").asc()], k)
    return best.select("user_id", F.col("rank").cast("int"), "movie_id", "score")


def metric_curves(model: str, lists: DataFrame, eligible: DataFrame, held: DataFrame,
                  ks: Sequence[int] = CURVE_KS) -> DataFrame:
    """Hit rate, MRR and single-target NDCG at each K over all eligible users.

    Users without a list, or whose holdout is missing from it, count as misses.
    Metrics are null when there are no eligible users.
    """
    spark = lists.sparkSession
    hit = lists.join(held, ["user_id", "movie_id"]).groupBy("user_id").agg(F.min("rank").alias("r"))
    per_user = eligible.select("user_id").join(hit, "user_id", "left")
    kdf = spark.createDataFrame([(int(k),) for k in ks], "k int")
    within = F.col("r").isNotNull() & (F.col("r") <= F.col("k"))
    agg = (per_user.crossJoin(F.broadcast(kdf))
           .groupBy("k")
           .agg(F.avg(F.when(within, 1.0).otherwise(0.0)).alias("hit_rate"),
                F.avg(F.when(within, 1.0 / F.col("r")).otherwise(0.0)).alias("mrr"),
                F.avg(F.when(within, 1.0 / F.log2(F.col("r") + 1.0)).otherwise(0.0)).alias("ndcg")))
    return (F.broadcast(kdf).join(agg, "k", "left")
            .select(F.lit(model).alias("model"), F.col("k").cast("int"), "hit_rate", "mrr", "ndcg"))


def catalog_coverage(model: str, lists: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Distinct movies at rank <= k in anyone's list over max(catalog size, 1)."""
    covered = lists.where(F.col("rank") <= k).select("movie_id").distinct().agg(F.count(F.lit(1)).alias("c"))
    size = catalog.select("movie_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    return covered.crossJoin(size).select(
        F.lit(model).alias("model"),
        (F.col("c").cast("double") / F.greatest(F.col("n"), F.lit(1)).cast("double")).alias("coverage"))


def nearest_k(k: int, ks: Sequence[int] = CURVE_KS) -> int:
    """The curve K nearest to ``k``, ties going to the smaller K."""
    return min(ks, key=lambda x: (abs(x - k), x))


def model_summary(curves: DataFrame, coverage: DataFrame, k: int = 10, ks: Sequence[int] = CURVE_KS) -> DataFrame:
    sel = nearest_k(k, ks)
    at = curves.where(F.col("k") == sel).select("model", "hit_rate", "mrr", "ndcg")
    return at.join(coverage, "model", "left").select(
        "model", F.lit(k).cast("int").alias("k"), F.lit(sel).cast("int").alias("selected_k"),
        "hit_rate", "mrr", "ndcg", "coverage")


def lift_report(summary: DataFrame, target: str = "fused", baselines: Sequence[str] = ("popularity", "lexical")) -> DataFrame:
    """Percent lift of ``target`` over the better baseline, chosen metric by metric."""
    metrics = ["hit_rate", "mrr", "ndcg", "coverage"]
    long = summary.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("x")).select("model", "x.metric", "x.value")
    best = F.max(F.when(F.col("model").isin(*baselines), F.col("value")))
    fused = F.max(F.when(F.col("model") == target, F.col("value")))
    agg = long.groupBy("metric").agg(best.alias("best_baseline"), fused.alias("fused"))
    lift = F.when(F.col("best_baseline") != 0,
                  F.lit(100.0) * (F.col("fused") - F.col("best_baseline")) / F.col("best_baseline"))
    return agg.select("metric", "best_baseline", "fused", lift.alias("lift_percent"))


def headline(summary: DataFrame) -> DataFrame:
    return summary.agg(
        F.max("hit_rate").alias("best_hit_rate"),
        (F.max("hit_rate") - F.min("hit_rate")).alias("hit_rate_spread"),
        F.max("mrr").alias("best_mrr"),
        # Coverage is 0, not null, when nobody was evaluated.
        F.when(F.max("hit_rate").isNotNull(), F.max("coverage")).alias("best_coverage"))


def list_arrays(lists: DataFrame) -> DataFrame:
    """One movie array per user in rank order (lists are bounded, e.g. 20 per user)."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "movie_id")))
    return (lists.groupBy("user_id").agg(ordered.alias("_l"))
            .select("user_id", F.transform("_l", lambda s: s["movie_id"]).alias("recs")))


def ranking_metrics(recs: DataFrame, truth: DataFrame, k: int = 20) -> DataFrame:
    """Per user precision, recall and NDCG at ``k`` of ``recs`` (user_id, recs array)
    against ``truth`` (user_id, truth array); users lacking either side are dropped."""
    j = truth.join(recs, "user_id")
    return j.select("user_id",
                    precision_at_k(F.col("recs"), F.col("truth"), k).alias("precision"),
                    recall_at_k(F.col("recs"), F.col("truth"), k).alias("recall"),
                    ndcg_at_k(F.col("recs"), F.col("truth"), k).alias("ndcg"))


def ranking_report(per_user: DataFrame) -> DataFrame:
    """Users evaluated and macro means; means are null when no user is evaluated."""
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("precision").alias("precision"),
                        F.avg("recall").alias("recall"), F.avg("ndcg").alias("ndcg"))
