"""The scored movie catalog and the browsing operators over it.

The catalog joins each clean movie to its rating statistics and gives it a
Bayesian weighted score that shrinks thinly-rated movies toward the catalog-wide
mean. Both priors are computed over the whole catalog before any filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.titles import (
    genre_list,
    genres_or_unknown,
    is_blank,
    release_year,
    search_text,
)
from cinerank.operators.ranking import global_position, rounded, top_k_global
from cinerank.session import materialize

# Browsing defaults of the landing page: any genre, any year, and these minimums.
DEFAULT_MIN_AVG = 3.5
DEFAULT_MIN_VOTES = 200
# Stricter list shown as "critically acclaimed", applied after scoring.
ACCLAIMED_MIN_AVG = 4.2
ACCLAIMED_MIN_VOTES = 800
# Quantile of vote counts used as the weighted score's prior strength.
VOTE_QUANTILE = 0.75
# Blend strategy weights: weighted score, average, normalized vote count.
BLEND_WEIGHTS = (0.5, 0.35, 0.15)
STRATEGIES = ("weighted", "average", "votes", "blend")


def item_stats(ratings: DataFrame) -> DataFrame:
    """Mean and count of ratings per movie (partial aggregation before the shuffle)."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")
    )


def catalog_priors(stats_per_movie: DataFrame, quantile: float = VOTE_QUANTILE) -> DataFrame:
    """One row: catalog size, rated movies, mean of item means and the vote quantile.

    ``percentile`` interpolates linearly between order statistics and keeps one
    entry per distinct vote count, which stays small however many movies there are.
    """
    return stats_per_movie.agg(
        F.count(F.lit(1)).alias("catalog_size"),
        F.count_if(F.col("rating_count") > 0).alias("rated_movies"),
        F.avg("avg_rating").alias("mean_of_means"),
        F.percentile(F.col("rating_count").cast("double"), F.lit(quantile)).alias("vote_prior"),
    )


def weighted_score(v: Column, r: Column, m: Column, c: Column) -> Column:
    """``(v*R + m*C) / (v + m)``, and C itself when ``v + m`` is 0."""
    return F.coalesce(F.try_divide(v * r + m * c, v + m), c)


def build_catalog(movies: DataFrame, ratings: DataFrame, quantile: float = VOTE_QUANTILE,
                  cut_lineage: bool = True) -> DataFrame:
    """Scored catalog: one row per clean movie.

    Adds year, genre list, mean and count of clean ratings (0 when unrated),
    the Bayesian weighted score and lower-cased search text. Ratings of ids not
    in the catalog are ignored.

    The per-movie statistics feed both the priors and every movie's score; with
    ``cut_lineage`` they are checkpointed (one catalog-sized table) so the
    ratings are scanned once rather than once per use.
    """
    stats = item_stats(ratings)
    base = (
        movies.join(stats, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            genres_or_unknown(F.col("genres")).alias("genres"),
            release_year(F.col("title")).alias("year"),
            genre_list(F.col("genres")).alias("genre_list"),
            F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
            F.coalesce(F.col("rating_count"), F.lit(0)).cast("long").alias("rating_count"),
            search_text(F.col("title"), F.col("genres")).alias("search_text"),
        )
    )
    if cut_lineage:
        base = materialize(base)
    # The priors are one row; a broadcast cross join attaches them to every movie.
    priors = catalog_priors(base, quantile).select(
        F.col("mean_of_means").alias("_c"), F.col("vote_prior").alias("_m")
    )
    return (
        base.crossJoin(F.broadcast(priors))
        .withColumn(
            "weighted_score",
            weighted_score(F.col("rating_count").cast("double"), F.col("avg_rating"), F.col("_m"), F.col("_c")),
        )
        .select("movie_id", "title", "genres", "year", "genre_list", "avg_rating",
                "rating_count", "weighted_score", "search_text")
    )


def passes_filters(genres: Column, year_min: Column, year_max: Column, min_avg: Column, min_votes: Column) -> Column:
    """Browsing filter on a catalog row.

    A movie passes when it has any listed genre (whole entries, case-sensitive; an
    empty list means any), its year lies within the inclusive bounds (null: open) or
    is unknown, and it meets both minimums.
    """
    year = F.col("year")
    return ((F.col("avg_rating") >= min_avg) & (F.col("rating_count") >= min_votes)
            & ((F.size(genres) == 0) | F.arrays_overlap(F.col("genre_list"), genres))
            & (year.isNull() | ((year >= F.coalesce(year_min, year)) & (year <= F.coalesce(year_max, year)))))


def filter_catalog(
    catalog: DataFrame,
    genres: Sequence[str] = (),
    year_min: int | None = None,
    year_max: int | None = None,
    min_avg: float = DEFAULT_MIN_AVG,
    min_votes: int = DEFAULT_MIN_VOTES,
) -> DataFrame:
    """The catalog movies that pass one set of browsing filters (see ``passes_filters``)."""
    wanted = F.array(*map(F.lit, genres)).cast("array<string>")
    return catalog.where(passes_filters(wanted, F.lit(year_min).cast("int"), F.lit(year_max).cast("int"),
                                        F.lit(min_avg), F.lit(min_votes)))


def default_candidates(catalog: DataFrame) -> DataFrame:
    """Movies passing the landing-page filters: any genre or year, 3.5 average, 200 votes."""
    return filter_catalog(catalog)


def strategy_scores(fewest: Column, most: Column, weights: tuple[float, float, float] = BLEND_WEIGHTS) -> dict[str, Column]:
    """Score of a catalog row under each strategy, given the range of vote counts among the movies it competes with."""
    w1, w2, w3 = weights
    votes = (F.col("rating_count") - fewest) / (most - fewest + F.lit(1e-9))
    return {"weighted": F.col("weighted_score"), "average": F.col("avg_rating"),
            "votes": F.col("rating_count").cast("double"),
            "blend": F.lit(w1) * F.col("weighted_score") + F.lit(w2) * F.col("avg_rating") + F.lit(w3) * votes}


def rank_strategies(filtered: DataFrame, weights: tuple[float, float, float] = BLEND_WEIGHTS) -> DataFrame:
    """Scores of the filtered catalog under the four ranking strategies.

    The blend's vote normalization uses the smallest and largest vote counts of
    the filtered movies only; the weights are not normalized.
    """
    bounds = filtered.agg(F.min("rating_count").alias("_vmin"), F.max("rating_count").alias("_vmax"))
    scores = strategy_scores(F.col("_vmin"), F.col("_vmax"), weights)
    return filtered.crossJoin(F.broadcast(bounds)).select(
        "movie_id", *(score.alias(f"score_{name}") for name, score in scores.items()), "avg_rating")


def score_by_strategy(passing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank_score`` by each row's ``strategy``; rows of equal ``keys`` compete with each other."""
    together = Window.partitionBy(*keys)
    scores = strategy_scores(F.min("rating_count").over(together), F.max("rating_count").over(together))
    return passing.withColumn("rank_score", F.coalesce(*(F.when(F.col("strategy") == s, c) for s, c in scores.items())))


def strategy_top_lists(strategies: DataFrame, n: int = 10) -> DataFrame:
    """Global top ``n`` under each strategy: score desc, average desc, movie_id asc."""
    from cinerank.operators.ranking import top_k_per_group

    long = strategies.select(
        "movie_id",
        "avg_rating",
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("strategy"), F.col(f"score_{s}").alias("score")) for s in STRATEGIES
        ])).alias("s"),
    ).select("s.strategy", "movie_id", "s.score", "avg_rating")
    order = [rounded("score").desc(), F.col("avg_rating").desc(), F.col("movie_id").asc()]
    return top_k_per_group(long, ["strategy"], order, n).select(
        "strategy", F.col("rank").cast("int"), "movie_id", "score", "avg_rating"
    )


def landing_order() -> list[Column]:
    return [rounded("weighted_score").desc(), F.col("avg_rating").desc(), F.col("movie_id").asc()]


def top_weighted(catalog: DataFrame, n: int = 10, min_avg: float = DEFAULT_MIN_AVG,
                 min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Landing list: the best ``n`` movies by weighted score among those passing the minimums."""
    passing = filter_catalog(catalog, min_avg=min_avg, min_votes=min_votes)
    return top_k_global(passing, landing_order(), n).select(
        F.col("rank").cast("int"), "movie_id", "title", "year", "avg_rating", "rating_count", "weighted_score"
    )


def catalog_facets(catalog: DataFrame) -> DataFrame:
    """Genre names and year range offered by the browsing filters.

    Genres are the distinct non-blank genre-list entries exactly as written, in
    code-point order. The year range falls back to 1900..2100 when no movie has
    a year. The distinct genres are reduced before collecting, so the array holds
    the genre vocabulary, not one entry per movie.
    """
    names = (
        catalog.select(F.explode("genre_list").alias("g"))
        .where(~is_blank(F.col("g")))
        .distinct()
        .agg(F.sort_array(F.collect_list("g")).alias("genres"))
    )
    years = catalog.agg(
        F.coalesce(F.min("year"), F.lit(1900)).alias("year_min"),
        F.coalesce(F.max("year"), F.lit(2100)).alias("year_max"),
    )
    return names.crossJoin(years).select(
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("year_min").cast("int"),
        F.col("year_max").cast("int"),
    )


def catalog_titles(filtered: DataFrame) -> DataFrame:
    """Titles offered by the similar-title picker, in alphabetical (code-point) order."""
    return filtered.select("movie_id", "title").orderBy("title", "movie_id")


def popularity_rank(catalog: DataFrame) -> DataFrame:
    """0-based global position of every movie: weighted score desc, then movie_id asc."""
    order = [rounded("weighted_score").desc(), F.col("movie_id").asc()]
    return global_position(catalog.select("movie_id", "weighted_score"), order).select(
        "movie_id", F.col("position").cast("long")
    )


def reason_code(avg: Column, votes: Column, seed_title: Column | None = None) -> Column:
    """Why a card is shown; the first matching rule wins."""
    rule = (
        F.when((avg >= 4.2) & (votes >= 1000), F.lit("highly_rated"))
        .when(votes >= 2000, F.lit("popular"))
        .otherwise(F.lit("content_match"))
    )
    if seed_title is not None:
        rule = F.when(seed_title.isNotNull(), F.lit("similar_to_seed")).otherwise(rule)
    return rule


def explanation_reasons(catalog: DataFrame) -> DataFrame:
    return catalog.select("movie_id", reason_code(F.col("avg_rating"), F.col("rating_count")).alias("reason"))


def result_table(ranked: DataFrame, n: int = 20) -> DataFrame:
    """Display table of the global top list: rounded average (2 dp) and score (3 dp)."""
    head = top_k_global(ranked, landing_order(), n)
    return head.select(
        F.col("rank").cast("int"),
        "movie_id",
        "title",
        "year",
        "genres",
        F.round("avg_rating", 2).alias("avg_rating"),
        F.col("rating_count").alias("votes"),
        F.round("weighted_score", 3).alias("score"),
    )
