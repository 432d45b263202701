"""The movies that share most with each seed, found by reading the postings of the seed's terms.

Seeds are cut into parts and movies into blocks. One task serves a part: it meets the blocks
one after another and keeps only the best movies of each seed so far, so pairs of seeds
and movies are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEEDS_PER_PART = 100_000
FEWEST_SEEDS = 200  # in a part, if there are as many
MOVIES_PER_BLOCK = 100_000
SEEDS_AT_ONCE = 1_000
SEEDS = -1  # stands for the number of a block in rows that are seeds


def best(ids: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores in order, ties going to the smaller id."""
    if len(ids) > n:
        high = scores >= np.partition(scores, -n)[-n]
        ids, scores = ids[high], scores[high]
    order = np.lexsort((ids, -scores))[:n]
    return ids[order], scores[order]


def _joined(lists: pd.Series) -> np.ndarray:
    return np.concatenate(lists.to_list())


class Postings:
    """The movies of one block by term."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.ids = rows["id"].to_numpy()
        terms = _joined(rows["terms"])
        order = np.argsort(terms, kind="stable")
        self.movies = np.repeat(np.arange(len(rows)), rows["terms"].map(len))[order]
        self.weights = _joined(rows["weights"])[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.scores = np.zeros(len(rows))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[term], self.ends[term])
        return self.movies[at], self.weights[at]

    def meet(self, terms: np.ndarray, weights: np.ndarray, skipped: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Movies with one of the terms not ``skipped`` and their scores.

        Movies that have less than ``least`` without the skipped terms are left out.
        """
        places = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[places] == terms
        met = []
        for term, weight in zip(places[known & ~skipped], weights[known & ~skipped], strict=True):
            movies, shares = self.of(term)
            self.scores[movies] += weight * shares
            met.append(movies)
        if not met:
            return self.ids[:0], self.scores[:0]
        met = np.concatenate(met)
        kept = np.unique(met[self.scores[met] >= least])
        scores = self.scores[kept]
        self.scores[met] = 0
        for term, weight in zip(places[known & skipped], weights[known & skipped], strict=True):
            movies, shares = self.of(term)
            at = np.minimum(np.searchsorted(movies, kept), len(movies) - 1)
            scores += np.where(movies[at] == kept, weight * shares[at], 0.0)
        return self.ids[kept], scores


class Seeds:
    """The seeds of one part, each with its best movies so far."""

    def __init__(self, rows: pd.DataFrame, n: int, decimals: int) -> None:
        self.n, self.decimals = n, decimals
        self.rows = list(zip(rows["id"], rows["terms"], rows["weights"], rows["skipped"], rows["least"].fillna(-np.inf), strict=True))
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(rows)

    def read(self, block: Postings) -> None:
        for i, (seed, terms, weights, skipped, least) in enumerate(self.rows):
            if len(terms):
                ids, scores = block.meet(terms, weights, skipped.astype(bool), least)
                before, other = self.found[i], ids != seed
                self.found[i] = best(np.append(before[0], ids[other]), np.append(before[1], np.round(scores[other], self.decimals)), self.n)

    def lists(self, fill: np.ndarray) -> Iterator[pd.DataFrame]:
        """All lists; those with too few movies that score get others from ``fill`` with score 0."""
        for start in range(0, len(self.rows), SEEDS_AT_ONCE):
            out = []
            for (seed, *_), (ids, scores) in zip(self.rows[start:start + SEEDS_AT_ONCE], self.found[start:start + SEEDS_AT_ONCE], strict=True):
                if len(ids) < self.n or scores[-1] <= 0:
                    more = fill[(fill != seed) & ~np.isin(fill, ids)]
                    ids, scores = best(np.append(ids, more), np.append(scores, np.zeros(len(more))), self.n)
                out.append((np.full(len(ids), seed), ids, scores, np.arange(1, len(ids) + 1)))
            seeds, movies, scores, ranks = (np.concatenate(column) for column in zip(*out, strict=True))
            yield pd.DataFrame({"seed_id": seeds, "movie_id": movies, "score": scores, "rank": ranks})


def _serve(n: int, decimals: int, fill: np.ndarray):
    """Lists for the seeds of one part; its rows arrive sorted by block, seeds first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds, block, held = None, None, []

        def take() -> None:
            nonlocal seeds
            if block == SEEDS:
                seeds = Seeds(pd.concat(held), n, decimals)
            elif seeds is not None:
                seeds.read(Postings(pd.concat(held)))

        for batch in batches:
            for found, rows in batch.groupby("block"):
                if found != block and held:
                    take()
                    held = []
                block = found
                held.append(rows)
        if held:
            take()
        if seeds is not None:
            yield from seeds.lists(fill)
    return run


def best_matches(seeds: DataFrame, weights: DataFrame, n: int, decimals: int, fill: Sequence[int] = (), parts: int = 1) -> DataFrame:
    """seed_id, movie_id, score, rank: each seed's ``n`` best other movies by the sum of weight products.

    ``seeds`` holds seed_id, terms, weights, skipped and least, as ``Postings.meet`` takes
    them; ``weights`` holds movie_id, term and weight. Scores are rounded before they are
    compared. Seeds are served in at least ``parts`` parts, unless there are few.
    """
    movies = weights.groupBy("movie_id").agg(F.collect_list(F.struct("term", "weight")).alias("e"))
    return best_lists(seeds, movies.select("movie_id", F.col("e.term").alias("terms"), F.col("e.weight").alias("weights")), n, decimals, fill, parts)


def best_lists(seeds: DataFrame, movies: DataFrame, n: int, decimals: int, fill: Sequence[int] = (), parts: int = 1,
               movies_per_block: int = MOVIES_PER_BLOCK, seeds_per_part: int = SEEDS_PER_PART) -> DataFrame:
    """``best_matches`` for movies that come with lists of their terms and weights."""
    count = seeds.count()
    parts = max(min(parts, -(-count // FEWEST_SEEDS)), -(-count // seeds_per_part), 1)
    blocks = -(-movies.count() // movies_per_block) or 1
    asked = seeds.select(F.pmod(F.xxhash64("seed_id"), F.lit(parts)).cast("int").alias("part"), F.lit(SEEDS).alias("block"),
                         F.col("seed_id").alias("id"), "terms", "weights", "skipped", "least")
    offered = movies.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                            F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int").alias("block"), F.col("movie_id").alias("id"), "terms", "weights",
                            F.lit(None).cast("array<boolean>").alias("skipped"), F.lit(None).cast("double").alias("least"))
    return (asked.unionByName(offered).repartitionById(parts, F.col("part")).sortWithinPartitions("block")
            .mapInPandas(_serve(n, decimals, np.array(fill, np.int64)), "seed_id long, movie_id long, score double, rank int"))
