"""Approximate nearest neighbours by cosine: inverted lists scanned a few dimensions at a time.

Vectors are scaled to unit length and rotated at random, so any few components
estimate the whole distance. Every row stands in the list of its nearest centre.
A query visits its nearest lists; after each block of columns, a hypothesis test
drops the candidates whose partial distance makes a place among the best
unlikely. The survivors' cosines are computed in double precision from the
original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.vectors import stacked, usable_vectors, width
from cinerank.operators.ranking import top_k_per_group
from cinerank.session import materialize

TRAINING_ROWS = 20_000
LIST_ROWS = 400
MOST_LISTS = 4096
RECALL = 0.97
TRIAL_QUERIES = 500
BLOCK_ROWS = 2048
CONFIDENCE = 2.1
COLUMN_BLOCKS = (8, 16, 32, 64, 128, 256, 512, 1024)
SEED = 7


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # before squaring, which could overflow or vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))[0]


def centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of ``sample`` by k-means on the sphere."""
    found = sample[np.random.default_rng(SEED).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ found.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def lists_to_visit(sample: np.ndarray, middle: np.ndarray, k: int) -> int:
    """Lists a query must visit to meet RECALL of its ``k`` nearest neighbours, measured inside the sample.

    Neighbours in the whole table are nearer than those in a sample of it, so the number errs upward.
    """
    trial = sample[:TRIAL_QUERIES]
    cosine = trial @ sample.T
    cosine[np.arange(len(trial)), np.arange(len(trial))] = -2
    near = np.argsort(-cosine, axis=1)[:, :k]
    home = np.concatenate([(part @ middle.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
    place = np.argsort(np.argsort(-(trial @ middle.T), axis=1), axis=1)  # of each list in each query's order
    visited = place[np.arange(len(trial))[:, None], home[near]]
    return int(np.quantile(visited, RECALL, method="higher")) + 1


def scan(query: np.ndarray, rows: np.ndarray, worst: float, k: int) -> np.ndarray:
    """Indexes of the rows that may be among the ``k`` nearest of ``query``.

    ``worst`` is the squared distance to beat. The first rows are measured in full
    to lower it; the rest are dropped as soon as their partial distance, scaled up
    to all dimensions, exceeds it by more than chance allows.
    """
    first = min(len(rows), 4 * k)
    full = ((rows[:first] - query) ** 2).sum(1)
    if first >= k:
        worst = min(worst, float(np.partition(full, k - 1)[k - 1]))
    alive = np.arange(first, len(rows))
    partial, seen, dimensions = np.zeros(len(alive)), 0, len(query)
    for upto in [*(c for c in COLUMN_BLOCKS if c < dimensions), dimensions]:
        partial += ((rows[alive, seen:upto] - query[seen:upto]) ** 2).sum(1)
        seen = upto
        slack = 1 if seen == dimensions else (1 + CONFIDENCE / np.sqrt(seen)) ** 2 * seen / dimensions
        keep = partial <= worst * slack + 1e-9
        alive, partial = alive[keep], partial[keep]
    return np.concatenate((np.flatnonzero(full <= worst + 1e-9), alive))


def nearest_neighbors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query row, by cosine.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on them. A query never finds its own row. Equal
    cosines go to the smaller vec_id. Vectors that are null, zero or hold null or
    non-finite components, and rows without vec_id, take no part. The centres are
    fitted on at most TRAINING_ROWS rows; every row is indexed. A query visits as
    many lists as neighbours inside that sample call for, and more while these hold
    no more than ``k`` rows.
    """
    rows = materialize(usable_vectors(vectors).where(F.exists("embedding", lambda v: v != 0))
                       .select("vec_id", "embedding", is_query.alias("is_query")))
    dimensions, count = width(rows, "embedding"), rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("embedding").toPandas()["embedding"]
    turn = rotation(max(dimensions, 1))
    if count == 0:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    fitted = unit(stacked(sample, dimensions, np.float64)) @ turn
    middle = centres(fitted, min(MOST_LISTS, -(-count // LIST_ROWS)))
    probes = lists_to_visit(fitted, middle, k)

    def turned(embeddings: pd.Series) -> np.ndarray:
        return unit(stacked(embeddings, dimensions, np.float64)) @ turn

    @F.pandas_udf("int")
    def home(embeddings: pd.Series) -> pd.Series:
        return pd.Series((turned(embeddings) @ middle.T).argmax(1), dtype="int32")

    listed = materialize(rows.withColumn("list", home("embedding")))
    sizes = np.zeros(len(middle), np.int64)  # one number per list, at most MOST_LISTS
    for r in listed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]

    @F.pandas_udf("array<int>")
    def visits(embeddings: pd.Series) -> pd.Series:
        order = np.argsort(-(turned(embeddings) @ middle.T), axis=1, kind="stable")
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(1) + 1
        return pd.Series([row[:max(probes, n)].astype(np.int32) for row, n in zip(order, enough, strict=True)])

    # Long lists are split into parts of at most about BLOCK_ROWS rows, so no task holds a whole list.
    parts = F.element_at(F.array(*(F.lit(int(-(-s // BLOCK_ROWS) or 1)) for s in sizes)), F.col("list") + 1)
    blocks = (listed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)).groupBy("list", "part")
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
              .select("list", "part", "rows.vec_id", "rows.embedding"))
    asked = (listed.where("is_query").select("vec_id", "embedding", F.explode(visits("embedding")).alias("list"))
             .groupBy("list", F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // (50 * BLOCK_ROWS)))).alias("asked_part"))
             .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
             .select("list", F.col("asked.vec_id").alias("query_id"), F.col("asked.embedding").alias("query")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids, originals = np.asarray(block.vec_id), unit(stacked(block.embedding, dimensions, np.float64))
                queries = unit(stacked(block.query, dimensions, np.float64))
                rotated, turned_queries = originals @ turn, queries @ turn
                found = []
                for query_id, query, rotated_query in zip(block.query_id, queries, turned_queries, strict=True):
                    other = np.flatnonzero(ids != query_id)
                    near = other[scan(rotated_query, rotated[other], np.inf, k)] if len(other) else other
                    cosine = originals[near] @ query
                    best = np.lexsort((ids[near], -cosine))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": cosine[best]}))
                yield pd.concat(found)

    found = blocks.join(asked, "list").select("vec_id", "embedding", "query_id", "query").mapInPandas(
        search, "query_id long, vec_id long, score double")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
