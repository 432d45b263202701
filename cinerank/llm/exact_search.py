"""Exact top-k by inner product: a KD-tree per shard of rows, searched best box first.

Each shard splits its rows at medians into a tree and keeps the tight bounding box
of every node. A box bounds the inner product of any query with the rows inside
it, so a query walks down from the whole shard, always opening the box with the
highest bound, and stops when no box left can reach its k-th best score. A first pass over one shard gives every query a
k-th score to start from in all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.vectors import stacked, usable_vectors, width
from cinerank.operators.ranking import top_k_per_group
from cinerank.session import materialize

SHARD_ROWS = 8192
LEAF_ROWS = 64
QUERY_BLOCK = 512
NO_BOUND = -2 ** 63


class BoxTree:
    """KD-tree of one shard. Each node halves its rows at the median of their widest dimension and has a tight box.

    ``rows``, ``halves``, ``low`` and ``high`` are lists by node number; node 0 is the whole shard
    and a leaf has no halves.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self.rows, self.halves = [np.arange(len(points))], []
        low, high = [], []
        for rows in self.rows:  # grows on the way: the halves of a node join the end
            inside = points[rows]
            low.append(inside.min(0))
            high.append(inside.max(0))
            spread = high[-1] - low[-1]
            if len(rows) <= LEAF_ROWS or not spread.any():
                self.halves.append(())
                continue
            middle = len(rows) // 2
            order = np.argpartition(inside[:, spread.argmax()], middle)
            self.halves.append((len(self.rows), len(self.rows) + 1))
            self.rows += [rows[order[:middle]], rows[order[middle:]]]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product that each query could have with a row of each node."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
        """(score, -id) of the ``k`` best rows that score at least ``least``; the node with the highest bound goes first."""
        best: list[tuple[int, int]] = []
        bound = bounds.tolist()
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= least:
            node = heapq.heappop(waiting)[1]
            if self.halves[node]:
                for half in self.halves[node]:
                    if bound[half] >= least:
                        heapq.heappush(waiting, (-bound[half], half))
                continue
            rows = self.rows[node]
            scores = self.points[rows] @ query
            for i in np.flatnonzero(scores >= least).tolist():
                if self.ids[rows[i]] != query_id:
                    item = (int(scores[i]), -int(self.ids[rows[i]]))
                    if len(best) < k:
                        heapq.heappush(best, item)
                    else:
                        heapq.heappushpop(best, item)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query row with any other row.

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on them.
    Components become floor(scale * x), so scores are exact integers. Equal scores go
    to the smaller vec_id. Vectors that are null or hold null or non-finite
    components, and rows without vec_id, take no part. With fewer than ``k`` other
    rows, all are returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    rows = materialize(usable_vectors(vectors).select("vec_id", whole.alias("point"), is_query.alias("is_query")))
    dimensions, count = width(rows, "point"), rows.count()
    shards = -(-count // SHARD_ROWS) or 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    stored = materialize(rows.groupBy(shard.alias("shard")).agg(F.collect_list(F.struct("vec_id", "point")).alias("rows"))
                         .select("shard", F.col("rows.vec_id").alias("ids"), F.col("rows.point").alias("points")))
    asked = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("point").alias("query"),
        F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(-(-count // (100 * QUERY_BLOCK)) or 1)).alias("block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                tree = BoxTree(np.asarray(pair.ids), stacked(pair.points, dimensions, np.int64))
                queries = stacked(pair.queries, dimensions, np.int64)
                found = [(query_id, -negative, score)
                         for query_id, query, bounds, least in zip(pair.query_ids, queries, tree.bounds(queries), pair.least, strict=True)
                         for score, negative in tree.search(query_id, query, bounds, least, k)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def searched(queries: DataFrame, shards_of_block: Column) -> DataFrame:
        """Search blocks of queries (with the score to reach, ``least``) in the shards given for their block."""
        blocks = (queries.groupBy("block").agg(F.collect_list(F.struct("query_id", "query", "least")).alias("q"))
                  .select(F.explode(shards_of_block).alias("shard"), F.col("q.query_id").alias("query_ids"),
                          F.col("q.query").alias("queries"), F.col("q.least").alias("least")))
        # Every block stands here once for each shard. A broadcast, chosen by the size before that, would pass all copies through the driver.
        return stored.join(blocks.hint("merge"), "shard").drop("shard").mapInPandas(search, "query_id long, vec_id long, score long")

    pilot = F.pmod("block", F.lit(shards)).cast("int")
    first = materialize(searched(asked.withColumn("least", F.lit(NO_BOUND)), F.array(pilot)))
    reached = (first.groupBy("query_id").agg(F.count("score").alias("n"), F.min("score").alias("kth"))
               .select("query_id", F.when(F.col("n") >= k, F.col("kth")).alias("kth")))
    bounded = asked.join(reached, "query_id", "left").withColumn("least", F.coalesce("kth", F.lit(NO_BOUND)))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), pilot)
    everything = first.unionByName(searched(bounded, others))
    best = top_k_per_group(everything, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
