"""Connected components of a link table, computed by Spark in alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Links (node, other) joined to the smallest of each node and its partners.

    The minima are stored before the join, so both join sides are plain shuffles
    and adaptive execution can split a node with very many links.
    """
    least = materialize(links.groupBy("node").agg(F.min("other").alias("least"))
                        .select("node", F.least("node", "least").alias("least")))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round first hooks larger partners of a node to its smallest partner, then
    smaller ones. The links of a component shrink to a star around its smallest
    node in a number of rounds that grows with the logarithm of its size. Links of
    a node to itself and null ends are ignored; an empty table gives no row.
    """
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                        .distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_toward_minimum(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _toward_minimum(materialize(large))
        pairs = materialize(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct())
        state = pairs.agg(F.count("node"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return pairs.select("node", F.col("other").alias("component")).unionByName(roots)
