"""Global positions, per-group top-k and the approximate time cutoff."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cinerank.operators import splits
from cinerank.operators.ranking import broadcast_if_small, global_position, top_k_per_group
from cinerank.plans import inputs


def test_global_position_is_a_gapless_total_order(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("score"))
    got = global_position(df, [F.col("score").desc(), F.col("k").asc()], "pos", partitions=5).collect()
    positions = sorted(r["pos"] for r in got)
    assert positions == list(range(5000))
    want = sorted(range(5000), key=lambda k: (-(k % 7), k))
    assert [r["k"] for r in sorted(got, key=lambda r: r["pos"])] == want


def test_top_k_per_group_keeps_k_in_order(spark):
    df = spark.createDataFrame([(g, i, float(i % 3)) for g in range(3) for i in range(10)], "g int, i int, s double")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("i").asc()], 4).collect()
    for g in range(3):
        rows = sorted((r["rank"], r["i"]) for r in got if r["g"] == g)
        assert [i for _, i in rows] == [2, 5, 8, 1]


def test_approximate_cutoff_within_relative_error(spark, sf01):
    ratings = inputs.ratings(spark, sf01)
    cutoff = splits.time_cutoff_approx(ratings, 0.2, 0.001)
    n = ratings.count()
    first = ratings.where(F.col("ts") < cutoff).count() + 1
    last = ratings.where(F.col("ts") <= cutoff).count()
    target = math.ceil(0.8 * n)
    assert last >= first  # the cutoff is a ts present in the ratings
    assert first - 0.001 * n <= target <= last + 0.001 * n


def test_broadcast_depends_on_bytes_not_rows(spark):
    few_long = spark.range(10).select("id", F.lit("x" * 1000).alias("text"))
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_if_small(few_long, 20_000)) and not hinted(broadcast_if_small(few_long, 5_000))
    assert hinted(broadcast_if_small(few_long.limit(0), 0))
