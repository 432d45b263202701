"""Ranking building blocks: per-group top-k, global positions, guarded broadcasts.

Every ordering used for a ranking is total: callers end the sort key with an id,
so ties never depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import checkpoint_root

# Scores are compared after rounding to this many decimals, so that float noise
# from different summation orders cannot reorder ties.
SCORE_DECIMALS = 9

# Largest table sent to every executor, in bytes of its rows written as JSON (which takes more room than the rows do).
MAX_BROADCAST_BYTES = 256 * 2 ** 20


def rounded(col: Column | str, decimals: int = SCORE_DECIMALS) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, decimals)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group as ``rank`` 1..k.

    Written as ``row_number() <= k`` so Catalyst plans a ``WindowGroupLimit``: each
    map task keeps only k rows per group before the shuffle, which bounds the work
    of a hot group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k_global(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall as ``rank`` 1..k (a TakeOrderedAndProject, then k rows)."""
    head = df.orderBy(*order_cols).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
    return head.withColumn(rank_col, F.row_number().over(w))


def global_position(df: DataFrame, order_cols: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in a total order, without a single-partition sort.

    Rows are range-partitioned on the order and sorted within partitions; each row
    takes its index inside its partition plus the row count of all earlier
    partitions. The partitioned rows are checkpointed to the shared folder first,
    so the counting pass and the numbering pass see the same partitions even if
    an executor is lost and the range sample would be drawn again.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One small row per partition: the driver turns counts into offsets.
    counts = sorted((r["_pid"], r["_n"]) for r in
                    ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(F.broadcast(off_df), "_pid")
        .withColumn(name, F.col("_off") + local)
        .drop("_pid", "_mid", "_off")
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring its rows.

    Above ``max_bytes`` the frame is returned unmarked and Spark shuffles both
    sides instead.
    """
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("bytes")).agg(F.sum("bytes")).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
