"""Session helpers: a shared work folder and the settings the jobs expect."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage there, so the folder must be
    visible to every executor (HDFS, S3, a shared mount). It is read from the
    session; the library never invents one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        # A single-machine session may use a fresh folder of its own.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/cinerank-{name}-{uuid.uuid4().hex[:12]}"


def tune_for_scale(spark: SparkSession) -> None:
    """Settings every job in this library relies on.

    AQE re-plans joins and shuffle sizes at runtime and splits skewed join
    partitions (one user holds a large share of ratings); UTC keeps epoch
    conversions stable.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def materialize(df):
    """Checkpoint ``df`` to the shared folder (eager) and return the checkpointed frame.

    Used where a table is read several times or must not be recomputed
    differently after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
