"""The feedback state table maintained from the feedback log read as a stream.

The state is kept in buckets of users. A micro-batch rewrites only the buckets whose
users it names; a small manifest per version says which batch wrote each bucket
last. Batches are merged by seq comparisons, so a replayed batch leaves the state
unchanged and the final table equals a rebuild over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.feedback import STATE_COLUMNS, merge_feedback
from cinerank.sources.tables import FEEDBACK
from cinerank.sources.versions import children, remove
from cinerank.streaming.events import run_to_end

STATE_SCHEMA = "user_id long, movie_id long, state string, last_seq long"
# Buckets of a new state table; a stored one keeps its own number.
BUCKETS = 64


def read_feedback_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(FEEDBACK).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _manifest(spark: SparkSession, state_path: str, before: int | None = None) -> tuple[dict[int, int], int | None]:
    """The batch that last wrote each bucket, and the number of buckets, as of the latest complete version.

    Only the first batch may find none; later a missing state is an error, not an
    empty table.
    """
    versions = [v for v in children(spark, state_path, "version=", finished=True) if before is None or v < before]
    if versions:
        rows = spark.read.parquet(f"{state_path}/version={versions[-1]}").collect()  # one row per bucket
        return {r["bucket"]: r["batch"] for r in rows if r["batch"] is not None}, rows[0]["buckets"]
    if before:
        raise RuntimeError(f"no complete feedback state before batch {before} in {state_path}")
    return {}, None


def _read_buckets(spark: SparkSession, state_path: str, written: dict[int, int]) -> DataFrame:
    if not written:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*[f"{state_path}/batch={n}/bucket={b}" for b, n in written.items()])


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest complete state."""
    return _read_buckets(spark, state_path, _manifest(spark, state_path)[0]).select(*STATE_COLUMNS)


def state_updater(spark: SparkSession, state_path: str, buckets: int = BUCKETS):
    """foreachBatch function merging a batch of log rows into the state at ``state_path``.

    Nothing that the version before it needs is overwritten, so a batch that broke off
    is simply done again. Buckets that this run wrote and the last two versions no
    longer name are removed.
    """
    own: set[tuple[int, int]] = set()
    recent: list[dict[int, int]] = []

    def update(batch: DataFrame, batch_id: int) -> None:
        stored, count = _manifest(spark, state_path, before=batch_id)
        count = count or buckets
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(count)).cast("int")
        touched = {r[0] for r in batch.where(F.col("user_id").isNotNull()).select(bucket).distinct().collect()}
        before = _read_buckets(spark, state_path, {b: n for b, n in stored.items() if b in touched})
        merged = merge_feedback(before, batch).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{state_path}/batch={batch_id}")
        filled = children(spark, f"{state_path}/batch={batch_id}", "bucket=")
        now = {b: n for b, n in stored.items() if b not in touched} | dict.fromkeys(filled, batch_id)
        rows = [(b, now.get(b), count) for b in range(count)]
        spark.createDataFrame(rows, "bucket int, batch long, buckets int").coalesce(1).write.mode("overwrite").parquet(
            f"{state_path}/version={batch_id}")

        own.update((b, batch_id) for b in filled)
        recent[:] = [*recent[-1:], now]
        if len(recent) == 2:
            for b, n in [pair for pair in own if all(pair not in version.items() for version in [stored, *recent])]:
                remove(spark, f"{state_path}/batch={n}/bucket={b}")
                own.discard((b, n))
    return update


def stream_feedback_state(spark: SparkSession, folder: str, state_path: str, checkpoint: str) -> DataFrame:
    run_to_end(read_feedback_files(spark, folder), state_updater(spark, state_path), checkpoint)
    return read_state(spark, state_path)
