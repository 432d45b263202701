"""Rating-event streams: parse landed files, find active users, score them with ALS.

Event files land in a watched folder; each record carries the raw JSON payload of
one line with its line id, file name and arrival time. Files are consumed in
arrival order, one file per micro-batch, so "first seen" means "first file".

Sinks write each micro-batch under its own ``batch_id=N`` folder with overwrite,
so a batch replayed after a failure replaces its earlier output instead of
appending duplicates. Checkpoints live outside the output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.factors import FactorModel
from cinerank.sources.tables import RATING_EVENTS

PAYLOAD_SCHEMA = "user_id long, movie_id long, rating double, timestamp long"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_event_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Watch ``folder`` for event files (Parquet records of the rating-events schema)."""
    return (spark.readStream.schema(RATING_EVENTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def parse_events_with_arrival(events: DataFrame) -> DataFrame:
    """Parse each payload as one JSON object with a fixed schema; keep the line's file and arrival time.

    A field that is missing, null or of another JSON type is null. The payload is
    read as an element of a list before a mark, so lines with anything beside one
    complete object, and lines without a user, give no row.
    """
    return parse_payloads(events.select("line_id", "file_name", "arrived_at", "payload"))


def parse_payloads(lines: DataFrame) -> DataFrame:
    """Replace the column ``payload`` by the fields of the event it holds; other columns stay."""
    others = [c for c in lines.columns if c != "payload"]
    mark = F.crc32("payload")  # stands last in the list; a payload that closes the list itself can't hold it
    listed = F.from_json(F.format_string('[%s,{"user_id":%d}]', "payload", mark),
                         f"array<struct<{_fields(PAYLOAD_SCHEMA)}>>", STRICT_JSON)
    return (lines.select(*others, listed.alias("j"), mark.alias("mark"))
            .where((F.size("j") == 2) & F.col("j")[0]["user_id"].isNotNull() & (F.col("j")[1]["user_id"] == F.col("mark")))
            .select(*others, F.col("j")[0].alias("j"))
            .select(*others, "j.user_id", "j.movie_id", "j.rating", F.col("j.timestamp").alias("ts")))


def _fields(schema: str) -> str:
    """A column list in the form that a struct type takes."""
    return ", ".join(": ".join(field.split()) for field in schema.split(","))


def parse_events(events: DataFrame) -> DataFrame:
    """``parse_events_with_arrival`` without the arrival time."""
    return parse_events_with_arrival(events).drop("arrived_at")


def active_users(parsed: DataFrame) -> DataFrame:
    """Each user once over the stream's life, with the earliest file of the micro-batch that brought it.

    State is one small row per user. All rows of a micro-batch carry its start time,
    so a user is new exactly when its first and last such times are equal; returning
    users drop out. Needs output mode ``update``. Rows are reduced per user before
    they are shuffled, and the result does not depend on how many files a batch holds.
    """
    started = F.current_timestamp()
    seen = parsed.select("user_id", F.struct("arrived_at", "file_name").alias("file"), started.alias("started"))
    return (seen.groupBy("user_id")
            .agg(F.min("file").alias("first"), F.min("started").alias("since"), F.max("started").alias("until"))
            .where(F.col("since") == F.col("until"))
            .select("user_id", F.col("first.file_name").alias("first_file")))


def batch_writer(out_path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 skip_empty: bool = True):
    """A foreachBatch function writing each batch to ``out_path/batch_id=N`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is used twice (emptiness check, write); keep it instead of
        # running the micro-batch plan, state update included, a second time.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if skip_empty and batch.isEmpty():
                return
            out = transform(batch) if transform is not None else batch
            out.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


# State of streams lies on the executors' disks, not in their memory, and checkpoints hold only what changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_to_end(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append"):
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    q.awaitTermination()
    return q


def read_batches(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """All written batches of a sink as one table (empty when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(out_path).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_parsed(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                  files_per_batch: int = 1) -> DataFrame:
    """Parse every landed file; returns the parsed rows written so far."""
    run_to_end(parse_events(read_event_files(spark, folder, files_per_batch)), batch_writer(out_path), checkpoint)
    return read_batches(spark, out_path, "line_id long, file_name string, user_id long, movie_id long, "
                                         "rating double, ts long")


def stream_active_users(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Emit each user once; with several files per micro-batch the earliest file still wins."""
    events = read_event_files(spark, folder, files_per_batch)
    run_to_end(active_users(parse_events_with_arrival(events)), batch_writer(out_path), checkpoint, "update")
    return read_batches(spark, out_path, "user_id long, first_file string")


def per_batch_users(batch: DataFrame) -> DataFrame:
    return batch.select("file_name", "user_id").distinct()


def stream_active_users_per_batch(spark: SparkSession, folder: str, out_path: str, checkpoint: str,
                                  files_per_batch: int = 1) -> DataFrame:
    """Distinct (file, user) per file, holding no state across batches.

    Rows are keyed by file, so a micro-batch may take several files without
    changing the result.
    """
    run_to_end(parse_events(read_event_files(spark, folder, files_per_batch)),
               batch_writer(out_path, per_batch_users), checkpoint)
    return read_batches(spark, out_path, "file_name string, user_id long")


def _nested(recs: DataFrame, keys: list[str]) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("rank", "movie_id", "score")))
    return recs.groupBy(*keys).agg(ordered.alias("_r")).select(
        *keys, F.transform("_r", lambda s: F.struct(s["movie_id"].alias("movie_id"),
                                                    s["score"].alias("score"))).alias("recommendations"))


RECS_SCHEMA = "user_id long, recommendations array<struct<movie_id: bigint, score: float>>"


def stream_score_active_users(spark: SparkSession, folder: str, model_path: str, out_path: str,
                              checkpoint: str, k: int = 20, files_per_batch: int = 1) -> DataFrame:
    """Score each newly active user with the factor model once; unknown users give no row.

    The model is loaded once per run; event ratings are ignored. Which users
    are new does not depend on how files are grouped into micro-batches.
    """
    fm = FactorModel.load(spark, model_path)

    def score(batch: DataFrame) -> DataFrame:
        return _nested(fm.recommend(batch.select("user_id"), k), ["user_id"])

    run_to_end(active_users(parse_events_with_arrival(read_event_files(spark, folder, files_per_batch))),
               batch_writer(out_path, score), checkpoint, "update")
    return read_batches(spark, out_path, RECS_SCHEMA)


def stream_score_per_batch(spark: SparkSession, folder: str, model_path: str, out_path: str,
                           checkpoint: str, k: int = 20, files_per_batch: int = 1) -> DataFrame:
    """Rescore every known user of each micro-batch, without cross-batch state."""
    fm = FactorModel.load(spark, model_path)

    def score(batch: DataFrame) -> DataFrame:
        users = per_batch_users(batch)
        recs = _nested(fm.recommend(users.select("user_id"), k), ["user_id"])
        return users.join(recs, "user_id").select("file_name", "user_id", "recommendations")

    run_to_end(parse_events(read_event_files(spark, folder, files_per_batch)), batch_writer(out_path, score),
               checkpoint)
    return read_batches(spark, out_path, "file_name string, " + RECS_SCHEMA)
