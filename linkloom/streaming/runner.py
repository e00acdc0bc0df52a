"""Helpers for reading file streams, starting streaming queries, and backfilling from stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from linkloom.session import (
    STATE_CHANGELOG,
    STATE_STORE,
    estimate_size_bytes,
    partitions_for,
    use_session_default,
)
from linkloom.sources.scratch import scratch_path
from linkloom.sources.writers import write_parquet

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
# Batches are sized in compressed bytes. This is the approximate size of a narrow row; a page is far larger.
STORED_ROW_BYTES = 10


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    return spark.readStream.load(
        path, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows to ``process_batch``.

    The query resumes from the last checkpoint. With an ``interval`` such as "1 minute" it keeps
    running; without one it processes the available data and stops. The state store is RocksDB
    unless the session configures another provider.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    with use_session_default(stream.sparkSession, STATE_STORE), use_session_default(
        stream.sparkSession, STATE_CHANGELOG
    ):
        return writer.start(checkpointLocation=f"{output_path}/checkpoint")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates`` this aggregates duplicates before the shuffle, so a heavily repeated
    row does not cause task skew. A batch's timestamp stays the same when it is replayed.
    """
    timestamped = stream.withColumn("_seen", current_timestamp())
    is_new = (F.min("_seen") == F.max("_seen")).alias("_is_new")
    return (
        timestamped.groupBy(stream.columns).agg(is_new).where("_is_new").drop("_is_new")
    )


def replay(
    df: DataFrame,
    job: Callable[..., StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
    write: Callable[[DataFrame, str], object] = write_parquet,
) -> str:
    """Backfill by running a streaming job over a stored table in several batches; return its output path."""
    spark = df.sparkSession
    path = scratch_path(spark, job.__name__)
    files_per_batch = partitions_for(
        spark, estimate_size_bytes(df) / STORED_ROW_BYTES / num_batches
    )
    write(df.repartition(num_batches * files_per_batch), f"{path}/arrivals")
    job(
        spark, f"{path}/arrivals", path, files_per_batch=files_per_batch
    ).awaitTermination()
    return path
