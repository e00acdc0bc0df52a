"""A Parquet-backed streaming sink that supports upserts and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from linkloom.operators.rows import last_per_key
from linkloom.operators.skew import NO_HOT_KEYS, lookup_join
from linkloom.session import BUCKET_ROWS, get_setting
from linkloom.sources import folders
from linkloom.sources.scratch import create_literal_df, store
from linkloom.sources.writers import write_parquet

SNAPSHOT_INTERVAL = 8
SNAPSHOT_METADATA_FILE = "_snapshot.json"
MAX_BUCKETS = 65_536
BUCKET_COLUMN = "key_bucket"


class Segment(NamedTuple):
    """A directory of changes starting at batch ``first``. ``buckets`` is its bucket count, or 0 for a raw batch."""

    path: str
    first: int
    buckets: int = 0


class UpsertTable:
    """A merge-on-read table where each micro-batch writes its changed rows to a directory named by batch id.

    Writes are idempotent: a replayed batch overwrites the same directory and partial writes are
    ignored, so no change is lost or applied twice. Every ``snapshot_every`` batches are compacted
    into a snapshot, the same number of snapshots into a larger one, and so on, so a row is rewritten
    about log n times over n batches. Snapshots and large batches are hash-partitioned on the first
    key column, and lookups read only the matching buckets. Directories written by this instance are
    deleted one compaction after a snapshot supersedes them; those from earlier runs are only ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        if snapshot_every < 2:
            raise ValueError("snapshot_every must be at least 2")
        self._spark = spark
        self._path = path
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _batch bigint, _deleted boolean"
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._written: set[str] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were ``before`` a recent batch."""
        if before is None:
            before = (
                max(
                    folders.list_completed_partitions(self._spark, self._path, "batch"),
                    default=-1,
                )
                + 1
            )
        return self._current(self._rows(self._pieces(before)))

    def lookup(self, lookup_keys: DataFrame, before: int) -> DataFrame:
        """Like ``read``, but only for rows matching ``lookup_keys``, which must include the first key column."""
        hot_keys = NO_HOT_KEYS if set(lookup_keys.columns) == set(self._keys) else None
        history = self._rows(self._pieces(before), lookup_keys)
        return self._current(
            lookup_join(
                history,
                lookup_keys.distinct(),
                lookup_keys.columns,
                "left_semi",
                hot_keys,
            )
        )

    def ever_stored(self, lookup_keys: DataFrame, before: int) -> DataFrame:
        """Return the distinct ``lookup_keys`` written by any earlier batch, reading only their columns."""
        history = self._rows(self._pieces(before), lookup_keys).select(
            lookup_keys.columns
        )
        return history.distinct().join(
            lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )

    def upsert(
        self, changes: DataFrame, batch_id: int, deleted: Column | bool = False
    ) -> DataFrame:
        """Write a batch's ``changes``, which must have one row per key, and return the written rows."""
        metadata_columns = (
            lit(batch_id).cast("bigint").alias("_batch"),
            lit(deleted).alias("_deleted"),
        )
        batch = store(
            changes.select(*self._columns, *metadata_columns),
            f"{self._path}/batch={batch_id}",
        )
        self._written.add(batch.path)
        batches_to_compact = 1
        while (batch_id + 1) % (batches_to_compact * self._snapshot_every) == 0:
            batches_to_compact *= self._snapshot_every
        if batches_to_compact > 1 or batch.rows > 2 * get_setting(
            self._spark, BUCKET_ROWS
        ):
            self._snapshot(batch_id + 1 - batches_to_compact, batch_id)
            self._retire(
                needed=[
                    batch.path,
                    *(
                        segment.path
                        for offset in (0, 1)
                        for segment in self._pieces(batch_id + offset)
                    ),
                ]
            )
        return self._rows([Segment(batch.path, batch_id)]).select(self._columns)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add a batch's ``deltas`` to the stored counts; rows whose counts all reach 0 are deleted."""
        count_columns = [name for name in self._columns if name not in self._keys]
        combined = self.lookup(deltas.select(self._keys), before=batch_id).unionByName(
            deltas
        )
        totals = combined.groupBy(self._keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        self.upsert(
            totals,
            batch_id,
            deleted=expr(" AND ".join(f"{name} = 0" for name in count_columns)),
        )

    def _pieces(self, before: int) -> list[Segment]:
        """Return the minimal list of completed segments covering all changes before a batch, newest first."""
        batch_ids = set(
            folders.list_completed_partitions(self._spark, self._path, "batch")
        )
        snapshot_ids = set(
            folders.list_completed_partitions(self._spark, self._path, "snapshot")
        )
        segments = []
        for last_batch_id in sorted(batch_ids | snapshot_ids, reverse=True):
            if last_batch_id >= (segments[-1].first if segments else before):
                continue
            snapshot_path = f"{self._path}/snapshot={last_batch_id}"
            if last_batch_id in snapshot_ids and (
                metadata := folders.read_metadata(
                    self._spark, f"{snapshot_path}/{SNAPSHOT_METADATA_FILE}"
                )
            ):
                segments.append(Segment(snapshot_path, **metadata))
            elif last_batch_id in batch_ids:
                segments.append(
                    Segment(f"{self._path}/batch={last_batch_id}", last_batch_id)
                )
        return segments

    def _rows(
        self, segments: Sequence[Segment], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the changes in ``segments``, pruning buckets that cannot contain ``lookup_keys`` if given."""
        if not segments:
            return create_literal_df(self._spark, [], self._stored_schema)
        max_bucket_count, bucket_ids = (
            max(segment.buckets for segment in segments),
            None,
        )
        if lookup_keys is not None and max_bucket_count > 1:
            bucket_ids = (
                lookup_keys.select(self._bucket(max_bucket_count)).distinct().collect()
            )
        reader = self._spark.read.schema(f"{self._stored_schema}, {BUCKET_COLUMN} int")
        dfs = []
        if batch_paths := [segment.path for segment in segments if not segment.buckets]:
            dfs.append(reader.parquet(*batch_paths))
        for path, _, bucket_count in (
            segment for segment in segments if segment.buckets
        ):
            bucket_filter = (
                lit(True)
                if bucket_ids is None
                else col(BUCKET_COLUMN).isin({n % bucket_count for (n,) in bucket_ids})
            )
            dfs.append(reader.parquet(path).where(bucket_filter))
        return reduce(DataFrame.union, dfs).drop(BUCKET_COLUMN)

    def _snapshot(self, first_batch_id: int, last_batch_id: int) -> None:
        segments = [
            segment
            for segment in self._pieces(last_batch_id + 1)
            if segment.first >= first_batch_id
        ]
        if segments[0].buckets:
            return
        path = f"{self._path}/snapshot={last_batch_id}"
        changes = self._rows(segments)
        bucket_count = min(
            1
            << (changes.count() // get_setting(self._spark, BUCKET_ROWS)).bit_length(),
            MAX_BUCKETS,
        )
        # Retain tombstones while older segments may still contain the deleted rows.
        compacted = last_per_key(changes, self._keys, ["_batch"]).where(
            lit(first_batch_id > 0) | ~col("_deleted")
        )
        write_parquet(
            compacted.withColumn(BUCKET_COLUMN, self._bucket(bucket_count)).hint(
                "rebalance", BUCKET_COLUMN
            ),
            path,
            BUCKET_COLUMN,
        )
        folders.write_metadata(
            self._spark,
            f"{path}/{SNAPSHOT_METADATA_FILE}",
            {"first": first_batch_id, "buckets": bucket_count},
        )
        self._written.add(path)

    def _retire(self, needed: Sequence[str]) -> None:
        for path in self._written.difference(needed):
            self._written.remove(path)
            folders.remove(self._spark, path)

    def _bucket(self, bucket_count: int) -> Column:
        return pmod(xxhash64(self._keys[0]), lit(bucket_count)).cast("int")

    def _current(self, history: DataFrame) -> DataFrame:
        return (
            last_per_key(history, self._keys, ["_batch"])
            .where("NOT _deleted")
            .select(self._columns)
        )
