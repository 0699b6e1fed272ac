"""Base classes and helpers for streaming jobs: output paths, checkpointing, triggers and state store settings."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from meterlake.functions.rules import STANDARD_RULES, TripRules
from meterlake.operators.combine import MAX_BROADCAST_KEYS
from meterlake.schemas import TRIP_SCHEMA
from meterlake.session import settings
from meterlake.sources.keyed import KeyedTable
from meterlake.sources.parquet import ParquetTable, read_parquet
from meterlake.sources.storage import child
from meterlake.sources.versioned import VersionedTable
from meterlake.sources.workspace import is_local_mode

BATCH_MARKER_KEY = "stream_batch"

_MAX_SUMMARY_STORES = 32
_PROGRESS_SECONDS = 5
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint changelogs instead of full snapshots, and skip the extra lookup per key needed to track row counts.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """Base streaming job. Restarting with the same folder resumes from the checkpoint with exactly-once semantics.

    ``input_schema`` defines the required input columns. ``rules`` determines which trips are valid.
    """

    spark: SparkSession
    folder: str
    rules: TripRules = field(default=STANDARD_RULES, kw_only=True)

    input_schema: ClassVar[StructType] = TRIP_SCHEMA

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def state_settings(self) -> Mapping[str, str]:
        """Return query-specific Spark settings. Spark pins them in the checkpoint on the first start."""
        return {}

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. '1 minute'). By default, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(stream)
            .trigger(**trigger)
            .option("checkpointLocation", self.path("checkpoint"))
        )
        with settings(self.spark, self.state_settings()):
            return writer.start()

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates, periodically calling :meth:`note_progress`."""
        query = self.start(stream, every)
        terminated = False
        while not terminated:
            try:
                terminated = query.awaitTermination(_PROGRESS_SECONDS)
            finally:
                self.note_progress(query.recentProgress)

    def note_progress(self, progress_updates: Iterable[StreamingQueryProgress]) -> None:
        """Override to record metrics from recent batches. The same update may be passed more than once."""

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.run(stream)
        return self.result()

    def path(self, name: str) -> str:
        return child(self.folder, name)


class AppendingJob(StreamJob):
    """An append-only job that relies on Spark's file sink for exactly-once output."""

    table_name: ClassVar[str]
    schema: ClassVar[StructType]
    partition_by: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self.transform(stream)
            .selectExpr(*self.schema.names)
            .writeStream.format("parquet")
        )
        return writer.partitionBy(*self.partition_by).option(
            "path", self.path(self.table_name)
        )

    def result(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path(self.table_name), self.schema
        ).selectExpr(*self.schema.names)


class MergingJob(StreamJob):
    """A job that merges each micro-batch into its target tables. Spark replays the last batch after a failure."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to merge. For aggregations, each batch contains only the updated groups."""
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into the target tables. Implementations must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    """Return True if this batch is already committed to the table, meaning Spark is replaying it."""
    last_batch_id = table.marks.get(BATCH_MARKER_KEY, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.versions.path} is ahead of the job's checkpoint; were they moved apart?"
        )
    return last_batch_id == batch_id


def read_matching_rows(
    table: ParquetTable | VersionedTable | KeyedTable, batch: DataFrame, key: str
) -> DataFrame:
    """Read the table rows whose integer ``key`` appears in the batch.

    If the table has a range column, ``key`` must be that column. Only writes or row groups that overlap the batch's
    key range are scanned. Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling non-matching rows.
    """
    keys = batch.select(key)
    row_count, low, high = keys.selectExpr(
        "count(*)", f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
    ).first()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        in_range = df.filter(F.col(key).between(low, high))
        return in_range.join(
            F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys, key, "semi"
        )

    if isinstance(table, KeyedTable):
        return table.read((low, high), filter_by_keys)
    return filter_by_keys(
        table.read(between=(low, high))
        if isinstance(table, VersionedTable)
        else table.read()
    )


def summary_state_settings(spark: SparkSession) -> Mapping[str, str]:
    """Return settings for small aggregate state. Partitions are capped since each writes files in every batch."""
    return {
        _SHUFFLE_PARTITIONS: str(min(_state_store_count(spark), _MAX_SUMMARY_STORES))
    }


def per_trip_state_settings(spark: SparkSession) -> Mapping[str, str]:
    """Return settings for state that grows with trip volume. Use RocksDB unless a provider is already configured."""
    store_settings = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER, None) else _ROCKSDB_SETTINGS
    )
    return {_SHUFFLE_PARTITIONS: str(_state_store_count(spark)), **store_settings}


def _state_store_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at one per core in local mode, which cannot scale out."""
    partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else partitions
    )
