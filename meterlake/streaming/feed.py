"""Streaming jobs for the live JSON feed, which has at-least-once delivery."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from meterlake.functions.clock import HOUR, clock_time, floor_to, seconds_between
from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import DROPOFF_SECOND, PICKUP_SECOND
from meterlake.operators.bronze import with_audit_columns
from meterlake.operators.combine import union_by_name
from meterlake.operators.messages import parse_messages
from meterlake.plans.layers import BRONZE_PARTITION
from meterlake.schemas import (
    BRONZE_SCHEMA,
    DROPOFF,
    MESSAGE_SCHEMA,
    PICKUP,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from meterlake.session import cached, run_concurrently
from meterlake.sources.parquet import ParquetTable
from meterlake.sources.storage import Folder
from meterlake.sources.versioned import VersionedTable
from meterlake.streaming.job import (
    AppendingJob,
    MergingJob,
    per_trip_state_settings,
    read_matching_rows,
)


@dataclass
class BronzeIngest(MergingJob):
    """Ingests each message exactly once: to ``bronze`` if it parses, otherwise to ``dead_letters`` with its payload.

    Bronze is a plain Parquet directory, partitioned by vendor and deduplicated on write, so no reader sees duplicates.
    """

    batch_label: str = "live_feed"

    input_schema = MESSAGE_SCHEMA

    @cached_property
    def bronze(self) -> ParquetTable:
        schema = StructType(
            [
                MESSAGE_SCHEMA["message_id"],
                MESSAGE_SCHEMA["published_at"],
                *BRONZE_SCHEMA,
            ]
        )
        return ParquetTable(self.spark, self.path("bronze"), schema, BRONZE_PARTITION)

    @cached_property
    def dead_letters(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path("dead_letters"), range_column="message_id"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            _deduplicate_messages(parse_messages(batch), keep_payload="NOT readable")
        ) as messages:
            trips = messages.filter("readable").drop("readable", "payload")
            malformed = messages.filter("NOT readable").selectExpr(*batch.columns)
            bronze_trips = with_audit_columns(trips, self.batch_label)
            _append_new_messages(
                batch.sparkSession,
                {self.bronze: bronze_trips, self.dead_letters: malformed},
            )

    def result(self) -> DataFrame:
        """Return the union of both tables, one row per message. Trip columns are null where ``readable`` is false."""
        return union_by_name(
            [
                self.bronze.read().selectExpr(
                    "message_id", "published_at", "true AS readable", *TRIP_COLUMNS
                ),
                self.dead_letters.read().selectExpr(
                    "message_id", "published_at", "false AS readable"
                ),
            ]
        )


@dataclass
class LateArrivals(MergingJob):
    """Records each message's delay from drop-off to publication. Late messages go to ``late`` with their payload."""

    max_delay_seconds: int = 2 * HOUR

    input_schema = MESSAGE_SCHEMA

    @cached_property
    def on_time(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path("on_time"), range_column="message_id"
        )

    @cached_property
    def late(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("late"), range_column="message_id")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with_delay = parse_messages(
            batch, StructType([TRIP_SCHEMA[DROPOFF]])
        ).selectExpr(
            *batch.columns,
            f"{clock_time(floor_to(DROPOFF_SECOND, HOUR))} AS hour_start",
            f"{seconds_between(DROPOFF, 'published_at')} AS delay_seconds",
        )
        is_late = f"delay_seconds > {self.max_delay_seconds}"
        with cached(
            _deduplicate_messages(with_delay, keep_payload=is_late)
        ) as messages:
            on_time = messages.filter(f"NOT {is_late}").drop("payload")
            late = messages.filter(is_late)
            _append_new_messages(
                batch.sparkSession, {self.on_time: on_time, self.late: late}
            )

    def result(self) -> DataFrame:
        """Return on-time and late message counts and the maximum delay per wall-clock drop-off hour."""
        aggregations = columns(
            on_time_messages="count_if(NOT is_late)",
            late_messages="count_if(is_late)",
            max_delay_seconds="max(delay_seconds)",
        )
        on_time = self.on_time.read().selectExpr("*", "false AS is_late")
        late = self.late.read().selectExpr("*", "true AS is_late")
        return union_by_name([on_time, late]).groupBy("hour_start").agg(*aggregations)


def _deduplicate_messages(messages: DataFrame, keep_payload: str) -> DataFrame:
    """Deduplicate by message ID. Payloads can be large, so null out any that won't be stored before the shuffle."""
    return messages.withColumn(
        "payload", F.expr(f"if({keep_payload}, payload, NULL)")
    ).dropDuplicates(["message_id"])


def _append_new_messages(
    spark: SparkSession, writes: Mapping[ParquetTable | VersionedTable, DataFrame]
) -> None:
    """Append messages to each target table, skipping IDs that it already contains.

    Redelivered messages are identical, so they always route to the same table and can be deduplicated against it.
    This catches duplicates however late they arrive, needs no in-memory state, and makes batch replays idempotent.
    """

    def append(table: ParquetTable | VersionedTable) -> None:
        df = writes[table]
        if table.exists():
            df = df.join(
                read_matching_rows(table, df, "message_id"), "message_id", "left_anti"
            )
        table.append(df)
        if isinstance(table, VersionedTable):
            table.merge_small_writes()

    run_concurrently(spark, append, writes)


@dataclass
class FinalizedHourlyPickups(AppendingJob):
    """Emits each zone's count of valid pickups per wall-clock hour once, after the watermark passes that hour.

    ``lateness`` is the watermark delay. State is kept only for open windows, and trips that arrive after their window
    closes are dropped. A future timestamp caused by clock skew would close every earlier window, so a pickup is
    excluded if it is later than its message's publish time or more than an hour ahead of the cluster's time in
    ``city_zone`` (the session time zone by default).
    """

    lateness: str = "6 hours"
    city_zone: str | None = None

    input_schema = MESSAGE_SCHEMA
    table_name = "hourly_pickups"
    schema = (
        StructType()
        .add("pulocationid", IntegerType())
        .add("hour_start", TimestampNTZType())
        .add("pickups", LongType())
    )

    def state_settings(self) -> Mapping[str, str]:
        return per_trip_state_settings(self.spark)

    def transform(self, stream: DataFrame) -> DataFrame:
        time_zone = literal(self.city_zone) if self.city_zone else "current_timezone()"
        is_ahead = f"{PICKUP} > least(published_at, convert_timezone({time_zone}, localtimestamp()) + INTERVAL 1 HOUR)"
        # Watermarks don't support TIMESTAMP_NTZ, so interpret the wall-clock time as UTC.
        pickup = f"struct(pulocationid, timestamp_seconds({PICKUP_SECOND}) AS picked_up, {is_ahead} AS is_ahead)"
        # Drop invalid rows with a generator: a filter would be pushed down and parse the JSON once per predicate.
        inline_if_valid = f"inline(if({self.rules.is_valid}, array({pickup}), NULL))"
        deduplicated = (
            parse_messages(stream)
            .selectExpr("message_id", inline_if_valid)
            .observe("clocks", *columns(ahead="count_if(is_ahead)"))
            .filter("NOT is_ahead")
            .withWatermark("picked_up", self.lateness)
            .groupBy(F.window("picked_up", "1 hour"), "pulocationid", "message_id")
            .count()
        )
        return (
            deduplicated.groupBy("window", "pulocationid")
            .agg(*columns(pickups="count(*)"))
            .selectExpr(
                "*", f"{clock_time('unix_seconds(window.start)')} AS hour_start"
            )
        )

    def note_progress(self, progress_updates: Iterable[StreamingQueryProgress]) -> None:
        metrics_dir = Folder(self.spark, self.path("dropped_trips"))
        metrics_dir.create()
        for progress in progress_updates:
            filename = f"{progress.batchId:010d}.json"
            if progress.numInputRows and not metrics_dir.has(filename):
                ahead = progress.observedMetrics.get("clocks", {"ahead": 0})["ahead"]
                late = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                metrics_dir.create_text(
                    filename,
                    json.dumps(
                        {
                            "batch_id": progress.batchId,
                            "clock_ahead": ahead,
                            "too_late": late,
                        }
                    ),
                )

    def dropped_trips(self) -> DataFrame:
        """Return per-batch counts of valid trips dropped as ``clock_ahead`` or ``too_late``.

        :meth:`run` writes the counts a few seconds after each batch, so a killed application may lose the latest ones.
        """
        return self.spark.read.json(
            self.path("dropped_trips"), "batch_id long, clock_ahead long, too_late long"
        )
