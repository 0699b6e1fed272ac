"""Streaming aggregations without a watermark, so late-arriving trips are always counted.

Spark's state store holds the running aggregates, with partial aggregation before the shuffle. After each batch,
the updated groups are upserted into the target table. They contain full values rather than deltas, so replaying
a batch after a failure is idempotent.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import HOUR, clock_time, floor_to
from meterlake.functions.expressions import all_of, columns, fails
from meterlake.functions.features import PICKUP_SECOND, UNKNOWN
from meterlake.functions.numeric import rounded_sum, to_cents
from meterlake.operators.gold import summarize_days, to_trip_partials
from meterlake.operators.silver import transform_to_silver
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from meterlake.session import cached, run_concurrently
from meterlake.sources.keyed import DELETED_COLUMN, KeyedTable
from meterlake.streaming.job import (
    MergingJob,
    per_trip_state_settings,
    summary_state_settings,
)


class RunningAggregate(MergingJob):
    """A streaming aggregation whose latest results are upserted into ``table``."""

    table_name: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path(self.table_name), self.keys)

    def state_settings(self) -> Mapping[str, str]:
        return summary_state_settings(self.spark)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class DailySummary(RunningAggregate):
    """Maintains the gold daily summary. State holds the running sums and distinct pickup zones for each date."""

    table_name = "daily_summary"
    keys = ("trip_date",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return summarize_days(
            to_trip_partials(transform_to_silver(stream, self.rules)),
            "bigint(size(collect_set(pulocationid)))",
        )


@dataclass
class BoroughDemand(RunningAggregate):
    """Aggregates pickups, passengers and revenue per borough over sliding wall-clock windows."""

    zones: DataFrame
    length: str = "1 hour"
    slide: str = "15 minutes"

    table_name = "borough_demand"
    keys = ("borough", "window_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        metrics = {
            "trips": "count(*)",
            "passengers": "sum(passenger_count)",
            "revenue": rounded_sum("total_amount"),
        }
        return (
            transform_to_silver(stream, self.rules)
            .join(
                self.zones.selectExpr("locationid AS pulocationid", "borough"),
                "pulocationid",
                "left",
            )
            .fillna({"borough": UNKNOWN})
            .groupBy("borough", F.window(PICKUP, self.length, self.slide))
            .agg(*columns(**metrics))
            .selectExpr("borough", "window.start AS window_start", *metrics)
        )


@dataclass
class QualityAlerts(RunningAggregate):
    """Counts rejected records per vendor and pickup time window. ``alerts`` holds the active alerts.

    An alert is active while its window has at least ``min_rows`` rows and more than half of them are invalid.
    """

    window_seconds: int = 6 * HOUR
    min_rows: int = 5

    table_name = "vendor_windows"
    keys = ("vendorid", "window_start")

    @cached_property
    def alerts(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("alerts"), self.keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        # F.window would drop rows with a null pickup time, which must also count as rejected.
        return (
            stream.groupBy(
                "vendorid",
                *columns(second=floor_to(PICKUP_SECOND, self.window_seconds)),
            )
            .agg(
                *columns(
                    total_rows="count(*)",
                    rejected_rows=f"count_if({fails(self.rules.is_valid)})",
                )
            )
            .selectExpr(
                "vendorid",
                f"{clock_time('second')} AS window_start",
                "total_rows",
                "rejected_rows",
                f"total_rows >= {self.min_rows} AND 2 * rejected_rows > total_rows AS alert",
            )
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as windows:
            alert_updates = windows.selectExpr(
                "* EXCEPT (alert)", f"NOT alert AS {DELETED_COLUMN}"
            )
            changes = {self.table: windows, self.alerts: alert_updates}
            run_concurrently(
                batch.sparkSession, lambda table: table.upsert(changes[table]), changes
            )


class ReversalMatching(RunningAggregate):
    """Matches charges with their reversals, regardless of arrival order.

    Both are counted under the same grouping key, which avoids a join. Either can arrive at any time, so the state
    keeps an entry for every distinct trip and amount.
    """

    table_name = "matches"
    keys = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEYS, "amount_cents")

    def state_settings(self) -> Mapping[str, str]:
        return per_trip_state_settings(self.spark)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(
                all_of(f"{name} IS NOT NULL" for name in (PICKUP, DROPOFF, *ROUTE_KEYS))
            )
            .selectExpr("*", f"{to_cents('abs(total_amount)')} AS amount_cents")
            .filter("amount_cents > 0")
            .groupBy(*self.keys)
            .agg(
                *columns(
                    charges="count_if(total_amount > 0)",
                    reversals="count_if(total_amount < 0)",
                )
            )
            .selectExpr("*", "least(charges, reversals) AS matched_pairs")
            .filter("matched_pairs > 0")
        )
