"""Gap-based sessionization of pickups in each zone."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import floor_to
from meterlake.functions.expressions import columns
from meterlake.functions.features import PICKUP_SECOND
from meterlake.functions.numeric import round2, sum_money
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.silver import transform_to_silver
from meterlake.schemas import PICKUP
from meterlake.session import cached
from meterlake.sources.keyed import DELETED_COLUMN, KeyedTable
from meterlake.streaming.job import BATCH_MARKER_KEY, MergingJob, is_batch_committed


@dataclass
class PickupSessions(MergingJob):
    """Maintains sessions per zone: sequences of valid pickups at most ``gap_seconds`` apart.

    Spark's session windows cannot update a session without a watermark, and would send all of a busy zone's trips
    to one task. Instead, pickups are pre-aggregated into partial sessions using time buckets of ``gap_seconds``,
    since pickups in one bucket always share a session. The number of partial and merged sessions per zone is then
    bounded by the time range rather than by trip volume.
    """

    gap_seconds: int = 600

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("spells"), ["pulocationid", "first_pickup"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return transform_to_silver(stream, self.rules).selectExpr(
            "pulocationid", PICKUP, "total_amount"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        aggregations = columns(
            first_pickup=f"min({PICKUP})",
            last_pickup=f"max({PICKUP})",
            trips="count(*)",
            revenue=sum_money("total_amount"),
            is_stored="false",
        )
        time_bucket = columns(slot=floor_to(PICKUP_SECOND, self.gap_seconds))
        with cached(
            batch.groupBy("pulocationid", *time_bucket).agg(*aggregations).drop("slot")
        ) as partial_sessions:
            if self.table.exists():
                stored = self.table.read(
                    sift=partial(self._within_reach, partial_sessions)
                )
                partial_sessions = partial_sessions.unionByName(
                    stored.selectExpr("*", "true AS is_stored")
                )
            self.table.upsert(
                self._changes(partial_sessions), {BATCH_MARKER_KEY: batch_id}
            )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "pulocationid",
            "first_pickup",
            "last_pickup",
            "trips",
            f"{round2('revenue')} AS revenue",
        )

    def _within_reach(
        self, partial_sessions: DataFrame, stored_sessions: DataFrame
    ) -> DataFrame:
        """Return sessions within the gap of the batch's pickup range per zone and day. No other session can change."""
        bounds = columns(
            earliest=f"timestampadd(SECOND, -{self.gap_seconds}, min(first_pickup))",
            latest=f"timestampadd(SECOND, {self.gap_seconds}, max(last_pickup))",
        )
        daily_ranges = partial_sessions.groupBy(
            *columns(zone="pulocationid", day="date(first_pickup)")
        ).agg(*bounds)
        overlaps_range = F.expr(
            "pulocationid = zone AND first_pickup <= latest AND last_pickup >= earliest"
        )
        return stored_sessions.join(
            broadcast_if_small(daily_ranges), overlaps_range, "semi"
        )

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus a tombstone for each stored session merged into one of them."""
        zone_window = "PARTITION BY pulocationid ORDER BY first_pickup, is_stored DESC"
        previous_end = f"max(last_pickup) OVER ({zone_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        continues_session = (
            f"first_pickup <= timestampadd(SECOND, {self.gap_seconds}, {previous_end})"
        )
        over_session = "OVER (PARTITION BY pulocationid, spell_no)"
        return (
            partial_sessions.selectExpr(
                "*", f"coalesce({continues_session}, false) AS continues"
            )
            .selectExpr(
                "*",
                f"count_if(NOT continues) OVER ({zone_window} ROWS UNBOUNDED PRECEDING) AS spell_no",
            )
            .selectExpr(
                "pulocationid",
                "first_pickup",
                f"max(last_pickup) {over_session} AS last_pickup",
                f"sum(trips) {over_session} AS trips",
                f"sum(revenue) {over_session} AS revenue",
                f"continues AS {DELETED_COLUMN}",
                f"bool_or(NOT is_stored) {over_session} AND (is_stored OR NOT continues) AS is_change",
            )
            .filter("is_change")
            .drop("is_change")
        )
