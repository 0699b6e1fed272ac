"""Zone totals maintained incrementally from a stream of trip revisions."""

from functools import cached_property

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns
from meterlake.functions.numeric import round2
from meterlake.operators.revisions import IS_VOID, REVISION_ORDER, get_latest_revisions
from meterlake.schemas import REVISION_SCHEMA
from meterlake.session import cached
from meterlake.sources.keyed import KeyedTable
from meterlake.streaming.job import (
    BATCH_MARKER_KEY,
    MergingJob,
    is_batch_committed,
    read_matching_rows,
)

# Store amounts as decimals so that retractions leave no rounding error.
_AMOUNT_TYPE = "decimal(38, 12)"


class RevisedZoneTotals(MergingJob):
    """Maintains pickups and revenue per zone from each trip's latest revision, unless it is invalid or a void.

    ``trips`` stores each trip's current zone and amounts. Each batch retracts the superseded amounts from ``totals``
    and adds the new ones, so the totals never need a full recompute.
    """

    input_schema = REVISION_SCHEMA

    @cached_property
    def trips(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path("trips"),
            ["trip_id"],
            REVISION_ORDER,
            range_column="trip_id",
        )

    @cached_property
    def totals(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path("zone_totals"), ["pulocationid"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "trip_id",
            *REVISION_ORDER,
            f"if(NOT {IS_VOID} AND {self.rules.is_valid}, pulocationid, NULL) AS pulocationid",
            f"try_cast(total_amount AS {_AMOUNT_TYPE}) AS revenue",
            f"try_cast(fare_amount AS {_AMOUNT_TYPE}) AS fare",
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.trips, batch_id):
            return
        with cached(get_latest_revisions(batch)) as latest:
            # Update the totals first, while the trips table still holds the amounts to retract.
            if not is_batch_committed(self.totals, batch_id):
                self.totals.upsert(
                    self._totals_after(self._changes(latest)),
                    {BATCH_MARKER_KEY: batch_id},
                )
            self.trips.upsert(latest, {BATCH_MARKER_KEY: batch_id})

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .filter("pickups > 0")
            .selectExpr(
                "pulocationid",
                "pickups AS total_pickups",
                f"{round2('double(revenue)')} AS total_revenue",
                f"{round2('double(fare) / pickups')} AS avg_fare",
            )
        )

    def _changes(self, latest: DataFrame) -> DataFrame:
        """Return deltas for each trip in the batch: its current contribution and a retraction of its previous one."""
        versions = latest.selectExpr("*", "false AS is_stored")
        if self.trips.exists():
            stored = read_matching_rows(self.trips, latest, "trip_id")
            versions = versions.unionByName(stored.selectExpr("*", "true AS is_stored"))
        max_version = (
            f"max(struct({', '.join(REVISION_ORDER)}, pulocationid, revenue, fare))"
        )
        deltas_expr = explode_rows(
            {
                "pulocationid": f"{name}.pulocationid",
                "pickups": f"{sign}1L",
                "revenue": f"{sign}{name}.revenue",
                "fare": f"{sign}{name}.fare",
            }
            for sign, name in (("+", "newest"), ("-", "stored"))
        )
        return (
            versions.groupBy("trip_id")
            .agg(
                *columns(
                    newest=max_version, stored=f"{max_version} FILTER (WHERE is_stored)"
                )
            )
            .selectExpr(deltas_expr)
            .filter("pulocationid IS NOT NULL")
        )

    def _totals_after(self, deltas: DataFrame) -> DataFrame:
        """Return updated totals for the zones affected by the deltas."""
        combined = deltas.selectExpr("*", "true AS is_change")
        if self.totals.exists():
            combined = combined.unionByName(
                self.totals.read().selectExpr("*", "false AS is_change")
            )
        sums = columns(
            pickups="sum(pickups)",
            revenue="sum(revenue)",
            fare="sum(fare)",
            is_change="bool_or(is_change)",
        )
        return (
            combined.groupBy("pulocationid")
            .agg(*sums)
            .filter("is_change")
            .drop("is_change")
        )
