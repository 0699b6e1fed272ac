"""Maintain current and historical trip tables from the billing system's change log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.revisions import (
    IS_VOID,
    REVISION_ORDER,
    get_latest_revisions,
    trip_history,
)
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources.keyed import DELETED_COLUMN, KeyedTable
from meterlake.sources.parquet import write_and_reload

log = logging.getLogger(__name__)


class CurrentTrips:
    """Current-state table with the latest revision of each trip, excluding voided trips.

    ``REVISION_ORDER`` determines which revision is the latest, so the result does not depend on how the change log
    is batched, the order in which batches are applied or how often they are replayed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, ["trip_id"], newest_by=REVISION_ORDER, range_column="trip_id"
        )

    def apply(self, revisions: DataFrame) -> int:
        """Atomically apply upserts and deletes by trip ID. Returns the number of trips in the batch."""
        changes = revisions.selectExpr(
            "trip_id",
            "revision_id",
            "revised_at",
            *TRIP_COLUMNS,
            f"{IS_VOID} AS {DELETED_COLUMN}",
        )
        trip_count = self.table.upsert(get_latest_revisions(changes))
        log.info("applied revisions of %d trips", trip_count)
        return trip_count

    def read(self) -> DataFrame:
        return self.table.read()


def store_trip_history(revisions: DataFrame, path: str) -> DataFrame:
    """Overwrite the SCD Type 2 trip history table and return it."""
    return write_and_reload(trip_history(revisions), path)
