"""Silver layer maintenance: monthly backfills, small-file compaction and version history."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns, literal, is_in
from meterlake.functions.numeric import rounded_sum
from meterlake.functions.rules import STANDARD_RULES, Period, TripRules
from meterlake.operators.combine import union_by_name
from meterlake.operators.deliveries import flag_resent, new_trips, record_digests
from meterlake.operators.silver import transform_to_silver
from meterlake.plans.deliveries import backfill_marks
from meterlake.schemas import PICKUP
from meterlake.session import tasks_sized_by
from meterlake.sources.parquet import ParquetTable
from meterlake.sources.versioned import WRITE_ID_COLUMN, VersionedTable
from meterlake.sources.workspace import materialize

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Files that reach this fraction of the target size are not worth rewriting.
_MIN_FILE_SIZE_RATIO = 0.75


class PartitionFileStats(NamedTuple):
    """Data file count and total size in bytes of one silver partition."""

    files: int
    size: int


def backfill_month(
    silver: ParquetTable | VersionedTable,
    bronze: DataFrame,
    deliveries: DataFrame,
    year: int,
    month: int,
    rules: TripRules = STANDARD_RULES,
) -> int:
    """Rebuild one calendar month of silver from bronze and the late-arriving trips in the deliveries.

    Only that month's partition is overwritten, preserving rows from the same month of other years. The month is
    rebuilt from its sources, so the backfill is idempotent. Returns the partition's row count.
    """
    period = Period.month(year, month)
    month_bronze = bronze.filter(period.holds())
    month_deliveries = deliveries.filter(period.holds())
    with tasks_sized_by(month_bronze, month_deliveries):
        late_arrivals = materialize(
            flag_resent(month_deliveries, record_digests(month_bronze))
        )
    other_years = silver.read().filter(
        f"pickup_month = {month} AND NOT {period.holds()}"
    )
    partition = union_by_name(
        [
            other_years,
            transform_to_silver(month_bronze, rules),
            new_trips(late_arrivals, rules),
        ]
    )
    if isinstance(silver, VersionedTable):
        rows_written = silver.replace_partitions(
            partition, [month], backfill_marks(silver, deliveries, period)
        )
    else:
        rows_written = silver.replace_partitions(partition, [month])
    log.info("silver: month %d rewritten with %d rows", month, rows_written)
    return rows_written


def get_partition_file_stats(silver: VersionedTable) -> dict[int, PartitionFileStats]:
    """Return the file count and total bytes per month partition. Collects at most twelve rows."""
    monthly_stats = (
        silver.files()
        .groupBy("pickup_month")
        .agg(*columns(files="count(*)", size="sum(size)"))
    )
    return {
        month: PartitionFileStats(*stats) for month, *stats in monthly_stats.collect()
    }


def compact_silver(
    silver: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each month's small files if they would fit in fewer files of the target size.

    The files that one write added to a month are skipped if their average size is near the target. The new files
    replace the old ones atomically, and only after the row counts are verified to match. Returns a summary of
    each month after compaction, with file counts before and after.
    """
    old_files = silver.files()
    months_to_compact = (
        old_files.groupBy("pickup_month", WRITE_ID_COLUMN)
        .agg(*columns(files="count(*)", size="sum(size)"))
        .filter(f"size / files < {_MIN_FILE_SIZE_RATIO * target_bytes}")
        .groupBy("pickup_month")
        .agg(
            *columns(
                writes=f"collect_list({WRITE_ID_COLUMN})",
                files="sum(files)",
                size="sum(size)",
            )
        )
        .selectExpr("*", f"ceil(size / {target_bytes}) AS needed")
        .filter("files > needed")
        .collect()
    )
    target_file_counts = {row.pickup_month: row.needed for row in months_to_compact}
    if months_to_compact:
        writes_to_compact = [
            (write_id, row.pickup_month)
            for row in months_to_compact
            for write_id in row.writes
        ]
        silver.rearrange(
            writes_to_compact,
            lambda trips: _repartition_for_compaction(trips, target_file_counts),
        )
    log.info("silver: compacted months %s", sorted(target_file_counts))
    return _describe_months(silver, old_files)


def _repartition_for_compaction(
    trips: DataFrame, file_counts: Mapping[int, int]
) -> DataFrame:
    """Repartition each month to one task per output file. Only months that fit in a single file are shuffled."""
    small_months = trips.filter(
        is_in("pickup_month", [month for month, n in file_counts.items() if n == 1])
    )
    large_months = [
        trips.filter(f"pickup_month = {month}").coalesce(n)
        for month, n in file_counts.items()
        if n > 1
    ]
    return union_by_name(
        [small_months.repartitionById(12, F.expr("pickup_month - 1")), *large_months]
    )


def _describe_months(silver: VersionedTable, old_files: DataFrame) -> DataFrame:
    agg_exprs = columns(
        trips=f"count({PICKUP})",
        revenue=rounded_sum("total_amount"),
        first_pickup=f"min({PICKUP})",
        last_pickup=f"max({PICKUP})",
        files_before="count(old_file)",
        files_after="count(new_file)",
    )
    files_before = old_files.selectExpr("pickup_month", "path AS old_file")
    files_after = silver.files().selectExpr("pickup_month", "path AS new_file")
    return (
        union_by_name([silver.read(), files_before, files_after])
        .groupBy("pickup_month")
        .agg(*agg_exprs)
    )


def describe_versions(silver: VersionedTable) -> DataFrame:
    """Scan each version of silver and return one row per version with its trip count and revenue."""
    history = silver.history()
    if not history:
        raise LookupError(f"{silver.path} has no versions")
    return union_by_name(
        silver.scan(version).agg(
            *columns(
                version_no=literal(version.number),
                operation=literal(version.operation),
                trips="count(*)",
                revenue=rounded_sum("total_amount"),
                is_current=literal(version is history[-1]),
            )
        )
        for version in history
    )


def summarize_months_by_version(silver: VersionedTable) -> DataFrame:
    """Scan each version of silver and return the trip count and revenue per version and month."""
    agg_exprs = columns(trips="count(*)", revenue=rounded_sum("total_amount"))
    versions = union_by_name(
        silver.read(version.number).selectExpr(
            "*",
            f"{version.number} AS version_no",
            f"{literal(version.operation)} AS operation",
        )
        for version in silver.history()
    )
    return versions.groupBy("version_no", "pickup_month", "operation").agg(*agg_exprs)
