"""Operators for the billing system's change log of new, amended and voided trips."""

from datetime import datetime

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import PICKUP_DATE
from meterlake.functions.numeric import round2, rounded_sum
from meterlake.functions.rules import STANDARD_RULES, TripRules
from meterlake.operators.combine import broadcast_if_small
from meterlake.schemas import TRIP_COLUMNS
from meterlake.sources.workspace import materialize

# A trip's revisions take effect in this order.
REVISION_ORDER = ("revised_at", "revision_id")
IS_VOID = "(change_type = 'void')"

_REVISION_ORDER_SQL = ", ".join(REVISION_ORDER)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each trip. Partial aggregation prevents skew from heavily revised trips."""
    value_cols = [
        name for name in revisions.columns if name not in ("trip_id", *REVISION_ORDER)
    ]
    latest_expr = f"max_by(struct({', '.join([*REVISION_ORDER, *value_cols])}), struct({_REVISION_ORDER_SQL}))"
    latest_by_trip = revisions.groupBy("trip_id").agg(*columns(latest=latest_expr))
    return latest_by_trip.selectExpr("trip_id", "latest.*").selectExpr(
        *revisions.columns
    )


def trip_history(revisions: DataFrame, skew_threshold: int = 20_000) -> DataFrame:
    """Build an SCD Type 2 trip history from deduplicated revisions, with version numbers and validity periods.

    Most trips need one shuffle and one sort. A trip with more than ``skew_threshold`` change log rows is
    distributed across multiple tasks instead.
    """
    change_log = revisions.selectExpr(
        "revision_id", "trip_id", "revised_at", f"{IS_VOID} AS is_void", *TRIP_COLUMNS
    )
    row_counts = change_log.groupBy("trip_id").agg(*columns(log_rows="count(*)"))
    skewed_keys = broadcast_if_small(
        row_counts.filter(f"log_rows > {skew_threshold}").select("trip_id")
    )
    if skewed_keys.isEmpty():
        versions = _number_versions_with_window(change_log)
    else:
        versions = _number_versions_with_window(
            change_log.join(skewed_keys, "trip_id", "left_anti")
        ).unionByName(
            _number_skewed_versions(
                change_log.join(skewed_keys, "trip_id", "left_semi"), skew_threshold
            )
        )
    return versions.selectExpr(
        "revision_id",
        "trip_id",
        "version_no",
        "revised_at AS valid_from",
        "valid_to",
        "is_void",
        "valid_to IS NULL AS is_current",
        *TRIP_COLUMNS,
    )


def _number_versions_with_window(change_log: DataFrame) -> DataFrame:
    window = f"OVER (PARTITION BY trip_id ORDER BY {_REVISION_ORDER_SQL})"
    return (
        change_log.selectExpr(
            "*", f"lag(revision_id) {window} <=> revision_id AS is_copy"
        )
        .filter("NOT is_copy")
        .selectExpr(
            *change_log.columns,
            f"bigint(row_number() {window}) AS version_no",
            f"lead(revised_at) {window} AS valid_to",
        )
    )


def _number_skewed_versions(change_log: DataFrame, rows_per_slice: int) -> DataFrame:
    """Number versions within small ordered slices, then link the slices using their row offsets and start times.

    The slices are checkpointed because the range partition boundaries are sampled and must not change on a retry.
    """
    sliced_log = materialize(
        change_log.dropDuplicates(["revision_id"])
        .repartitionByRange("trip_id", *REVISION_ORDER)
        .sortWithinPartitions("trip_id", *REVISION_ORDER)
        .selectExpr(
            "*", f"monotonically_increasing_id() div {max(rows_per_slice, 1)} AS slice"
        )
    )
    trip_window = "OVER (PARTITION BY trip_id ORDER BY slice)"
    slice_offsets = (
        sliced_log.groupBy("trip_id", "slice")
        .agg(*columns(versions="count(*)", starts="min(revised_at)"))
        .selectExpr(
            "trip_id",
            "slice",
            f"sum(versions) {trip_window} - versions AS versions_before",
            f"lead(starts) {trip_window} AS next_slice_starts",
        )
    )
    slice_window = f"OVER (PARTITION BY trip_id, slice ORDER BY {_REVISION_ORDER_SQL})"
    return sliced_log.join(
        broadcast_if_small(slice_offsets), ["trip_id", "slice"]
    ).selectExpr(
        *change_log.columns,
        f"versions_before + row_number() {slice_window} AS version_no",
        f"coalesce(lead(revised_at) {slice_window}, next_slice_starts) AS valid_to",
    )


def compute_revenue_restatement(
    revisions: DataFrame, cutoff: datetime, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Compare daily trips and revenue as of just before ``cutoff`` with the totals from the full change log.

    Each snapshot uses a trip's latest revision and counts the trip only if that revision is valid and not voided.
    """
    is_billable = f"NOT {IS_VOID} AND {rules.is_valid}"
    bills = revisions.selectExpr(
        "trip_id",
        f"struct({_REVISION_ORDER_SQL}, if({is_billable}, {PICKUP_DATE}, NULL) AS day, total_amount) AS bill",
    )
    bill_at_cutoff = f"max(bill) FILTER (WHERE bill.revised_at < {literal(cutoff)})"
    unpivot_expr = explode_rows(
        [
            {
                "trip_date": "known.day",
                "total_then": "known.total_amount",
                "total_now": "double(NULL)",
            },
            {
                "trip_date": "final.day",
                "total_then": "double(NULL)",
                "total_now": "final.total_amount",
            },
        ]
    )
    agg_exprs = columns(
        trips_then="count(total_then)",
        trips_now="count(total_now)",
        revenue_then=rounded_sum("total_then"),
        revenue_now=rounded_sum("total_now"),
    )
    return (
        bills.groupBy("trip_id")
        .agg(*columns(known=bill_at_cutoff, final="max(bill)"))
        .selectExpr(unpivot_expr)
        .filter("trip_date IS NOT NULL")
        .groupBy("trip_date")
        .agg(*agg_exprs)
        .selectExpr("*", f"{round2('revenue_now - revenue_then')} AS revenue_change")
    )
