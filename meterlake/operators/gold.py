"""The four gold tables: trips by hour, by zone, by payment method and by day.

Each table is a roll-up of *partial aggregates*: rows of additive counts and unrounded sums. A single trip is the
smallest partial aggregate, so one definition serves a direct query, a shared scan and an incremental update.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import PICKUP_DATE, is_weekend, time_of_day
from meterlake.functions.numeric import finite, round2, rounded_sum, sum_money
from meterlake.operators.combine import union_by_name
from meterlake.sources.workspace import materialize

# Per-trip inputs to the partial aggregates. Means divide a sum by the number of trips with a non-null value.
_PARTIAL_AGG_INPUTS = {
    "trips": "1L",
    "revenue": "total_amount",
    "fare": "fare_amount",
    "distance": "trip_distance",
    "minutes": "trip_duration_minutes",
    "speed": "speed_mph",
    "tip": finite("tip_amount"),
    "trips_with_tip": f"bigint({finite('tip_amount')} IS NOT NULL)",
    "tip_pct": "tip_percentage",
    "trips_with_tip_pct": "bigint(tip_percentage IS NOT NULL)",
}

# Expressions that merge partial aggregates.
PARTIAL_AGG_SUMS = {name: f"sum({name})" for name in _PARTIAL_AGG_INPUTS} | {
    "revenue": sum_money("revenue")
}

# The columns that hold each table's trip count and revenue.
GOLD_TOTAL_COLUMNS = {
    "hourly_stats": ("total_trips", "total_revenue"),
    "location_stats": ("total_pickups", "total_revenue"),
    "payment_stats": ("total_trips", "total_revenue"),
    "daily_summary": ("total_trips", "daily_revenue"),
}

# Each table's sort keys; counts are negated to sort in descending order.
_SORT_KEYS = {
    "hourly_stats": ("pickup_month", "pickup_day_of_week", "pickup_hour"),
    "location_stats": ("-total_pickups", "pulocationid"),
    "payment_stats": ("pickup_month", "-total_trips", "payment_type_desc"),
    "daily_summary": ("trip_date",),
}

_REVENUE_SUM = rounded_sum("revenue")


def hourly_stats(silver: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, fare, tip and speed by month number, day of week and hour."""
    return _aggregate_by_hour(to_trip_partials(silver))


def location_stats(silver: DataFrame) -> DataFrame:
    """Aggregate pickups, revenue, fare, distance and tip by pickup zone."""
    return _aggregate_by_zone(to_trip_partials(silver))


def payment_stats(silver: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, fare and tip by payment method and month number."""
    return _aggregate_by_payment(to_trip_partials(silver))


def daily_summary(silver: DataFrame) -> DataFrame:
    """Return the trip count, revenue, averages and active pickup zones for each date that has trips."""
    return summarize_days(to_trip_partials(silver))


def in_order(df: DataFrame, name: str) -> DataFrame:
    """Sort a gold table for display and storage. Downstream transformations do not need sorted input."""
    return df.orderBy(*map(F.expr, _SORT_KEYS[name]))


def build_gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """Build all four gold tables from a single scan of silver by checkpointing its partial aggregates."""
    return build_gold_from_partials(materialize(compute_partial_aggregates(silver)))


def compute_partial_aggregates(silver: DataFrame) -> DataFrame:
    """Pre-aggregate trips by time slot and payment method, and by zone and day, into a few hundred rows per day."""
    slot_keys = [
        F.col(name)
        for name in (
            "pickup_month",
            "pickup_day_of_week",
            "pickup_hour",
            "payment_type_desc",
        )
    ]
    zone_day_keys = [F.col("trip_date"), F.col("pulocationid")]
    grouped = to_trip_partials(silver).groupingSets(
        [slot_keys, zone_day_keys], *slot_keys, *zone_day_keys
    )
    return grouped.agg(*columns(is_slot="grouping(trip_date) = 1", **PARTIAL_AGG_SUMS))


def build_gold_from_partials(partials_df: DataFrame) -> dict[str, DataFrame]:
    """Build the four gold tables from the :func:`compute_partial_aggregates` output of any number of batches."""
    slots_df = partials_df.filter("is_slot")
    zone_days_df = partials_df.filter("NOT is_slot")
    return {
        "hourly_stats": _aggregate_by_hour(slots_df),
        "location_stats": _aggregate_by_zone(zone_days_df),
        "payment_stats": _aggregate_by_payment(slots_df),
        "daily_summary": summarize_days(zone_days_df),
    }


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, trip count and revenue of each gold table. All four trip counts should match."""
    return union_by_name(
        tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({trips_col}), 0) AS total_trips",
            f"{rounded_sum(revenue_col)} AS total_revenue",
        )
        for name, (trips_col, revenue_col) in GOLD_TOTAL_COLUMNS.items()
    )


def to_trip_partials(silver: DataFrame) -> DataFrame:
    """Convert each trip to a single-trip partial aggregate with the gold tables' grouping keys."""
    return silver.selectExpr(
        f"{PICKUP_DATE} AS trip_date",
        "pickup_month",
        "pickup_day_of_week",
        "pickup_hour",
        "pulocationid",
        "payment_type_desc",
        *(f"{expr} AS {name}" for name, expr in _PARTIAL_AGG_INPUTS.items()),
    )


def summarize_days(
    partials_df: DataFrame,
    active_zones_expr: str = "count(DISTINCT pulocationid)",
    **extra: str,
) -> DataFrame:
    """Roll up partial aggregates into the daily summary, appending any ``extra`` aggregates.

    ``active_zones_expr`` is the aggregate expression that counts each day's pickup zones.
    """
    return partials_df.groupBy("trip_date").agg(
        *columns(
            pickup_month="month(trip_date)",
            total_trips="sum(trips)",
            daily_revenue=_REVENUE_SUM,
            avg_distance=_mean_expr("distance"),
            avg_fare=_mean_expr("fare"),
            active_pickup_zones=active_zones_expr,
            **extra,
        )
    )


def _mean_expr(measure: str, count: str = "trips") -> str:
    return round2(f"try_divide(sum({measure}), sum({count}))")


def _aggregate_by_hour(partials_df: DataFrame) -> DataFrame:
    aggregates = columns(
        time_of_day=time_of_day("pickup_hour"),
        is_weekend=is_weekend("pickup_day_of_week"),
        total_trips="sum(trips)",
        avg_distance_miles=_mean_expr("distance"),
        avg_duration_minutes=_mean_expr("minutes"),
        avg_fare=_mean_expr("fare"),
        total_revenue=_REVENUE_SUM,
        avg_tip_pct=_mean_expr("tip_pct", "trips_with_tip_pct"),
        avg_speed_mph=_mean_expr("speed"),
    )
    return partials_df.groupBy("pickup_month", "pickup_day_of_week", "pickup_hour").agg(
        *aggregates
    )


def _aggregate_by_zone(partials_df: DataFrame) -> DataFrame:
    aggregates = columns(
        total_pickups="sum(trips)",
        avg_fare=_mean_expr("fare"),
        avg_distance=_mean_expr("distance"),
        avg_tip_pct=_mean_expr("tip_pct", "trips_with_tip_pct"),
        total_revenue=_REVENUE_SUM,
    )
    return partials_df.groupBy("pulocationid").agg(*aggregates)


def _aggregate_by_payment(partials_df: DataFrame) -> DataFrame:
    aggregates = columns(
        total_trips="sum(trips)",
        avg_fare=_mean_expr("fare"),
        avg_tip=_mean_expr("tip", "trips_with_tip"),
        total_revenue=_REVENUE_SUM,
    )
    return partials_df.groupBy("payment_type_desc", "pickup_month").agg(*aggregates)
