"""Demand analysis: trip-weighted hourly metrics and spike detection."""

from pyspark.sql import DataFrame

from meterlake.functions.clock import HOUR, clock_time, floor_to
from meterlake.functions.expressions import columns
from meterlake.functions.features import PICKUP_DATE, PICKUP_SECOND
from meterlake.functions.numeric import percent
from meterlake.functions.rules import Period


def compute_weighted_peak_hours(silver: DataFrame) -> DataFrame:
    """Aggregate demand by calendar month, hour and weekend flag, with trip-weighted averages.

    Unlike the peak-hours mart, this keeps years separate and prevents low-volume groups from skewing the averages.
    """
    grouped = silver.groupBy(
        *columns(month_start=f"trunc({PICKUP_DATE}, 'month')"),
        "pickup_hour",
        "is_weekend",
    )
    avg_exprs = {
        "avg_fare": "avg(fare_amount)",
        "avg_duration_minutes": "avg(trip_duration_minutes)",
        "avg_speed_mph": "avg(speed_mph)",
        "fleet_speed_mph": "sum(trip_distance) / (sum(trip_duration_minutes) / 60)",
    }
    return grouped.agg(*columns(total_trips="count(*)", **avg_exprs)).selectExpr(
        "month_start",
        "pickup_hour",
        "is_weekend",
        "total_trips",
        f"{percent('total_trips', 'sum(total_trips) OVER (PARTITION BY month_start)')} AS share_of_month_pct",
        *avg_exprs,
        "rank() OVER (PARTITION BY month_start ORDER BY total_trips DESC) AS demand_rank",
    )


def hourly_pickups(silver: DataFrame) -> DataFrame:
    """Count ``pickups`` by zone and clock hour. Hours with no pickups are omitted."""
    return (
        silver.groupBy("pulocationid", *columns(hour=floor_to(PICKUP_SECOND, HOUR)))
        .agg(*columns(pickups="count(*)"))
        .selectExpr("pulocationid", f"{clock_time('hour')} AS hour_start", "pickups")
    )


def detect_demand_spikes(
    silver: DataFrame, period: Period, min_pickups: int = 5, factor: int = 3
) -> DataFrame:
    """Return the hours in which a zone has over ``factor`` times its baseline pickups and at least ``min_pickups``.

    The baseline is the mean for the same weekday and hour in the period's other weeks, including zero-pickup hours.
    """
    num_weeks, remaining_days = divmod(period.days, 7)
    if remaining_days or num_weeks < 2:
        raise ValueError("the period must be two or more whole weeks")
    hour_of_week_window = (
        "PARTITION BY pulocationid, dayofweek(hour_start), hour(hour_start)"
    )
    return (
        hourly_pickups(silver.filter(period.holds()))
        .selectExpr(
            "*",
            f"sum(pickups) OVER ({hour_of_week_window}) - pickups AS in_other_weeks",
        )
        .filter(
            f"pickups >= {min_pickups} AND pickups * {num_weeks - 1} > {factor} * in_other_weeks"
        )
        .selectExpr(
            "pulocationid",
            "hour_start",
            "pickups",
            f"in_other_weeks / {num_weeks - 1} AS usual_pickups",
        )
    )
