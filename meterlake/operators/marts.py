"""The four data marts. Each is built from one staged gold table and therefore uses its rounded metrics.

Unpartitioned windows in this module process one row per day or zone, regardless of trip volume.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns, code_to_label, literal
from meterlake.functions.numeric import percent, round2, rounded_sum

# Trip counts above which an hour is classified as Peak or Moderate; sized for three months of data from a large city.
PEAK_TRIPS_THRESHOLD = 300_000
MODERATE_TRIPS_THRESHOLD = 150_000

# Start date for trends, chosen to exclude invalid dates from reset meter clocks.
TREND_START = date(2024, 1, 1)

# Tier label for each revenue quartile.
LOCATION_TIERS = {
    1: "Minimal Value",
    2: "Low Value",
    3: "Medium Value",
    4: "High Value",
}


def demand_level(trips_expr: str, peak_threshold: str, moderate_threshold: str) -> str:
    """Return a SQL expression that maps a trip count to a demand level. Thresholds are exclusive."""
    return (
        f"CASE WHEN {trips_expr} > {peak_threshold} THEN 'Peak'"
        f" WHEN {trips_expr} > {moderate_threshold} THEN 'Moderate' ELSE 'Off-Peak' END"
    )


def build_peak_hours(
    hourly_df: DataFrame,
    peak_threshold: int = PEAK_TRIPS_THRESHOLD,
    moderate_threshold: int = MODERATE_TRIPS_THRESHOLD,
    weighted: bool = False,
) -> DataFrame:
    """Aggregate hourly demand for weekdays and weekends, sorted by descending trip count.

    By default, means weight every month and day of week equally. Set ``weighted`` to weight them by trip count.
    """

    def mean_expr(column: str) -> str:
        weighted_mean_expr = f"sum({column} * total_trips) / sum(total_trips) FILTER (WHERE {column} IS NOT NULL)"
        return round2(weighted_mean_expr if weighted else f"avg({column})")

    slots_df = hourly_df.groupBy("pickup_hour", "time_of_day", "is_weekend").agg(
        *columns(
            total_trips="sum(total_trips)",
            avg_fare=mean_expr("avg_fare"),
            avg_speed_mph=mean_expr("avg_speed_mph"),
            avg_tip_pct=mean_expr("avg_tip_pct"),
            total_revenue=rounded_sum("total_revenue"),
            avg_duration_minutes=mean_expr("avg_duration_minutes"),
        )
    )
    level_expr = demand_level(
        "total_trips", literal(peak_threshold), literal(moderate_threshold)
    )
    classified_df = slots_df.selectExpr("*", f"{level_expr} AS demand_level")
    return classified_df.orderBy(F.desc("total_trips"), "pickup_hour", "is_weekend")


def build_revenue_trends(daily_df: DataFrame, start: date = TREND_START) -> DataFrame:
    """Return daily metrics from ``start`` in date order, with rolling means and revenue change from the previous row.

    Window frames are row-based, so they skip over dates without trips.
    """
    rolling_window = "OVER (ORDER BY trip_date ROWS 6 PRECEDING)"
    previous_revenue_expr = "lag(daily_revenue) OVER (ORDER BY trip_date)"
    change_pct_expr = percent(
        f"daily_revenue - {previous_revenue_expr}", previous_revenue_expr
    )
    return (
        daily_df.filter(f"trip_date >= {literal(start)}")
        .selectExpr(
            "trip_date",
            "pickup_month",
            "total_trips",
            "daily_revenue",
            "avg_fare",
            "avg_distance",
            "active_pickup_zones",
            f"{round2(f'avg(daily_revenue) {rolling_window}')} AS revenue_7day_avg",
            f"round(avg(total_trips) {rolling_window}) AS trips_7day_avg",
            f"bround(round({change_pct_expr}, 8)) AS revenue_day_over_day_pct",
        )
        .orderBy("trip_date")
    )


def location_performance(locations: DataFrame) -> DataFrame:
    """Assign each zone its volume quartile, revenue quartile and value tier, sorted by descending revenue."""
    ranked_df = locations.selectExpr(
        "*",
        f"{round2('try_divide(total_revenue, total_pickups)')} AS revenue_per_trip",
        "ntile(4) OVER (ORDER BY total_pickups, pu_location_id) AS pickup_volume_quartile",
        "ntile(4) OVER (ORDER BY total_revenue, pu_location_id) AS revenue_quartile",
    )
    tiered_df = ranked_df.selectExpr(
        "*", f"{code_to_label('revenue_quartile', LOCATION_TIERS)} AS location_tier"
    )
    return tiered_df.orderBy(F.desc("total_revenue"), "pu_location_id")


def payment_insights(payments: DataFrame) -> DataFrame:
    """Add each payment method's tip rate and monthly trip share, sorted by month and descending trip count."""
    share_expr = percent(
        "total_trips", "sum(total_trips) OVER (PARTITION BY pickup_month)"
    )
    return payments.selectExpr(
        "*",
        f"{round2(percent('avg_tip', 'avg_fare'))} AS tip_rate_pct",
        f"{round2(share_expr)} AS market_share_pct",
    ).orderBy("pickup_month", F.desc("total_trips"), "payment_type_desc")
