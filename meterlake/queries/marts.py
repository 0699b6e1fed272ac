"""Marts computed directly from the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import gold, marts
from meterlake.operators.staging import staged
from meterlake.queries.gold import (
    DAILY_SUMMARY_SQL,
    HOURLY_STATS_SQL,
    LOCATION_STATS_SQL,
    PAYMENT_STATS_SQL,
)
from meterlake.queries.inputs import valid_trips
from meterlake.queries.shared_sql import round2_sql


def mart_peak_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly demand for weekdays and weekends, classified as Peak, Moderate or Off-Peak."""
    return marts.build_peak_hours(gold.hourly_stats(valid_trips(spark, sf_dir)))


MART_PEAK_HOURS_SQL = f"""
SELECT *, ['Off-Peak', 'Moderate', 'Peak'][1 + (total_trips > 150000)::INT + (total_trips > 300000)::INT]
    AS demand_level
FROM (
    SELECT pickup_hour, time_of_day, is_weekend, sum(total_trips)::BIGINT AS total_trips,
        {round2_sql("avg(avg_fare)")} AS avg_fare, {round2_sql("avg(avg_speed_mph)")} AS avg_speed_mph,
        {round2_sql("avg(avg_tip_pct)")} AS avg_tip_pct, {round2_sql("sum(total_revenue)")} AS total_revenue,
        {round2_sql("avg(avg_duration_minutes)")} AS avg_duration_minutes
    FROM ({HOURLY_STATS_SQL}) GROUP BY ALL)"""


def mart_revenue_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily revenue with seven-row rolling averages and the day-over-day change."""
    return marts.build_revenue_trends(gold.daily_summary(valid_trips(spark, sf_dir)))


MART_REVENUE_TRENDS_SQL = f"""
SELECT trip_date, pickup_month, total_trips, daily_revenue, avg_fare, avg_distance, active_pickup_zones,
    {round2_sql("avg(daily_revenue) OVER recent")} AS revenue_7day_avg,
    round(avg(total_trips) OVER recent) AS trips_7day_avg,
    round_even(round(100 * (daily_revenue - previous) / nullif(previous, 0), 8), 0) + 0.0
        AS revenue_day_over_day_pct
FROM (
    SELECT *, lag(daily_revenue) OVER (ORDER BY trip_date) AS previous
    FROM ({DAILY_SUMMARY_SQL}) WHERE trip_date >= DATE '2024-01-01')
WINDOW recent AS (ORDER BY trip_date ROWS 6 PRECEDING)"""


def mart_location_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pickup zone's volume quartile, revenue quartile and value tier."""
    return marts.location_performance(
        staged(gold.location_stats(valid_trips(spark, sf_dir)), "location_stats")
    )


MART_LOCATION_PERFORMANCE_SQL = f"""
SELECT *, ['Minimal Value', 'Low Value', 'Medium Value', 'High Value'][revenue_quartile] AS location_tier
FROM (
    SELECT pulocationid AS pu_location_id, * EXCLUDE (pulocationid),
        {round2_sql("total_revenue / total_pickups")} AS revenue_per_trip,
        (ntile(4) OVER (ORDER BY total_pickups, pulocationid))::INT AS pickup_volume_quartile,
        (ntile(4) OVER (ORDER BY total_revenue, pulocationid))::INT AS revenue_quartile
    FROM ({LOCATION_STATS_SQL}))"""


def mart_payment_insights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payment method's monthly market share and tip rate."""
    return marts.payment_insights(gold.payment_stats(valid_trips(spark, sf_dir)))


MART_PAYMENT_INSIGHTS_SQL = f"""
SELECT *, {round2_sql("100 * avg_tip / nullif(avg_fare, 0)")} AS tip_rate_pct,
    {round2_sql("100 * total_trips / sum(total_trips) OVER (PARTITION BY pickup_month)")} AS market_share_pct
FROM ({PAYMENT_STATS_SQL})"""
