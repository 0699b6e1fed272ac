"""Gold tables computed directly from the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import gold
from meterlake.queries.inputs import valid_trips
from meterlake.queries.shared_sql import VALID_TRIPS, round2_sql


def hourly_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trip volume, revenue, fare, tip and speed by month, day of week and hour."""
    return gold.in_order(gold.hourly_stats(valid_trips(spark, sf_dir)), "hourly_stats")


HOURLY_STATS_SQL = f"""
SELECT pickup_month, pickup_day_of_week, pickup_hour, time_of_day, is_weekend, count(*) AS total_trips,
    {round2_sql("avg(miles)")} AS avg_distance_miles, {round2_sql("avg(trip_duration_minutes)")} AS avg_duration_minutes,
    {round2_sql("avg(fare)")} AS avg_fare, {round2_sql("sum(total)")} AS total_revenue,
    {round2_sql("avg(tip_percentage)")} AS avg_tip_pct, {round2_sql("avg(speed_mph)")} AS avg_speed_mph
FROM {VALID_TRIPS} GROUP BY ALL"""


def location_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate pickups, revenue, fare, distance and tip by pickup zone."""
    return gold.in_order(
        gold.location_stats(valid_trips(spark, sf_dir)), "location_stats"
    )


LOCATION_STATS_SQL = f"""
SELECT pulocationid, count(*) AS total_pickups, {round2_sql("avg(fare)")} AS avg_fare,
    {round2_sql("avg(miles)")} AS avg_distance, {round2_sql("avg(tip_percentage)")} AS avg_tip_pct,
    {round2_sql("sum(total)")} AS total_revenue
FROM {VALID_TRIPS} GROUP BY ALL"""


def payment_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and tip by payment method and month."""
    return gold.in_order(
        gold.payment_stats(valid_trips(spark, sf_dir)), "payment_stats"
    )


PAYMENT_STATS_SQL = f"""
SELECT payment_type_desc, pickup_month, count(*) AS total_trips, {round2_sql("avg(fare)")} AS avg_fare,
    {round2_sql("avg(tip)")} AS avg_tip, {round2_sql("sum(total)")} AS total_revenue
FROM {VALID_TRIPS} GROUP BY ALL"""


def daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips, revenue, distance, fare and active pickup zones by day."""
    return gold.in_order(
        gold.daily_summary(valid_trips(spark, sf_dir)), "daily_summary"
    )


DAILY_SUMMARY_EXPRS = f"""trip_date, pickup_month, count(*) AS total_trips, {round2_sql("sum(total)")} AS daily_revenue,
    {round2_sql("avg(miles)")} AS avg_distance, {round2_sql("avg(fare)")} AS avg_fare,
    count(DISTINCT pulocationid) AS active_pickup_zones"""
DAILY_SUMMARY_SQL = f"SELECT {DAILY_SUMMARY_EXPRS} FROM {VALID_TRIPS} GROUP BY ALL"
