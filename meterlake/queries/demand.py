"""Demand and fleet utilization reports."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import demand, fleet, sketches
from meterlake.queries.inputs import REPORTING_PERIOD, valid_trips
from meterlake.queries.shared_sql import VALID_TRIPS


def peak_hours_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly demand per calendar month, with trip-weighted averages."""
    return demand.compute_weighted_peak_hours(valid_trips(spark, sf_dir))


PEAK_HOURS_WEIGHTED_SQL = f"""
SELECT month_start, pickup_hour, is_weekend, count(*) AS total_trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share_of_month_pct,
    avg(fare) AS avg_fare, avg(trip_duration_minutes) AS avg_duration_minutes, avg(speed_mph) AS avg_speed_mph,
    3600 * sum(miles) / sum(trip_seconds) AS fleet_speed_mph,
    (rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC))::INT AS demand_rank
FROM (SELECT *, date_trunc('month', pickup)::DATE AS month_start FROM {VALID_TRIPS})
GROUP BY month_start, pickup_hour, is_weekend"""


def demand_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hours in which a zone's pickups far exceed its baseline for that day of week and hour."""
    return demand.detect_demand_spikes(valid_trips(spark, sf_dir), REPORTING_PERIOD)


DEMAND_SPIKES_SQL = f"""
WITH hours AS (
    SELECT pulocationid, date_trunc('hour', pickup) AS hour_start, pickup_day_of_week, pickup_hour,
        count(*) AS pickups
    FROM {VALID_TRIPS} WHERE trip_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY ALL
)
SELECT pulocationid, hour_start, pickups, elsewhen / 12 AS usual_pickups FROM (
    SELECT pulocationid, this.hour_start, this.pickups,
        sum(if(other.hour_start = this.hour_start, 0, other.pickups)) AS elsewhen
    FROM hours this JOIN hours other USING (pulocationid, pickup_day_of_week, pickup_hour) GROUP BY ALL)
WHERE pickups >= 5 AND 4 * pickups > elsewhen"""


def approx_fare_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of fare, distance and duration, per zone and citywide."""
    return sketches.estimate_zone_percentiles(valid_trips(spark, sf_dir))


def trips_in_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count concurrent trips by hour."""
    return fleet.count_concurrent_trips(valid_trips(spark, sf_dir))


TRIPS_IN_PROGRESS_SQL = f"""
WITH trips AS (SELECT pickup, dropoff FROM {VALID_TRIPS}), pieces AS (
    SELECT hour_start, greatest(pickup, hour_start) AS instant,
        date_diff('second', instant, least(dropoff, hour_start + INTERVAL 1 HOUR)) AS length
    FROM (SELECT *, unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR)) AS hour_start FROM trips)
), levels AS (
    SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS under_way
    FROM (SELECT pickup AS instant, 1 AS change FROM trips UNION ALL SELECT dropoff, -1 FROM trips)
    GROUP BY instant
)
SELECT hour_start, count(*) AS trips_under_way, sum(length)::BIGINT AS occupied_seconds,
    max(under_way)::BIGINT AS peak_trips
FROM pieces ASOF JOIN levels USING (instant) GROUP BY ALL"""


def zone_flow_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return net inflow (drop-offs minus pickups) per zone and hour to show cab surpluses and shortages."""
    return fleet.compute_zone_flow_balance(valid_trips(spark, sf_dir))


ZONE_FLOW_BALANCE_SQL = f"""
WITH trips AS {VALID_TRIPS}, hours AS (
    SELECT locationid, hour_start, coalesce(leaving, 0) AS pickups, coalesce(arriving, 0) AS dropoffs,
        dropoffs - pickups AS net_inflow
    FROM (SELECT pulocationid, date_trunc('hour', pickup), count(*) FROM trips GROUP BY ALL)
        AS departures (locationid, hour_start, leaving)
    FULL JOIN (SELECT dolocationid, date_trunc('hour', dropoff), count(*) FROM trips GROUP BY ALL)
        AS arrivals (locationid, hour_start, arriving) USING (locationid, hour_start)
)
SELECT *, (sum(net_inflow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT
    AS day_balance
FROM hours"""


def next_pickup_wait(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the wait time between a drop-off and the next pickup in the same zone."""
    return fleet.compute_next_pickup_wait(valid_trips(spark, sf_dir))


NEXT_PICKUP_WAIT_SQL = f"""
WITH trips AS {VALID_TRIPS}
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (wait <= 3600) AS followed_dropoffs,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds, max(wait) FILTER (wait <= 3600) AS max_wait_seconds
FROM (
    SELECT ended.dolocationid, hour(ended.dropoff)::INT AS dropoff_hour,
        date_diff('second', ended.dropoff, later.pickup) AS wait
    FROM trips ended
    ASOF LEFT JOIN trips later ON later.pulocationid = ended.dolocationid AND later.pickup > ended.dropoff)
GROUP BY ALL"""


def poolable_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per pickup zone that could be pooled with another on the same route at a similar pickup time."""
    return fleet.poolable_trips(valid_trips(spark, sf_dir))


POOLABLE_TRIPS_SQL = f"""
SELECT pulocationid, count(*) AS trips, count(*) FILTER (partners > 0) AS poolable_trips,
    (sum(partners) // 2)::BIGINT AS partner_pairs, 100 * poolable_trips / trips AS poolable_pct
FROM (
    SELECT pulocationid, count(*) OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY pickup
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING) - 1 AS partners
    FROM {VALID_TRIPS})
GROUP BY pulocationid"""
