"""Route reports and graph analytics on the route network."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import communities, network, routes, sketches
from meterlake.queries.inputs import valid_trips
from meterlake.queries.shared_sql import VALID_TRIPS, round2_sql
from meterlake.sources.parquet import write_and_reload
from meterlake.sources.storage import child
from meterlake.sources.tables import read_table
from meterlake.sources.workspace import create_workspace


def route_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trip count, revenue and exact median and p90 travel times per route."""
    return routes.compute_route_stats(valid_trips(spark, sf_dir))


ROUTE_STATS_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS trips, {round2_sql("sum(total)")} AS revenue, avg(miles) AS avg_distance,
    list_sort(list(trip_seconds))[(count(*) + 1) // 2] AS median_seconds,
    list_sort(list(trip_seconds))[(9 * count(*) + 9) // 10] AS p90_seconds
FROM {VALID_TRIPS} GROUP BY ALL"""


def route_fare_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid trips whose fares are high outliers for their route, based on the interquartile range."""
    return routes.detect_fare_outliers(valid_trips(spark, sf_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
WITH fares AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, ratecodeid,
        round(fare::VARCHAR::DECIMAL(34, 18) * 100)::BIGINT AS fare_cents
    FROM {VALID_TRIPS}
), usual AS (
    SELECT pulocationid, dolocationid, list_sort(list(fare_cents))[(count(*) + 3) // 4] AS q1_cents,
        list_sort(list(fare_cents))[(3 * count(*) + 3) // 4] AS q3_cents, count(*) AS route_trips
    FROM fares GROUP BY ALL
)
FROM fares JOIN usual USING (pulocationid, dolocationid)
WHERE route_trips >= 8 AND fare_cents > q3_cents + 3 * (q3_cents - q1_cents)"""


def congestion_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly travel time index and delay against a nighttime baseline for the same routes."""
    return routes.compute_hourly_congestion(valid_trips(spark, sf_dir))


CONGESTION_BY_HOUR_SQL = f"""
WITH rides AS (SELECT *, floor(miles) AS band FROM {VALID_TRIPS}), at_night AS (
    FROM rides WHERE pickup_hour < 6
), by_route AS (
    SELECT pulocationid, dolocationid, sum(trip_seconds) / sum(miles) AS pace
    FROM at_night GROUP BY ALL HAVING count(*) >= 3
), by_band AS (
    SELECT band, sum(trip_seconds) / sum(miles) AS pace FROM at_night GROUP BY ALL
), paced AS (
    SELECT rides.*, coalesce(by_route.pace, by_band.pace, (SELECT sum(trip_seconds) / sum(miles) FROM at_night)) AS pace
    FROM rides LEFT JOIN by_route USING (pulocationid, dolocationid) LEFT JOIN by_band USING (band)
)
SELECT is_weekend, pickup_hour, count(*) AS trips, sum(trip_seconds) / sum(miles * pace) AS travel_time_index,
    sum(trip_seconds - miles * pace) / 3600 AS delay_hours
FROM paced GROUP BY ALL"""


def borough_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate trips, revenue and airport traffic by pickup and drop-off borough."""
    return routes.compute_borough_flows(
        valid_trips(spark, sf_dir), read_table(spark, sf_dir, "zone_lookup")
    )


BOROUGH_FLOWS_SQL = f"""
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share_of_origin_pct FROM (
    SELECT coalesce(origin.borough, 'Unknown') AS pickup_borough,
        coalesce(destination.borough, 'Unknown') AS dropoff_borough, count(*) AS trips,
        {round2_sql("sum(total)")} AS revenue,
        count(*) FILTER ('Airport' IN (origin.service_zone, destination.service_zone)) AS airport_trips
    FROM {VALID_TRIPS}
    LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup destination ON destination.locationid = dolocationid
    GROUP BY ALL)"""


def top_destinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most common destinations for each pickup zone and time of day."""
    return routes.get_top_destinations(valid_trips(spark, sf_dir))


TOP_DESTINATIONS_SQL = f"""
SELECT pulocationid, time_of_day,
    (row_number() OVER (origin ORDER BY trips DESC, dolocationid))::INT AS destination_rank,
    dolocationid, trips, 100 * trips / sum(trips) OVER origin AS share_pct
FROM (SELECT pulocationid, time_of_day, dolocationid, count(*) AS trips FROM {VALID_TRIPS} GROUP BY ALL)
WINDOW origin AS (PARTITION BY pulocationid, time_of_day) QUALIFY destination_rank <= 3"""


def approx_heavy_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of all trips."""
    return routes.find_frequent_routes(valid_trips(spark, sf_dir))


HEAVY_ROUTES_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM {VALID_TRIPS} GROUP BY pulocationid, dolocationid QUALIFY 1000 * estimated_trips >= all_trips"""


def approx_active_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes per day, week and month."""
    path = child(create_workspace(spark, "sketches"), "daily_routes")
    return sketches.estimate_active_routes(
        write_and_reload(
            sketches.build_daily_route_sketches(valid_trips(spark, sf_dir)), path
        )
    )


def zone_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank zones by PageRank on the trip flow graph."""
    return network.compute_zone_pagerank(valid_trips(spark, sf_dir))


def zone_fastest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones over frequently used routes."""
    return network.compute_shortest_paths(valid_trips(spark, sf_dir))


def zone_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect zone communities: service areas whose trips mostly start and end within the same area."""
    return communities.detect_zone_communities(
        valid_trips(spark, sf_dir), read_table(spark, sf_dir, "zone_lookup")
    )
