"""Streaming queries that each replay a full source table in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.models.tariff import MeterTariff
from meterlake.queries.gold import DAILY_SUMMARY_EXPRS
from meterlake.queries.incremental import CURRENT_TRIPS_SQL
from meterlake.queries.inputs import valid_trips
from meterlake.queries.predictions import EXPECTED_FARE, OLS_AGG_EXPRS
from meterlake.queries.shared_sql import (
    ALL_TRIPS,
    TRIP_COLUMN_LIST,
    VALID_TRIPS,
    round2_sql,
    valid,
)
from meterlake.schemas import MESSAGE_SCHEMA
from meterlake.sources.replay import replay, replay_in_order
from meterlake.sources.storage import child
from meterlake.sources.tables import SOURCE_SCHEMAS, read_table, table_path
from meterlake.sources.workspace import create_workspace
from meterlake.streaming import enrichment, feed, summaries
from meterlake.streaming.revisions import RevisedZoneTotals
from meterlake.streaming.spells import PickupSessions


def _read_source_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return replay(spark, table_path(sf_dir, table), SOURCE_SCHEMAS[table])


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and deduplicate live feed messages, parsing the well-formed payloads."""
    job = feed.BronzeIngest(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "trip_messages"))


def stream_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the live feed's reporting delay for completed trips by drop-off hour."""
    job = feed.LateArrivals(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "trip_messages"))


LATE_ARRIVALS_SQL = r"""
WITH reported AS (
    SELECT DISTINCT message_id, published_at,
        CASE WHEN json_valid(payload) THEN payload ->> '$.tpep_dropoff_datetime' END AS written
    FROM trip_messages
), delays AS (
    SELECT TRY_CAST(left(written, 19) AS TIMESTAMP) AS dropoff,
        date_diff('second', dropoff, date_trunc('second', published_at)) AS delay
    FROM reported WHERE regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
)
SELECT date_trunc('hour', dropoff) AS hour_start, count(*) FILTER (delay <= 7200) AS on_time_messages,
    count(*) FILTER (delay > 7200) AS late_messages, max(delay) AS max_delay_seconds
FROM delays WHERE dropoff IS NOT NULL GROUP BY ALL"""


def stream_closed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pickups per zone in finalized hourly windows, each emitted once and never updated."""
    messages_df = replay_in_order(
        spark, table_path(sf_dir, "trip_messages"), MESSAGE_SCHEMA, "published_at"
    )
    return feed.FinalizedHourlyPickups(
        spark, create_workspace(spark, "stream")
    ).catch_up(messages_df)


def stream_silver_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream trip deliveries into silver and return the valid trips with their main features."""
    job = enrichment.SilverBuild(spark, create_workspace(spark, "stream"))
    feature_columns = (
        "trip_duration_minutes",
        "speed_mph",
        "pickup_month",
        "time_of_day",
        "payment_type_desc",
    )
    deliveries_df = _read_source_stream(spark, sf_dir, "trip_deliveries")
    return job.catch_up(deliveries_df).selectExpr(
        *deliveries_df.columns, *feature_columns
    )


DELIVERED_SILVER_SQL = f"""
SELECT delivery_date, {TRIP_COLUMN_LIST},
    trip_duration_minutes, speed_mph, pickup_month, time_of_day, payment_type_desc
FROM {valid("trip_deliveries")}"""


def stream_fare_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score metered trips in the delivery stream with a saved tariff model trained on the valid raw trips."""
    workspace_dir = create_workspace(spark, "stream")
    MeterTariff.train(valid_trips(spark, sf_dir), child(workspace_dir, "model"))
    job = enrichment.FareScoring(spark, workspace_dir, child(workspace_dir, "model"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "trip_deliveries"))


SCORED_FARES_SQL = f"""
WITH fit AS (SELECT ratecodeid, {OLS_AGG_EXPRS} FROM {VALID_TRIPS} GROUP BY ratecodeid)
SELECT delivery_date, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance,
    fare_amount, {EXPECTED_FARE} AS expected_fare, fare_amount > 1.5 * expected_fare AS suspicious
FROM {valid("trip_deliveries")} LEFT JOIN fit USING (ratecodeid) WHERE ratecodeid = 1"""


def stream_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the daily summary with each micro-batch of trip deliveries."""
    job = summaries.DailySummary(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "trip_deliveries"))


DELIVERED_DAILY_SUMMARY_SQL = (
    f"SELECT {DAILY_SUMMARY_EXPRS} FROM {valid('trip_deliveries')} GROUP BY ALL"
)


def stream_borough_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate pickups and revenue per borough over one-hour windows sliding every 15 minutes."""
    zones_df = read_table(spark, sf_dir, "zone_lookup")
    job = summaries.BoroughDemand(spark, create_workspace(spark, "stream"), zones_df)
    return job.catch_up(_read_source_stream(spark, sf_dir, "raw_trips"))


BOROUGH_DEMAND_SQL = f"""
SELECT borough, time_bucket(INTERVAL 15 MINUTES, pickup) - to_minutes(earlier) AS window_start,
    count(*) AS trips, sum(passenger_count)::BIGINT AS passengers, {round2_sql("sum(total)")} AS revenue
FROM (
    SELECT coalesce(borough, 'Unknown') AS borough, pickup, passenger_count, total,
        unnest([0, 15, 30, 45]) AS earlier
    FROM {VALID_TRIPS} LEFT JOIN zone_lookup ON locationid = pulocationid)
GROUP BY ALL"""


def stream_quality_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected records per vendor and six-hour window, and flag windows above the alert threshold."""
    job = summaries.QualityAlerts(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "raw_trips"))


QUALITY_ALERTS_SQL = f"""
SELECT *, total_rows >= 5 AND rejected_rows > total_rows / 2 AS alert FROM (
    SELECT vendorid, time_bucket(INTERVAL 6 HOURS, pickup) AS window_start, count(*) AS total_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM {ALL_TRIPS} GROUP BY ALL)"""


def stream_reversal_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match charges to their reversals regardless of arrival order."""
    job = summaries.ReversalMatching(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "raw_trips"))


MATCHED_REVERSALS_SQL = f"""
SELECT *, least(charges, reversals) AS matched_pairs FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        abs(cents) AS amount_cents, count(*) FILTER (cents > 0) AS charges,
        count(*) FILTER (cents < 0) AS reversals
    FROM (SELECT *, round(total::VARCHAR::DECIMAL(34, 18) * 100)::BIGINT AS cents FROM {ALL_TRIPS})
    WHERE ok_zones AND trip_seconds IS NOT NULL GROUP BY ALL)
WHERE matched_pairs > 0"""


def stream_zone_busy_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize pickups per zone, allowing gaps of at most ten minutes within a session."""
    job = PickupSessions(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "raw_trips"))


BUSY_SPELLS_SQL = f"""
WITH marked AS (
    SELECT pulocationid, moment, count(*) AS pickups, sum(total) AS billed,
        moment > lag(moment) OVER (PARTITION BY pulocationid ORDER BY moment) + INTERVAL 10 MINUTES AS opens
    FROM (SELECT *, tpep_pickup_datetime AS moment FROM {VALID_TRIPS}) GROUP BY pulocationid, moment
)
SELECT pulocationid, min(moment) AS first_pickup, max(moment) AS last_pickup, sum(pickups)::BIGINT AS trips,
    {round2_sql("sum(billed)")} AS revenue
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY pulocationid ORDER BY moment) AS spell FROM marked)
GROUP BY pulocationid, spell"""


def stream_revised_zone_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain pickup counts and revenue per zone from a change stream of new, amended and voided trips."""
    job = RevisedZoneTotals(spark, create_workspace(spark, "stream"))
    return job.catch_up(_read_source_stream(spark, sf_dir, "trip_revisions"))


REVISED_ZONE_TOTALS_SQL = f"""
SELECT pulocationid, count(*) AS total_pickups, {round2_sql("sum(total)")} AS total_revenue,
    {round2_sql("avg(fare)")} AS avg_fare
FROM {valid(f"({CURRENT_TRIPS_SQL})")} GROUP BY ALL"""
