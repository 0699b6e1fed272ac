"""Queries that run the lake build and copy jobs. Results are read back from each job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.gold import compute_table_totals
from meterlake.operators.silver import with_features
from meterlake.plans import layers, publishing
from meterlake.queries import gold
from meterlake.queries.inputs import (
    BATCH_LABEL,
    create_lake_with_all_layers,
    create_lake_with_silver_and_gold,
    create_lake,
)
from meterlake.queries.shared_sql import (
    ALL_TRIPS,
    TRIP_COLUMN_LIST,
    VALID_TRIPS,
    round2_sql,
)
from meterlake.schemas import DROPOFF, PICKUP
from meterlake.sources.tables import read_table, table_path
from meterlake.sources.workspace import create_workspace

_FEATURE_LIST = """trip_duration_minutes, speed_mph, pickup_hour, pickup_day_of_week, pickup_month,
    time_of_day, is_weekend, fare_per_mile, tip_percentage, payment_type_desc"""


def bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw files into bronze, and return the layer."""
    lake = create_lake(spark)
    layers.ingest_bronze(
        spark, table_path(sf_dir, "raw_trips"), lake.bronze, BATCH_LABEL
    )
    return layers.open_bronze_layer(spark, lake.bronze).read()


# All columns except the ingestion timestamp.
BRONZE_ROWS_SQL = f"SELECT *, '{BATCH_LABEL}' AS source_file FROM raw_trips"


def bronze_mixed_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest current and archived files into one bronze layer, and return its rows with their source."""
    lake = create_lake(spark)
    source_paths = {
        table: table_path(sf_dir, table) for table in ("raw_trips", "archive_trips")
    }
    layers.ingest_layouts(spark, source_paths, lake.bronze)
    return (
        layers.open_bronze_layer(spark, lake.bronze).read().drop("ingestion_timestamp")
    )


BRONZE_MIXED_LAYOUTS_SQL = """
SELECT *, 'raw_trips' AS source_file FROM raw_trips
UNION ALL BY NAME
SELECT * EXCLUDE (meter_note) REPLACE (
    TRY_CAST(vendorid AS INT) AS vendorid,
    TRY_CAST(pulocationid AS INT) AS pulocationid, TRY_CAST(dolocationid AS INT) AS dolocationid,
    if(passenger_count = floor(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL) AS passenger_count,
    if(ratecodeid = floor(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid
), 'archive_trips' AS source_file FROM archive_trips"""


def silver_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bronze, then silver from the stored bronze layer, and return silver."""
    lake = create_lake(spark)
    layers.ingest_bronze(
        spark, table_path(sf_dir, "raw_trips"), lake.bronze, BATCH_LABEL
    )
    layers.build_silver(spark, lake.bronze, lake.silver)
    return layers.open_silver_layer(spark, lake.silver).read()


# All columns except the ingestion timestamp.
SILVER_ROWS_SQL = f"""
SELECT {TRIP_COLUMN_LIST}, '{BATCH_LABEL}' AS source_file, {_FEATURE_LIST} FROM {VALID_TRIPS}"""


def trip_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the input columns followed by the ten derived features for every raw row, including invalid rows."""
    input_cols = (
        PICKUP,
        DROPOFF,
        "trip_distance",
        "payment_type",
        "fare_amount",
        "tip_amount",
    )
    return with_features(read_table(spark, sf_dir, "raw_trips").selectExpr(*input_cols))


TRIP_FEATURES_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, payment_type, fare_amount, tip_amount,
    {_FEATURE_LIST}
FROM {ALL_TRIPS}"""


def gold_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gold tables from the stored silver layer, and return their row, trip and revenue totals."""
    return compute_table_totals(
        layers.read_gold(spark, create_lake_with_silver_and_gold(spark, sf_dir).gold)
    )


GOLD_TABLE_TOTALS_SQL = f"""
SELECT table_name, row_count, coalesce(trips, 0)::BIGINT AS total_trips,
    {round2_sql("coalesce(revenue, 0)")} AS total_revenue
FROM (
    SELECT 'hourly_stats', count(*), sum(total_trips), sum(total_revenue) FROM ({gold.HOURLY_STATS_SQL})
    UNION ALL
    SELECT 'location_stats', count(*), sum(total_pickups), sum(total_revenue) FROM ({gold.LOCATION_STATS_SQL})
    UNION ALL
    SELECT 'payment_stats', count(*), sum(total_trips), sum(total_revenue) FROM ({gold.PAYMENT_STATS_SQL})
    UNION ALL
    SELECT 'daily_summary', count(*), sum(total_trips), sum(daily_revenue) FROM ({gold.DAILY_SUMMARY_SQL})
) AS totals (table_name, row_count, trips, revenue)"""


def lake_publish_and_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and publish a lake, restore it to a new path, and compare the restored directories with the source."""
    source_lake = create_lake_with_all_layers(spark, sf_dir)
    restored_lake = create_lake(spark)
    publish_path = create_workspace(spark, "published")
    checksums = {}
    publishing.publish(spark, source_lake, publish_path, checksums=checksums)
    publishing.restore(spark, publish_path, restored_lake)
    return publishing.compare_lakes(
        spark, source_lake, restored_lake, checksums=checksums
    )


LAKE_FOLDER_ROWS_SQL = f"""
SELECT *, 0::BIGINT AS differing_rows FROM (
    SELECT 'bronze' AS layer, coalesce(vendorid::VARCHAR, 'null') AS folder, count(*) AS row_count
    FROM raw_trips GROUP BY ALL
    UNION ALL SELECT 'silver', pickup_month::VARCHAR, count(*) FROM {VALID_TRIPS} GROUP BY ALL
    UNION ALL SELECT 'gold', table_name, row_count FROM ({GOLD_TABLE_TOTALS_SQL}) WHERE row_count > 0)"""
