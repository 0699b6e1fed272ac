"""Shared inputs and default parameters for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.rules import Period
from meterlake.operators.bronze import with_audit_columns
from meterlake.operators.gold import build_gold_tables
from meterlake.operators.silver import transform_to_silver
from meterlake.plans.layers import (
    Lake,
    build_gold,
    build_silver,
    ingest_bronze,
    store_gold,
    store_silver,
)
from meterlake.sources.tables import read_table, table_path
from meterlake.sources.warehouse import JdbcWarehouse
from meterlake.sources.workspace import create_workspace

BATCH_LABEL = "trips_2024_q1"
REPORTING_PERIOD = Period(date(2024, 1, 1), date(2024, 3, 31))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips transformed to silver, without writing the layer."""
    return transform_to_silver(read_table(spark, data_dir, "raw_trips"))


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips with audit columns, without writing the bronze layer."""
    return with_audit_columns(read_table(spark, data_dir, "raw_trips"), BATCH_LABEL)


def create_lake(spark: SparkSession) -> Lake:
    return Lake(create_workspace(spark, "lake"))


def create_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake containing only the gold tables."""
    lake = create_lake(spark)
    store_gold(spark, build_gold_tables(valid_trips(spark, data_dir)), lake.gold)
    return lake


def create_lake_with_silver_and_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake containing the silver layer and the gold tables built from it."""
    lake = create_lake(spark)
    store_silver(bronze_rows(spark, data_dir), lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    return lake


def create_lake_with_all_layers(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with bronze, silver and gold, building each layer from the stored upstream data."""
    lake = create_lake(spark)
    ingest_bronze(spark, table_path(data_dir, "raw_trips"), lake.bronze, BATCH_LABEL)
    build_silver(spark, lake.bronze, lake.silver)
    build_gold(spark, lake.silver, lake.gold)
    return lake


def get_warehouse(spark: SparkSession, role: str) -> JdbcWarehouse:
    """Return the warehouse at the JDBC URL in ``spark.meterlake.<role>.url``, or an embedded one if unset."""
    url = spark.conf.get(f"spark.meterlake.{role}.url", None)
    return JdbcWarehouse(spark, url) if url else JdbcWarehouse.embedded(spark)
