"""Source tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    REVISION_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from meterlake.sources.parquet import read_parquet
from meterlake.sources.storage import child

# Archived files have no declared schema because it depends on when they were written.
SOURCE_SCHEMAS = {
    "raw_trips": TRIP_SCHEMA,
    "archive_trips": None,
    "trip_deliveries": DELIVERY_SCHEMA,
    "trip_revisions": REVISION_SCHEMA,
    "trip_messages": MESSAGE_SCHEMA,
    "zone_lookup": ZONE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return child(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), SOURCE_SCHEMAS[table])
