"""Build the medallion layers: raw files to bronze, bronze to silver, silver to gold."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from meterlake.functions.expressions import columns
from meterlake.functions.rules import STANDARD_RULES, TripRules
from meterlake.operators.bronze import conform_to_schema, with_audit_columns
from meterlake.operators.combine import union_by_name
from meterlake.operators.gold import build_gold_tables, in_order
from meterlake.operators.silver import transform_to_silver
from meterlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMAS, SILVER_SCHEMA, TRIP_SCHEMA
from meterlake.session import run_concurrently
from meterlake.sources.parquet import ParquetTable, read_parquet, write_parquet
from meterlake.sources.storage import child
from meterlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

BRONZE_PARTITION = "vendorid"
SILVER_PARTITION = "pickup_month"


@dataclass(frozen=True)
class Lake:
    """Standard directory layout under a lake's root, which may be any URI that Spark can write to."""

    root: str

    @property
    def bronze(self) -> str:
        return child(self.root, "bronze")

    @property
    def silver(self) -> str:
        return child(self.root, "silver")

    @property
    def gold(self) -> str:
        return child(self.root, "gold")

    @property
    def marts(self) -> str:
        return child(self.root, "marts")

    @property
    def held(self) -> str:
        return child(self.root, "held_deliveries")

    @property
    def quality(self) -> str:
        return child(self.root, "quality")

    @property
    def inbox(self) -> str:
        return child(self.root, "inbox")

    @property
    def tallies(self) -> str:
        return child(self.root, "gold_tallies")

    @property
    def running_summary(self) -> str:
        return child(self.root, "running_daily_summary")


class CleaningReport(NamedTuple):
    """Row counts at each step of a silver build."""

    rows_before: int
    rows_after_cleaning: int
    rows_written: int

    @property
    def removed_pct(self) -> float | None:
        """Percentage of rows removed by cleaning, or None if the input was empty."""
        rows_removed = self.rows_before - self.rows_after_cleaning
        return (
            round(100 * rows_removed / self.rows_before, 2)
            if self.rows_before
            else None
        )


def open_versioned_bronze(spark: SparkSession, path: str) -> VersionedTable:
    """Open bronze as a versioned table, which supports appending deliveries."""
    return VersionedTable(spark, path, BRONZE_PARTITION)


def open_bronze_layer(
    spark: SparkSession, path: str, versioned: bool = False
) -> ParquetTable | VersionedTable:
    """Open bronze as a versioned table if one exists or ``versioned`` is set, otherwise as plain Parquet."""
    table = open_versioned_bronze(spark, path)
    return (
        table
        if versioned or table.exists()
        else ParquetTable(spark, path, BRONZE_SCHEMA, BRONZE_PARTITION)
    )


def read_last_full_load(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read bronze as of its last full load from raw files, excluding deliveries appended since."""
    bronze = open_bronze_layer(spark, lake.bronze)
    if isinstance(bronze, ParquetTable):
        return bronze.read()
    return bronze.read(
        max(
            version.number
            for version in bronze.history()
            if version.operation == "load"
        )
    )


def open_versioned_silver(spark: SparkSession, path: str) -> VersionedTable:
    """Open silver as a versioned table, as required for daily appends, compaction and rollback."""
    return VersionedTable(spark, path, SILVER_PARTITION)


def open_silver_layer(
    spark: SparkSession, path: str, versioned: bool = False
) -> ParquetTable | VersionedTable:
    """Open silver as a versioned table if one exists or ``versioned`` is set, otherwise as plain Parquet."""
    table = open_versioned_silver(spark, path)
    return (
        table
        if versioned or table.exists()
        else ParquetTable(spark, path, SILVER_SCHEMA, SILVER_PARTITION)
    )


def read_gold(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """Read the four gold tables, keyed by table name."""
    return {
        name: read_parquet(spark, child(gold_path, name), schema)
        for name, schema in GOLD_SCHEMAS.items()
    }


def ingest_bronze(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    batch_label: str,
    versioned: bool = False,
) -> int:
    """Overwrite bronze with the raw files, read using ``TRIP_SCHEMA``. Returns the number of rows written."""
    trips = with_audit_columns(read_parquet(spark, raw_path, TRIP_SCHEMA), batch_label)
    return _replace_bronze(trips, bronze_path, versioned)


def ingest_layouts(
    spark: SparkSession, raw_paths: Mapping[str, str], bronze_path: str
) -> int:
    """Overwrite bronze with labeled batches that have different schemas. Returns the number of rows written."""
    batches = (
        with_audit_columns(conform_to_schema(read_parquet(spark, path)), label)
        for label, path in raw_paths.items()
    )
    return _replace_bronze(union_by_name(batches), bronze_path)


def _replace_bronze(trips: DataFrame, bronze_path: str, versioned: bool = False) -> int:
    rows_written = open_bronze_layer(
        trips.sparkSession, bronze_path, versioned
    ).replace(trips)
    log.info("bronze: %d rows written to %s", rows_written, bronze_path)
    return rows_written


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    rules: TripRules = STANDARD_RULES,
    versioned: bool = False,
) -> CleaningReport:
    """Overwrite silver with the valid trips from bronze, enriched with feature columns.

    Bronze's record of appended deliveries is copied to silver so that later runs do not append them again.
    """
    bronze = (
        open_bronze_layer(spark, bronze_path).read().selectExpr(*BRONZE_SCHEMA.names)
    )
    return store_silver(
        bronze,
        silver_path,
        rules,
        versioned,
        open_versioned_bronze(spark, bronze_path).current().marks,
    )


def store_silver(
    bronze: DataFrame,
    silver_path: str,
    rules: TripRules = STANDARD_RULES,
    versioned: bool = False,
    commit_metadata: Mapping[str, Any] | None = None,
) -> CleaningReport:
    """Clean, enrich, write and count bronze rows in a single pass without a shuffle."""
    observation = Observation()
    count_exprs = columns(
        rows_before="count(*)", rows_after_cleaning=f"count_if({rules.is_clean})"
    )
    silver = open_silver_layer(bronze.sparkSession, silver_path, versioned)
    trips = transform_to_silver(bronze.observe(observation, *count_exprs), rules)
    rows_written = (
        silver.replace(trips, commit_metadata)
        if isinstance(silver, VersionedTable)
        else silver.replace(trips)
    )
    report = CleaningReport(**observation.get, rows_written=rows_written)
    log.info(
        "silver: %s, %s%% removed by cleaning, in %s",
        report,
        report.removed_pct,
        silver_path,
    )
    return report


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> dict[str, int]:
    """Rebuild the four gold tables from a single scan of silver. Returns the row count per table."""
    return store_gold(
        spark,
        build_gold_tables(open_silver_layer(spark, silver_path).read()),
        gold_path,
    )


def store_gold(
    spark: SparkSession, tables: Mapping[str, DataFrame], gold_path: str
) -> dict[str, int]:
    """Sort and write each gold table."""
    return store_tables(
        spark, {name: in_order(df, name) for name, df in tables.items()}, gold_path
    )


def store_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, int]:
    """Overwrite unpartitioned Parquet tables, one per subdirectory. Returns the row count per table."""
    row_counts = run_concurrently(
        spark, lambda name: write_parquet(tables[name], child(base_path, name)), tables
    )
    log.info("rows written to %s: %s", base_path, row_counts)
    return row_counts
