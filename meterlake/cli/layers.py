"""Commands for the daily pipeline and its individual stages."""

import os

from pyspark.sql import DataFrame, SparkSession

from meterlake.cli.options import (
    MART_OPTIONS,
    Arguments,
    Commands,
    mart_settings,
    build_trip_rules,
)
from meterlake.operators.quality import scorecard
from meterlake.plans import backup, deployment, layers, publishing, serving, validation
from meterlake.plans.refresh import Refresh
from meterlake.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse

COMMANDS = Commands()

_RUN_OPTIONS = ("period", "strict", "publish-to", "run-id", "retries")


@COMMANDS.add(
    "refresh", "raw", "lake", "warehouse", "batch-label", *_RUN_OPTIONS, *MART_OPTIONS
)
def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full daily pipeline, from raw files to marts."""
    refresh = Refresh(
        spark,
        args.raw,
        args.lake,
        _get_warehouse(spark, args, "warehouse"),
        args.batch_label,
        rules=build_trip_rules(args),
        mart_settings=mart_settings(args),
        stop_on_failed_check=args.strict,
        publish_to=args.publish_to,
    )
    return refresh.run(args.run_id, args.retries)


@COMMANDS.add("ingest", "raw", "bronze", "batch-label", "versioned")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Overwrite bronze with the raw files."""
    layers.ingest_bronze(spark, args.raw, args.bronze, args.batch_label, args.versioned)


@COMMANDS.add("ingest-layouts", "layout", "bronze")
def _ingest_mixed_schemas(spark: SparkSession, args: Arguments) -> None:
    """Overwrite bronze with files that have different schemas."""
    layers.ingest_layouts(spark, dict(args.layout), args.bronze)


@COMMANDS.add("silver", "bronze", "silver", "period", "versioned")
def _build_silver(spark: SparkSession, args: Arguments) -> None:
    """Overwrite silver with the valid bronze trips and their derived features."""
    layers.build_silver(
        spark, args.bronze, args.silver, build_trip_rules(args), args.versioned
    )


@COMMANDS.add("gold", "silver", "gold")
def _build_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the four gold tables."""
    layers.build_gold(spark, args.silver, args.gold)


@COMMANDS.add("check", "silver", "gold", "report", "sample-size", "strict")
def _run_quality_checks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the data quality checks, write the report and show its scorecard."""
    report = validation.report_quality(
        spark, args.silver, args.gold, args.report, args.sample_size, args.strict
    )
    return scorecard(report)


@COMMANDS.add("load", "gold", "warehouse", "mode", "conform", "truncate")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Load the gold tables into the warehouse."""
    warehouse = _get_warehouse(
        spark, args, "warehouse", truncate=str(args.truncate).lower()
    )
    serving.load_warehouse(spark, args.gold, warehouse, args.mode, args.conform)


@COMMANDS.add("deploy", "gold", "warehouse", "keep-tables")
def _deploy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Create the gold tables in a JDBC database with their types and constraints, then load and describe them."""
    warehouse = _get_warehouse(spark, args, "warehouse")
    if not isinstance(warehouse, JdbcWarehouse):
        raise SystemExit(
            "deploy needs a JDBC URL, as Parquet tables enforce no constraints"
        )
    if not args.keep_tables:
        deployment.create_gold_tables(warehouse)
    deployment.reload_gold(spark, args.gold, warehouse)
    return deployment.describe_gold_tables(warehouse)


@COMMANDS.add("marts", "gold", "warehouse", *MART_OPTIONS)
def _build_marts(spark: SparkSession, args: Arguments) -> None:
    """Build the staging views and overwrite the four marts."""
    gold = layers.read_gold(spark, args.gold)
    serving.build_marts(
        spark, gold, _get_warehouse(spark, args, "warehouse"), mart_settings(args)
    )


@COMMANDS.add("dashboard", "warehouse", "panel", "output")
def _show_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a dashboard panel's data from the warehouse."""
    return serving.get_panel_data(_get_warehouse(spark, args, "warehouse"), args.panel)


@COMMANDS.add("replicate", "warehouse", "replica")
def _replicate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replicate the gold tables and marts to a second database and compare it with the source."""
    source = _get_warehouse(spark, args, "warehouse")
    target = _get_warehouse(spark, args, "replica")
    serving.replicate(spark, source, target)
    return serving.compare_replica(source, target)


@COMMANDS.add("publish", "lake", "storage", "layers")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish layers to external storage."""
    publishing.publish(spark, args.lake, args.storage, args.layers)


@COMMANDS.add("restore", "storage", "lake", "layers")
def _restore(spark: SparkSession, args: Arguments) -> None:
    """Overwrite layers with their published copies."""
    publishing.restore(spark, args.storage, args.lake, args.layers)


@COMMANDS.add("back-up", "lake", "storage")
def _back_up(spark: SparkSession, args: Arguments) -> None:
    """Back up every file in the lake, including versions and metadata, to external storage."""
    backup.back_up(spark, args.lake, args.storage)


@COMMANDS.add("recover", "storage", "lake")
def _recover(spark: SparkSession, args: Arguments) -> None:
    """Recover a lake from its backup, to the original location or a new one."""
    backup.recover(spark, args.storage, args.lake)


def _get_warehouse(
    spark: SparkSession, args: Arguments, role: str, **options: str
) -> Warehouse:
    """Return the catalog or JDBC warehouse for ``role``.

    Credentials are read from METERLAKE_<ROLE>_USER and _PASSWORD to keep them off the command line.
    """
    location = getattr(args, role)
    if not location.startswith("jdbc:"):
        return CatalogWarehouse(
            spark, location, prefix="" if role == "warehouse" else f"{role}_"
        )
    for key in ("user", "password"):
        if value := os.environ.get(f"METERLAKE_{role}_{key}".upper()):
            options[key] = value
    return JdbcWarehouse(spark, location, options)
