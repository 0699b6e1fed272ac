"""Commands for incremental updates and table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.cli.options import (
    MART_OPTIONS,
    Arguments,
    Commands,
    mart_settings,
    build_trip_rules,
)
from meterlake.operators.deliveries import passing_deliveries
from meterlake.plans import deliveries, layers, maintenance
from meterlake.plans.billing import CurrentTrips, store_trip_history
from meterlake.plans.daily import IncrementalRefresh
from meterlake.schemas import DELIVERY_SCHEMA, REVISION_SCHEMA
from meterlake.sources.parquet import read_parquet
from meterlake.sources.versioned import VersionedTable

COMMANDS = Commands()


@COMMANDS.add("update", "input", "lake", "through", "period", *MART_OPTIONS)
def _update(spark: SparkSession, args: Arguments) -> None:
    """Run the daily pipeline incrementally: validate new deliveries and propagate the valid ones to the marts."""
    IncrementalRefresh(
        spark, args.lake, build_trip_rules(args), mart_settings(args)
    ).run(args.input, args.through)


@COMMANDS.add("account", "lake", "output")
def _report_row_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show how many rows the daily updates quarantined, skipped and wrote to each layer, by pickup date."""
    return (
        IncrementalRefresh(spark, args.lake)
        .account()
        .orderBy("trip_date", ascending=False)
    )


@COMMANDS.add("gate", "input", "folder")
def _validate_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish deliveries that pass the quality gate and quarantine the rest."""
    return deliveries.DeliveryGate(spark, args.folder).admit(
        read_parquet(spark, args.input, DELIVERY_SCHEMA)
    )


@COMMANDS.add("append", "input", "lake", "period")
def _append(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Append new valid deliveries to a versioned silver layer."""
    inbox = _receive_deliveries(spark, args)
    silver = layers.open_versioned_silver(spark, args.lake.silver)
    pending_dates = inbox.backlog(silver.current().marks).dates
    deliveries.append_to_silver(inbox, silver, build_trip_rules(args))
    return (
        deliveries.append_report(
            inbox, silver, min(pending_dates), build_trip_rules(args)
        )
        if pending_dates
        else None
    )


@COMMANDS.add("update-gold", "input", "lake", "period")
def _update_gold(spark: SparkSession, args: Arguments) -> None:
    """Update the gold tables with new valid deliveries. Each full load of bronze is aggregated once."""
    full_load = layers.read_last_full_load(spark, args.lake)
    deliveries.update_gold(
        _receive_deliveries(spark, args), full_load, args.lake, build_trip_rules(args)
    )


@COMMANDS.add("upsert-summary", "input", "lake", "period")
def _upsert_summary(spark: SparkSession, args: Arguments) -> None:
    """Upsert new valid deliveries into the running daily summary, which is initialized from bronze."""
    summary = deliveries.RunningDailySummary(spark, args.lake.running_summary)
    full_load = layers.read_last_full_load(spark, args.lake)
    if not summary.rests_on(full_load):
        summary.start(full_load, build_trip_rules(args))
    summary.merge(_receive_deliveries(spark, args), build_trip_rules(args))


@COMMANDS.add("backfill", "input", "lake", "year", "month", "period")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one month of silver from bronze and the late-arriving trips in all valid deliveries."""
    silver = layers.open_silver_layer(spark, args.lake.silver)
    full_load = layers.read_last_full_load(spark, args.lake)
    maintenance.backfill_month(
        silver,
        full_load,
        _read_valid_deliveries(spark, args),
        args.year,
        args.month,
        build_trip_rules(args),
    )


@COMMANDS.add("compact", "silver")
def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the small files in a versioned silver layer."""
    return maintenance.compact_silver(layers.open_versioned_silver(spark, args.silver))


@COMMANDS.add("versions", "silver", "measure")
def _versions(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """List the versions of the silver layer."""
    silver = layers.open_versioned_silver(spark, args.silver)
    if args.measure:
        return maintenance.describe_versions(silver)
    for version in silver.history():
        print(version.number, version.operation, version.committed_at)
    return None


@COMMANDS.add("rollback", "silver", "version")
def _rollback(spark: SparkSession, args: Arguments) -> None:
    """Roll back the silver layer to an earlier version."""
    layers.open_versioned_silver(spark, args.silver).rollback(args.version)


@COMMANDS.add("unused", "folder", "keep-versions")
def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a versioned table that its latest versions don't reference. Nothing is deleted."""
    for path in VersionedTable(spark, args.folder).unused_folders(args.keep_versions):
        print(path)


@COMMANDS.add("merge-revisions", "input", "folder")
def _merge_revisions(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of the billing change log into the current trips table."""
    CurrentTrips(spark, args.folder).apply(
        read_parquet(spark, args.input, REVISION_SCHEMA)
    )


@COMMANDS.add("history", "input", "folder")
def _build_history(spark: SparkSession, args: Arguments) -> None:
    """Write the full version history of each trip in the billing change log."""
    store_trip_history(read_parquet(spark, args.input, REVISION_SCHEMA), args.folder)


def _read_valid_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    return passing_deliveries(read_parquet(spark, args.input, DELIVERY_SCHEMA))


def _receive_deliveries(spark: SparkSession, args: Arguments) -> deliveries.Inbox:
    inbox = deliveries.Inbox(spark, args.lake.inbox)
    inbox.receive(
        _read_valid_deliveries(spark, args),
        layers.read_last_full_load(spark, args.lake),
    )
    return inbox
