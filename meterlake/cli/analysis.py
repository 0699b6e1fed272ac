"""Commands for trip analysis: profiling, audits, models and predefined queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from meterlake.cli.options import (
    Arguments,
    Commands,
    get_choice,
    format_choices,
    build_trip_rules,
)
from meterlake.models.anomalies import AnomalyModel
from meterlake.models.durations import DurationModel
from meterlake.models.fares import FareModel
from meterlake.models.holdout import train_and_evaluate
from meterlake.models.tips import TipModel
from meterlake.operators.marts import build_revenue_trends
from meterlake.plans import layers, validation
from meterlake.queries.index import discover_queries
from meterlake.schemas import TRIP_SCHEMA
from meterlake.sources.parquet import read_parquet
from meterlake.sources.storage import child

log = logging.getLogger(__name__)

COMMANDS = Commands()

_MODELS = {"fare": FareModel, "duration": DurationModel, "tip": TipModel}


@COMMANDS.add("profile", "raw")
def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show sample raw rows and each column's type, nulls and statistics."""
    return validation.profile_files(spark, args.raw).columns


@COMMANDS.add("quarantine", "raw", "folder", "period")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split raw trips into valid and rejected records, with rejection reasons."""
    validation.quarantine(
        read_parquet(spark, args.raw, TRIP_SCHEMA), args.folder, build_trip_rules(args)
    )


@COMMANDS.add("repair", "raw", "folder", "period")
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Impute passenger count or distance by route for rejected trips, and write those that become valid."""
    validation.repair(
        read_parquet(spark, args.raw, TRIP_SCHEMA), args.folder, build_trip_rules(args)
    )


@COMMANDS.add("deduplicate", "raw", "folder")
def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate raw records and write each with its occurrence count."""
    duplicates = validation.deduplicate(
        read_parquet(spark, args.raw, TRIP_SCHEMA), args.folder
    )
    log.info("%d records came more than once", duplicates.count())


@COMMANDS.add("reconcile", "lake", "trend-start")
def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile monthly trip counts across layers, and warn where gold differs from silver."""
    trends = build_revenue_trends(
        layers.read_gold(spark, args.lake.gold)["daily_summary"], args.trend_start
    )
    return validation.reconcile(spark, args.lake, trends).orderBy("pickup_month")


@COMMANDS.add("train", "predict", "silver", "cutoff", "folder")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a model, save it with its holdout predictions, and report its error."""
    train_and_evaluate(
        _MODELS[args.predict](),
        layers.open_silver_layer(spark, args.silver).read(),
        args.cutoff,
        args.folder,
    )


@COMMANDS.add("find-anomalies", "silver", "folder")
def _find_anomalies(spark: SparkSession, args: Arguments) -> None:
    """Train an anomaly detection model and write the trips flagged as possible meter faults or fraud."""
    silver = layers.open_silver_layer(spark, args.silver).read()
    model = AnomalyModel()
    model_path = child(args.folder, "model")
    model.train(silver, model_path)
    layers.store_tables(
        spark,
        {"anomalies": model.score(silver, model_path).filter("is_anomaly")},
        args.folder,
    )


@COMMANDS.add(
    "query", "name", "data", "output", epilog=format_choices(discover_queries())
)
def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return get_choice(discover_queries(), args.name)(spark, args.data)
