"""Incremental load of daily deliveries through bronze, silver and gold to the marts.

Each step checks its own table for unprocessed deliveries, then commits their rows and its progress atomically.
The next run therefore resumes an interrupted one, and resubmitting a delivery is idempotent.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import PICKUP_DATE
from meterlake.functions.rules import STANDARD_RULES, TripRules
from meterlake.operators.combine import union_by_name
from meterlake.plans.deliveries import (
    HeldDeliveries,
    Inbox,
    append_to_bronze,
    append_to_silver,
    sort_out,
    start_tallies,
    update_gold,
)
from meterlake.plans.layers import (
    Lake,
    build_silver,
    ingest_bronze,
    read_last_full_load,
    read_gold,
    store_tables,
    open_versioned_bronze,
    open_versioned_silver,
)
from meterlake.plans.serving import MartSettings, build_mart_tables
from meterlake.schemas import DELIVERY_SCHEMA
from meterlake.sources.parquet import read_parquet
from meterlake.sources.storage import child

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    """ISO dates of the deliveries accepted in a run and of all quarantined deliveries, plus appended row counts."""

    admitted: list[str]
    held: list[str]
    bronze_rows: int
    silver_rows: int


@dataclass(frozen=True)
class IncrementalRefresh:
    """Incrementally updates a lake from daily deliveries, using versioned bronze and silver layers."""

    spark: SparkSession
    lake: Lake
    rules: TripRules = STANDARD_RULES
    mart_settings: MartSettings = MartSettings()

    def start(self, raw_path: str, batch_label: str) -> None:
        """Build bronze and silver from the raw files. The next run appends any previously received deliveries.

        Gold's running aggregates are initialized from silver, so the next run does not have to clean bronze again.
        """
        ingest_bronze(
            self.spark, raw_path, self.lake.bronze, batch_label, versioned=True
        )
        build_silver(
            self.spark, self.lake.bronze, self.lake.silver, self.rules, versioned=True
        )
        trips = open_versioned_silver(self.spark, self.lake.silver).read()
        start_tallies(trips, read_last_full_load(self.spark, self.lake), self.lake)

    def run(self, deliveries_path: str, end_date: date | None = None) -> RunReport:
        """Ingest the deliveries in a folder, optionally up to and including ``end_date``, and refresh every layer.

        A delivery that fails the quality gate is quarantined in full without blocking the others. For accepted
        deliveries, rows not previously received are appended to bronze, and the valid ones also to silver.
        """
        spark, lake = self.spark, self.lake
        bronze = open_versioned_bronze(spark, lake.bronze)
        silver = open_versioned_silver(spark, lake.silver)
        if not (bronze.exists() and silver.exists()):
            raise LookupError(
                f"{lake.root} needs a bronze and a silver layer with versions"
            )
        deliveries = read_parquet(spark, deliveries_path, DELIVERY_SCHEMA)
        if end_date:
            deliveries = deliveries.filter(f"delivery_date <= {literal(end_date)}")
        inbox = Inbox(spark, lake.inbox)
        quarantine = HeldDeliveries(spark, lake.held)
        history = read_last_full_load(spark, lake)
        accepted_dates = sort_out(deliveries, history, inbox, quarantine, self.rules)
        appended_counts = append_to_bronze(inbox, bronze), append_to_silver(
            inbox, silver, self.rules
        )
        update_gold(inbox, history, lake, self.rules)
        store_tables(
            spark,
            build_mart_tables(read_gold(spark, lake.gold), self.mart_settings),
            lake.marts,
        )
        report = RunReport(
            sorted(accepted_dates), sorted(quarantine.dates), *appended_counts
        )
        log.info("%s", report)
        return report

    def account(self) -> DataFrame:
        """Reconcile row counts per pickup date across the stored tables, alongside revenue from the trends mart."""
        spark, lake = self.spark, self.lake
        inbox = Inbox(spark, lake.inbox)
        sources = {
            "held_rows": HeldDeliveries(spark, lake.held).read(),
            "resent_rows": inbox.rows(inbox.dates).filter("is_resent"),
            "bronze_rows": open_versioned_bronze(spark, lake.bronze).read(),
            "silver_rows": open_versioned_silver(spark, lake.silver).read(),
        }
        daily_counts = [
            df.groupBy(*columns(trip_date=PICKUP_DATE)).agg(
                *columns(**{name: "count(*)"})
            )
            for name, df in sources.items()
        ]
        gold = read_gold(spark, lake.gold)["daily_summary"].selectExpr(
            "trip_date", "total_trips AS gold_trips"
        )
        revenue_cols = ("daily_revenue", "revenue_7day_avg")
        trends = read_parquet(spark, child(lake.marts, "mart_revenue_trends")).select(
            "trip_date", *revenue_cols
        )
        agg_exprs = columns(
            **{name: f"coalesce(sum({name}), 0)" for name in (*sources, "gold_trips")},
            **{name: f"max({name})" for name in revenue_cols},
        )
        return (
            union_by_name([*daily_counts, gold, trends])
            .groupBy("trip_date")
            .agg(*agg_exprs)
        )
