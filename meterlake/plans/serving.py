"""Serving layer jobs: warehouse loads, staging views, marts, dashboard panels and replication."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.expressions import columns, literal
from meterlake.operators import dashboard, marts
from meterlake.operators.combine import union_by_name
from meterlake.operators.comparison import compare_rows
from meterlake.operators.staging import conformed, staged
from meterlake.plans.layers import read_gold
from meterlake.schemas import GOLD_SCHEMAS
from meterlake.session import run_concurrently
from meterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GOLD_SCHEMA_NAME = "public"
MART_SCHEMA_NAME = "analytics"

# The staging view that each mart is built on.
MART_SOURCES = {
    "mart_peak_hours": "stg_hourly_stats",
    "mart_revenue_trends": "stg_daily_summary",
    "mart_location_performance": "stg_location_stats",
    "mart_payment_insights": "stg_payment_stats",
}

SERVED_TABLES = (
    *((GOLD_SCHEMA_NAME, name) for name in GOLD_SCHEMAS),
    *((MART_SCHEMA_NAME, name) for name in MART_SOURCES),
)

# Maps each dashboard panel to its operator and input tables.
PANELS = {
    "dashboard_kpis": (
        dashboard.headline_figures,
        ["mart_revenue_trends", "hourly_stats", "mart_peak_hours"],
    ),
    "hourly_weekday_weekend": (dashboard.weekday_weekend_hours, ["mart_peak_hours"]),
    "demand_mix": (dashboard.demand_mix, ["mart_peak_hours"]),
    "daily_trend": (dashboard.daily_trend, ["mart_revenue_trends"]),
    "revenue_change_direction": (dashboard.revenue_changes, ["mart_revenue_trends"]),
    "top_zones": (dashboard.top_zones, ["mart_location_performance"]),
    "tier_distribution": (dashboard.tier_distribution, ["mart_location_performance"]),
    "zone_volume_revenue": (
        dashboard.zone_volume_revenue,
        ["mart_location_performance"],
    ),
    "payment_method_totals": (
        dashboard.payment_method_totals,
        ["mart_payment_insights"],
    ),
    "payment_monthly": (dashboard.payment_monthly, ["mart_payment_insights"]),
}


@dataclass(frozen=True)
class MartSettings:
    """Demand level thresholds and the start date for revenue trends."""

    peak_above: int = marts.PEAK_TRIPS_THRESHOLD
    moderate_above: int = marts.MODERATE_TRIPS_THRESHOLD
    trend_start: date = marts.TREND_START

    def builders(self) -> dict[str, Callable[[DataFrame], DataFrame]]:
        return {
            "mart_peak_hours": lambda df: marts.build_peak_hours(
                df, self.peak_above, self.moderate_above
            ),
            "mart_revenue_trends": lambda df: marts.build_revenue_trends(
                df, self.trend_start
            ),
            "mart_location_performance": marts.location_performance,
            "mart_payment_insights": marts.payment_insights,
        }


def load_warehouse(
    spark: SparkSession,
    gold_path: str,
    warehouse: Warehouse,
    mode: str = "overwrite",
    conform: bool = False,
) -> dict[str, int]:
    """Load the four gold tables into the warehouse and return each table's row count after the load.

    If ``conform`` is set, apply the declared schemas, including decimal types, an ID and a creation timestamp.
    """
    transform = conformed if conform else staged
    tables = {
        name: transform(df, name) for name, df in read_gold(spark, gold_path).items()
    }
    return _store_in_warehouse(spark, tables, warehouse, GOLD_SCHEMA_NAME, mode)


def read_warehouse_gold(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four gold tables from the warehouse."""
    return {name: warehouse.read(GOLD_SCHEMA_NAME, name) for name in GOLD_SCHEMAS}


def read_warehouse_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four marts from the warehouse."""
    return {name: warehouse.read(MART_SCHEMA_NAME, name) for name in MART_SOURCES}


def build_mart_tables(
    gold: Mapping[str, DataFrame], settings: MartSettings = MartSettings()
) -> dict[str, DataFrame]:
    """Build the four marts from the gold tables, keyed by mart name."""
    staging_views = {f"stg_{name}": staged(df, name) for name, df in gold.items()}
    return {
        name: builder(staging_views[MART_SOURCES[name]])
        for name, builder in settings.builders().items()
    }


def build_marts(
    spark: SparkSession,
    gold: Mapping[str, DataFrame],
    warehouse: Warehouse,
    settings: MartSettings = MartSettings(),
) -> dict[str, int]:
    """Register the gold tables as ``stg_`` temp views, then build the marts and write them to the warehouse.

    Returns the row count of each mart.
    """
    for name, df in gold.items():
        staged(df, name).createOrReplaceTempView(f"stg_{name}")
    tables = {
        name: builder(spark.table(MART_SOURCES[name]))
        for name, builder in settings.builders().items()
    }
    return _store_in_warehouse(spark, tables, warehouse, MART_SCHEMA_NAME)


def get_panel_data(warehouse: Warehouse, panel: str) -> DataFrame:
    """Compute a dashboard panel's data from the warehouse tables, without scanning trip-level data."""
    operator, table_names = PANELS[panel]
    schema_by_table = {table: schema for schema, table in SERVED_TABLES}
    return operator(
        *(warehouse.read(schema_by_table[table], table) for table in table_names)
    )


def replicate(
    spark: SparkSession,
    source: Warehouse,
    target: Warehouse,
    tables: Iterable[tuple[str, str]] = SERVED_TABLES,
) -> dict[tuple[str, str], int]:
    """Overwrite the target tables from the source, creating any missing schemas, and return their row counts."""
    tables = list(tables)
    for schema in sorted({schema for schema, _ in tables}):
        target.create_schema(schema)
    row_counts = run_concurrently(
        spark, lambda table_id: target.write(source.read(*table_id), *table_id), tables
    )
    log.info("rows copied: %s", row_counts)
    return row_counts


def compare_replica(
    source: Warehouse,
    target: Warehouse,
    tables: Iterable[tuple[str, str]] = SERVED_TABLES,
) -> DataFrame:
    """Return each table's source and target row counts and the number of rows present on only one side."""

    def compare_table(schema: str, table: str) -> DataFrame:
        return compare_rows(
            source.read(schema, table), target.read(schema, table), part="''"
        ).agg(
            *columns(
                schema_name=literal(schema),
                table_name=literal(table),
                source_rows="coalesce(sum(original_rows), 0)",
                target_rows="coalesce(sum(copied_rows), 0)",
                differing_rows="coalesce(sum(differing_rows), 0)",
            )
        )

    return union_by_name(compare_table(*table_id) for table_id in tables)


def _store_in_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    schema: str,
    mode: str = "overwrite",
) -> dict[str, int]:
    warehouse.create_schema(schema)
    row_counts = run_concurrently(
        spark, lambda name: warehouse.write(tables[name], schema, name, mode), tables
    )
    log.info("rows in %s: %s", schema, row_counts)
    return row_counts
