"""Map gold tables to the warehouse's column names, types and constraints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import literal
from meterlake.schemas import GOLD_SCHEMAS

WAREHOUSE_COLUMN_RENAMES = {"pulocationid": "pu_location_id"}

# Warehouse types and constraints. Averages are decimal(10,2); columns not listed here keep their gold type.
MEAN_TYPE = "decimal(10,2)"
TYPE_OVERRIDES = {
    "total_revenue": "decimal(15,2)",
    "daily_revenue": "decimal(15,2)",
    "active_pickup_zones": "int",
}
REQUIRED_COLUMNS = (
    "pickup_month",
    "pickup_day_of_week",
    "pickup_hour",
    "pu_location_id",
    "trip_date",
)
MAX_LABEL_LENGTHS = {"time_of_day": 20, "payment_type_desc": 50}

# Unique key columns of each table, in the sort order used to assign surrogate IDs.
GRAINS = {
    "hourly_stats": ("pickup_month", "pickup_day_of_week", "pickup_hour"),
    "location_stats": ("pu_location_id",),
    "payment_stats": ("pickup_month", "payment_type_desc"),
    "daily_summary": ("trip_date", "pickup_month"),
}


def get_warehouse_types(table: str) -> dict[str, str]:
    """Return a mapping of warehouse column names to SQL types for a gold table."""
    return {
        WAREHOUSE_COLUMN_RENAMES.get(field.name, field.name): (
            MEAN_TYPE
            if field.name.startswith("avg_")
            else TYPE_OVERRIDES.get(field.name, field.dataType.simpleString())
        )
        for field in GOLD_SCHEMAS[table]
    }


def staged(gold: DataFrame, table: str) -> DataFrame:
    """Select a gold table's columns under their warehouse names as input to the marts. Values are unchanged."""
    return gold.withColumnsRenamed(WAREHOUSE_COLUMN_RENAMES).selectExpr(
        *get_warehouse_types(table)
    )


def conformed(
    gold: DataFrame, table: str, created_at: datetime | None = None
) -> DataFrame:
    """Cast a gold table to its warehouse schema, adding a surrogate ID ordered by its grain and a run timestamp.

    Evaluation fails on a null required key, a numeric overflow or a label that is too long, whether or
    not the session is in ANSI mode.
    """
    result = staged(gold, table).selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(GRAINS[table])}) AS id",
        *(
            f"{_checked_cast_expr(table, name, sql_type)} AS {name}"
            for name, sql_type in get_warehouse_types(table).items()
        ),
    )
    for name in MAX_LABEL_LENGTHS.keys() & result.columns:
        result = result.withMetadata(
            name, {"declared_type": f"VARCHAR({MAX_LABEL_LENGTHS[name]})"}
        )
    return result.withColumn(
        "created_at", F.current_timestamp() if created_at is None else F.lit(created_at)
    )


def _checked_cast_expr(table: str, column: str, sql_type: str) -> str:
    cast_expr = f"try_cast({column} AS {sql_type})"
    error_conditions = {
        f"does not fit {sql_type}": f"{column} IS NOT NULL AND {cast_expr} IS NULL"
    }
    if column in REQUIRED_COLUMNS:
        error_conditions["is null"] = f"{column} IS NULL"
    if max_length := MAX_LABEL_LENGTHS.get(column):
        error_conditions[f"is longer than {max_length} characters"] = (
            f"length({column}) > {max_length}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN raise_error({literal(f'{table}.{column} {message}')})"
        for message, condition in error_conditions.items()
    )
    return f"CASE {when_clauses} ELSE {cast_expr} END"
