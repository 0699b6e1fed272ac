"""Prepare raw meter records for ingestion into the bronze layer. No cleaning is applied."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from meterlake.functions.expressions import quoted
from meterlake.functions.numeric import try_cast_integer
from meterlake.schemas import TRIP_SCHEMA


def with_audit_columns(
    trips: DataFrame, batch_label: str, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and batch label to each row. The timestamp defaults to the current time."""
    ingestion_ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at)
    return trips.withColumns(
        {"ingestion_timestamp": ingestion_ts, "source_file": F.lit(batch_label)}
    )


def conform_to_schema(trips: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Conform records to the target schema without dropping any rows.

    Columns are matched by name, case-insensitively. Missing columns are filled with null and extra columns are
    dropped. A number cast to an integer type becomes null if it has a fractional part or overflows. Type changes
    other than numeric casts raise ``TypeError``, because the conversion would be ambiguous.
    """
    source_fields = {field.name.lower(): field for field in trips.schema}
    return trips.selectExpr(
        *(
            f"{_cast_expr(source_fields.get(field.name.lower()), field)} AS {quoted(field.name)}"
            for field in schema
        )
    )


def _cast_expr(source: StructField | None, target: StructField) -> str:
    target_type = target.dataType.simpleString()
    if source is None:
        return f"CAST(NULL AS {target_type})"
    source_col = quoted(source.name)
    if source.dataType == target.dataType:
        return source_col
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        return try_cast_integer(source_col, target_type)
    if isinstance(source.dataType, NumericType) and isinstance(
        target.dataType, NumericType
    ):
        return f"try_cast({source_col} AS {target_type})"
    raise TypeError(
        f"{source.name} is {source.dataType.simpleString()} and cannot become {target_type}"
    )
