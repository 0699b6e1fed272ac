"""Union and join helpers that remain safe as tables grow."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from meterlake.functions.expressions import quoted
from meterlake.sources.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# The equivalent row limit for a single 64-bit column, for callers that already have a row count.
MAX_BROADCAST_KEYS = MAX_BROADCAST_BYTES // 24


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is at most ``max_bytes``.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would shuffle the other
    side first. Inputs over the limit use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    row_bytes = " + ".join(["16L", *map(_field_size_expr, df.schema)])
    materialized, metrics = materialize_with_metrics(
        df, bytes=f"coalesce(sum({row_bytes}), 0)"
    )
    return F.broadcast(materialized) if metrics["bytes"] <= max_bytes else materialized


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        raise TypeError(f"cannot measure the nested column {field.name}")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({quoted(field.name)}), 0)"
    return "8"
