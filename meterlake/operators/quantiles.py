"""Exact ranks and quantiles without sorting a group's rows in one task.

Rows are first counted by value, which combines equal values before the shuffle. Cumulative counts over that
histogram give each value's rank range.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns
from meterlake.operators.combine import broadcast_if_small
from meterlake.sources.workspace import materialize

# Logarithmic buckets, each about 1.6% wide. Fewer than 100,000 buckets cover all positive doubles.
_LOG_BUCKET_EXPR = "floor(ln(value) * 64)"


def rank_values(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank a histogram of ``keys``, ``value`` and ``occurrences`` with low cardinality per group.

    Suitable for whole seconds or cents within the limits of a valid trip. Adds ``last_rank``, the highest
    ascending rank of the value, and ``group_rows``, the group's total row count.
    """
    partition_clause = _partition_by_clause(keys)
    return histogram.selectExpr(
        "*",
        f"sum(occurrences) OVER ({partition_clause} ORDER BY value ROWS UNBOUNDED PRECEDING) AS last_rank",
        f"sum(occurrences) OVER ({partition_clause} ORDER BY value"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_rows",
    )


def rank_values_in_bands(histogram: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank a histogram like :func:`rank_values`, supporting high-cardinality groups of positive values.

    Each logarithmic bucket is ranked independently, then offset by the row count of the lower buckets.
    """
    bucketed_df = materialize(histogram.selectExpr("*", f"{_LOG_BUCKET_EXPR} AS band"))
    bucket_counts_df = bucketed_df.groupBy(*keys, F.col("band").alias("value")).agg(
        *columns(occurrences="sum(occurrences)")
    )
    offsets_df = rank_values(bucket_counts_df, keys).selectExpr(
        *keys, "value AS band", "last_rank - occurrences AS rows_below", "group_rows"
    )
    local_rank_expr = f"sum(occurrences) OVER ({_partition_by_clause([*keys, 'band'])} ORDER BY value ROWS UNBOUNDED PRECEDING)"
    return bucketed_df.join(broadcast_if_small(offsets_df), [*keys, "band"]).selectExpr(
        *histogram.columns, f"rows_below + {local_rank_expr} AS last_rank", "group_rows"
    )


def quantile_expr(probability: Fraction) -> str:
    """Return a SQL aggregate that selects the value at rank ``ceil(probability * n)``, without interpolation."""
    return f"min(value) FILTER (WHERE last_rank * {probability.denominator} >= group_rows * {probability.numerator})"


def compute_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with its ``trips`` count and the named quantiles of an integer-valued expression."""
    histogram = df.groupBy(*keys, *columns(value=value_expr)).agg(
        *columns(occurrences="count(*)")
    )
    aggregates = columns(
        trips="sum(occurrences)",
        **{name: quantile_expr(p) for name, p in probabilities.items()},
    )
    return rank_values(histogram, keys).groupBy(*keys).agg(*aggregates)


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
