"""Data profiling: column types, row and null counts, and summary statistics."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal, quoted
from meterlake.functions.numeric import finite

TRIP_MEASURES = (
    "fare_amount",
    "trip_distance",
    "passenger_count",
    "tip_amount",
    "total_amount",
)

# Each statistic's aggregate function and result type.
_STATISTICS = {
    "value_count": ("count", "bigint"),
    "mean_value": ("avg", "double"),
    "stddev_value": ("stddev_samp", "double"),
    "min_value": ("min", "double"),
    "max_value": ("max", "double"),
}


def profile_columns(
    df: DataFrame, measures: Collection[str] = TRIP_MEASURES
) -> DataFrame:
    """Return one row per column with its data type and null count, computed in a single scan.

    Columns listed in ``measures`` (case-insensitive) also get summary statistics over their finite values. NaN is
    neither null nor finite, so it is included in ``row_count`` but not in ``null_count`` or ``value_count``.
    """
    measure_names = {name.lower() for name in measures}
    aggregates = {"all_rows": "count(*)"}
    rows = []
    for position, field in enumerate(df.schema, start=1):
        quoted_name = quoted(field.name)
        aggregates[f"present_{position}"] = f"count({quoted_name})"
        row = {
            "column_name": literal(field.name),
            "column_no": literal(position),
            "data_type": literal(field.dataType.simpleString()),
            "row_count": "all_rows",
            "null_count": f"all_rows - present_{position}",
        }
        for stat_name, (agg_function, result_type) in _STATISTICS.items():
            if field.name.lower() in measure_names:
                row[stat_name] = f"{stat_name}_{position}"
                aggregates[row[stat_name]] = (
                    f"{agg_function}({finite(f'double({quoted_name})')})"
                )
            else:
                row[stat_name] = f"CAST(NULL AS {result_type})"
        rows.append(row)
    return df.agg(*columns(**aggregates)).selectExpr(explode_rows(rows))
