"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import default_settings
from meterlake.sources import workspace

# Materialising a table truncates its lineage, so upstream shuffle files can be cleaned up once it is written.
_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Identify a row by a hash of all its columns, because ids may be null or duplicated.
ROW_KEY = "unhex(md5(to_json(struct(*))))"


def store_and_measure(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict]:
    """Materialise the rows to the cluster's shared storage and compute aggregate metrics in the same pass."""
    with default_settings(rows.sparkSession, _STORE_SETTINGS):
        return workspace.materialize_parquet_with_metrics(rows, **aggregates)


def store(rows: DataFrame) -> DataFrame:
    """Materialise the rows to the cluster's shared storage, where they survive executor loss."""
    return store_and_measure(rows, rows="count(*)")[0]


def fetch_rows(table: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Join ``lookup_keys`` to ``table`` on ``row_key``, adding the matching row as the struct column ``row``.

    The table is deduplicated before the shuffle, so any number of identical rows shuffles as one row per task.
    """
    keyed = table.selectExpr(
        f"{ROW_KEY} AS row_key", "struct(*) AS row"
    ).dropDuplicates(["row_key"])
    return lookup_keys.join(keyed, "row_key")


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on the shared ``keys`` columns using null-safe equality."""
    right_keys = {key: f"{key}_of_right" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, "left").drop(
        *right_keys.values()
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    value_expr: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with the inclusive running total of ``value_expr`` for each ``within`` group.

    Rows are range-partitioned, summed within each partition, and offset by the total of the preceding partitions.
    This spreads large groups over many tasks. Only the group that continues from an earlier partition needs an
    offset, so the broadcast table has at most one row per partition.
    """
    ranged = store(
        rows.repartitionByRange(*within, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    keys = ["range_no", *within]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged.groupBy(*keys)
        .agg(F.sum(F.expr(value_expr)).alias("subtotal"))
        .select(*keys, F.sum("subtotal").over(offset_window).alias("carried"))
        .filter("carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(F.expr(value_expr)).over(running_window) + F.expr(
        "coalesce(carried, 0)"
    )
    return (
        left_join_null_safe(ranged, F.broadcast(offsets), keys)
        .withColumn(name, total)
        .drop("range_no", "carried")
    )
