"""Replay stored tables as streams to backfill a streaming job in bounded micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.clock import clock_seconds
from meterlake.sources.parquet import read_parquet
from meterlake.sources.storage import Folder
from meterlake.sources.workspace import create_workspace

_MAX_FILES_PER_BATCH = 10_000
_MIN_ROWS_PER_FILE = 10_000
_MAX_ROWS_PER_FILE = 1_000_000


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = _MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Stream all rows of a table, unchanged, in about ``num_batches`` micro-batches (more for very large tables).

    Each micro-batch consists of whole files. A table with enough files is read in place; otherwise it is first
    split into smaller files in scratch storage.
    """
    num_files = Folder(spark, path).count("*.parquet")
    if num_files < num_batches:
        df = read_parquet(spark, path, schema)
        row_count = df.count()
        rows_per_file = math.ceil(
            row_count / num_batches / _target_file_count(spark, row_count / num_batches)
        )
        path = create_workspace(spark, "replay")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, "append")
        num_files = Folder(spark, path).count("*.parquet")
    return watch_folder(
        spark,
        path,
        schema,
        min(math.ceil(num_files / num_batches), _MAX_FILES_PER_BATCH),
    )


def replay_in_order(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_column: str,
    num_batches: int = 3,
) -> DataFrame:
    """Like :func:`replay`, but micro-batches cover consecutive ranges of the non-null ``time_column``.

    Jobs with a watermark need this ordering because they drop late data.
    """
    df = read_parquet(spark, path, schema)
    seconds_expr = clock_seconds(time_column)
    start, end, row_count = df.selectExpr(
        f"min({seconds_expr})", f"max({seconds_expr})", "count(*)"
    ).first()
    batch_index_expr = (
        f"({seconds_expr} - {start}) * {num_batches} div {end - start + 1}"
        if row_count
        else "0"
    )
    files_per_batch = _target_file_count(spark, row_count / num_batches)
    staging_path = create_workspace(spark, "replay")
    for batch_index in range(num_batches):
        df.filter(f"{batch_index_expr} = {batch_index}").repartition(
            files_per_batch
        ).write.parquet(staging_path, "append")
    return watch_folder(spark, staging_path, schema, files_per_batch)


def _target_file_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of files per batch: one per core, adjusted to avoid very small or very large files."""
    parallelism = min(
        int(row_count // _MIN_ROWS_PER_FILE), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(row_count / _MAX_ROWS_PER_FILE))
