"""Plain Parquet folders, which any engine can read."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.expressions import columns, is_in, quoted
from meterlake.session import UNSORTED_WRITE_CONF, default_settings, limit_split_size
from meterlake.sources.storage import Folder

# Commit log folder of a versioned table. Versioned tables are never overwritten as plain Parquet.
VERSIONS_FOLDER = "_versions"


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    merge_schemas: bool = False,
) -> DataFrame:
    """Read a Parquet file or folder.

    With an explicit schema, missing columns are null and incompatible types fail the read. Otherwise the
    schema is inferred from one footer, or from all of them with ``merge_schemas``.
    """
    reader = (
        spark.read.schema(schema)
        if schema
        else spark.read.option("mergeSchema", merge_schemas)
    )
    return reader.parquet(path)


@contextmanager
def _partitioned_write_settings(spark: SparkSession) -> Iterator[None]:
    """Limit per-task memory use during a partitioned write.

    A task keeps one file open per partition value and falls back to sorting above the session's writer limit.
    Either way it may hold all its rows, in write buffers or in the sort, so the input split size is capped.
    """
    with default_settings(spark, UNSORTED_WRITE_CONF), limit_split_size(spark):
        yield


def write_with_metrics(
    rows: DataFrame,
    path: str,
    aggregates: Mapping[str, str],
    partition_by: str | None = None,
    **options: str,
) -> dict[str, Any]:
    """Overwrite the table at ``path`` and return aggregate metrics computed during the write.

    Raises ``FileExistsError`` if the path contains anything other than such a table, so that a typo cannot destroy
    unrelated files. Rows are not shuffled by the partition column, so a skewed value is still written by all tasks.
    """
    data_glob = f"{partition_by}=*" if partition_by else "part-*"
    folder = Folder(rows.sparkSession, path)
    if folder.has(VERSIONS_FOLDER) or not folder.holds_only(f"{{{data_glob},_*,.*}}"):
        raise FileExistsError(
            f"{path} holds something other than an earlier copy of this table"
        )
    observation = Observation()
    writer = rows.observe(observation, *columns(**aggregates)).write.option(
        "partitionOverwriteMode", "static"
    )
    with (
        _partitioned_write_settings(rows.sparkSession)
        if partition_by
        else nullcontext()
    ):
        writer.options(**options).parquet(path, "overwrite", partition_by)
    return observation.get


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> int:
    """Overwrite the table at ``path`` and return the number of rows written."""
    return write_with_metrics(
        rows, path, {"rows": "count(*)"}, partition_by, **options
    )["rows"]


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class ParquetTable:
    """A partitioned Parquet folder with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def exists(self) -> bool:
        """Return True if the table has at least one partition."""
        return Folder(self.spark, self.path).count(f"{self.partition_by}=*") > 0

    def read(self) -> DataFrame:
        """Read the table, preserving the partition column's declared position and type."""
        return read_parquet(self.spark, self.path, self.schema).selectExpr(
            *map(quoted, self.schema.names)
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return write_parquet(rows, self.path, self.partition_by)

    def append(self, rows: DataFrame) -> None:
        """Append the rows as new files. A failure during the commit may leave a partial write."""
        with _partitioned_write_settings(rows.sparkSession):
            rows.write.parquet(self.path, "append", self.partition_by)

    def replace_partitions(self, rows: DataFrame, values: Collection) -> int:
        """Overwrite the partitions in ``values`` that have data in ``rows``, leaving all others unchanged."""
        filtered_df = rows.filter(is_in(self.partition_by, values))
        return write_parquet(
            filtered_df, self.path, self.partition_by, partitionOverwriteMode="dynamic"
        )
