"""Versioned Parquet tables with atomic commits.

Spark writes each change to its own folder, ``_data/write_id=<id>``. The change is committed when a numbered
record in ``_versions`` references that folder. A job that fails before committing leaves orphan files that
readers never see. Nothing is overwritten or deleted, so every version stays readable. A table supports only
one writer at a time.

The underscore prefix hides the files from plain Parquet readers, which would otherwise union all versions.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.expressions import is_in, quoted
from meterlake.sources.journal import Journal
from meterlake.sources.parquet import VERSIONS_FOLDER, write_with_metrics
from meterlake.sources.storage import Folder, child

WRITE_ID_COLUMN = "write_id"

_DATA_FOLDER = "_data"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark's partition folder name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RowCountError(RuntimeError):
    """Staged files did not contain the expected number of rows and were not committed."""


@dataclass(frozen=True)
class WriteMetadata:
    """Metadata for one write: its row count, active partitions and the min/max of the range column."""

    write_id: str
    rows: int
    partitions: Sequence[str] | None = None
    low: int | None = None
    high: int | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the state before the first write.

    ``marks`` holds the writer's progress markers, such as the deliveries loaded. They are committed
    atomically with the data, so a restarted job knows exactly where to resume.
    """

    number: int = 0
    operation: str = ""
    committed_at: str = ""
    schema: Mapping[str, Any] = field(default_factory=dict)
    writes: Sequence[WriteMetadata] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table with numbered versions.

    ``partition_by`` names an integer or date column. ``range_column`` names a non-null integer column whose
    min/max is recorded for each write, so that lookups can skip writes outside the requested range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        range_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.range_column = range_column
        self._journal = Journal(spark, child(path, VERSIONS_FOLDER))

    def exists(self) -> bool:
        return len(self._journal) > 0

    def version(self, number: int) -> Version:
        if not 1 <= number <= len(self._journal):
            raise LookupError(f"{self.path} has no version {number}")
        return _parse_version(self._journal.read(number))

    def current(self) -> Version:
        number = len(self._journal)
        return _parse_version(self._journal.read(number)) if number else Version()

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [_parse_version(record) for record in self._journal]

    def read(
        self, number: int | None = None, between: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. ``between`` gives inclusive bounds on the range column."""
        return self.scan(
            self.current() if number is None else self.version(number), between
        ).drop(WRITE_ID_COLUMN)

    def scan(
        self, version: Version, between: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read a version including the ``write_id`` column, which sorts in write order."""
        if between:
            low, high = between
            overlapping = [
                w
                for w in version.writes
                if w.low is None or (w.low <= high and low <= w.high)
            ]
            df = self._open(replace(version, writes=overlapping)).filter(
                f"{self.range_column} BETWEEN {low} AND {high}"
            )
        else:
            df = self._open(version)
        return df.selectExpr(
            *map(quoted, StructType.fromJson(version.schema).names), WRITE_ID_COLUMN
        )

    def count(self) -> int:
        """Return the current row count from metadata, scanning only writes with superseded partitions."""
        version = self.current()
        metadata_count, writes_to_scan = 0, []
        for write in version.writes:
            if self._is_whole(write):
                metadata_count += write.rows
            else:
                writes_to_scan.append(write)
        return metadata_count + (
            self._open(replace(version, writes=writes_to_scan)).count()
            if writes_to_scan
            else 0
        )

    def files(self) -> DataFrame:
        """List each current data file's ``write_id``, partition, ``path`` and ``size`` in bytes, without opening it."""
        version = self.current()
        partition_columns = (
            [WRITE_ID_COLUMN, self.partition_by]
            if self.partition_by
            else [WRITE_ID_COLUMN]
        )
        if not version.writes:
            return self._open(version).selectExpr(
                *partition_columns, "'' AS path", "0L AS size"
            )
        schema = f"{_BINARY_FILE_SCHEMA}, {self._open(version).select(*partition_columns).schema.toDDL()}"
        folders = [
            folder for write in version.writes for folder in self._folders(write)
        ]
        files_df = self.spark.read.load(
            folders, "binaryFile", schema, basePath=child(self.path, _DATA_FOLDER)
        )
        return files_df.selectExpr(*partition_columns, "path", "length AS size")

    def replace(self, df: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Commit a version that replaces all rows and progress markers. Returns the number of rows written."""
        base = self.current()
        staged = self.stage(df, base)
        return self.commit(staged, "load", kept=(), marks=marks or {})

    def append(
        self,
        df: DataFrame,
        marks: Mapping[str, Any] | None = None,
        expected_rows: int | None = None,
    ) -> int:
        """Commit a version that appends rows and merges progress markers. Returns the number of rows written."""
        base = self.current()
        staged = self.stage(self._same_columns(df, base), base, expected_rows)
        return self.commit(
            staged, "append", base.writes, {**base.marks, **(marks or {})}
        )

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection,
        marks: Mapping[str, Any] | None = None,
        operation: str = "rewrite",
        expected_rows: int | None = None,
    ) -> int:
        """Overwrite the given partitions with the matching rows of ``df``. Returns the number of rows written."""
        base = self.current()
        filtered_df = self._same_columns(df, base).filter(
            is_in(self.partition_by, values)
        )
        staged = self.stage(filtered_df, base, expected_rows)
        replaced_partitions = set(map(str, values))
        retained = [
            replace(w, partitions=sorted(set(w.partitions) - replaced_partitions))
            for w in base.writes
        ]
        return self.commit(
            staged,
            operation,
            [w for w in retained if w.partitions],
            {**base.marks, **(marks or {})},
        )

    def rearrange(
        self,
        file_groups: Collection[tuple[str, Any]],
        layout_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Commit a version that rewrites the given (write ID, partition) pairs to new files using ``layout_fn``."""
        base = self.current()
        selected_groups = {(write_id, str(value)) for write_id, value in file_groups}
        to_rewrite, retained = [], []
        for write in base.writes:
            selected = {
                value
                for value in write.partitions
                if (write.write_id, value) in selected_groups
            }
            for writes, values in (
                (to_rewrite, selected),
                (retained, set(write.partitions) - selected),
            ):
                if values:
                    writes.append(replace(write, partitions=sorted(values)))
        df = self.scan(replace(base, writes=to_rewrite)).drop(WRITE_ID_COLUMN)
        self.commit(
            self.stage(layout_fn(df), base, df.count()), "compact", retained, base.marks
        )

    def merge_small_writes(
        self, max_writes: int = 16, small_rows: int = 1_000_000
    ) -> None:
        """Compact the latest consecutive small writes into one if there are more than ``max_writes`` of them.

        This keeps the file count and version metadata from growing with every append to a frequently written table.
        """
        writes = self.current().writes
        num_small_writes = len(
            list(takewhile(lambda write: write.rows < small_rows, reversed(writes)))
        )
        if num_small_writes > max_writes:
            self.fold(
                len(writes) - num_small_writes,
                lambda version: self.scan(version).drop(WRITE_ID_COLUMN),
            )

    def fold(self, start: int, merge_fn: Callable[[Version], DataFrame]) -> None:
        """Commit a version that compacts the writes from index ``start`` onward into one using ``merge_fn``."""
        base = self.current()
        staged = self.stage(merge_fn(replace(base, writes=base.writes[start:])), base)
        self.commit(staged, "compact", base.writes[:start], base.marks)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List older write folders that the latest versions don't reference, for a retention job to expire."""
        latest = len(self._journal)
        retained = range(max(latest - max(keep_versions, 1), 0) + 1, latest + 1)
        referenced = {
            self._folder(write.write_id)
            for number in retained
            for write in self.version(number).writes
        }
        data_folder = Folder(self.spark, child(self.path, _DATA_FOLDER))
        in_progress_prefix = self._folder(f"{latest + 1:010d}")
        return sorted(
            path
            for path in data_folder.paths()
            if path < in_progress_prefix and path not in referenced
        )

    def rollback(self, number: int) -> None:
        """Commit a version that restores an earlier version's rows and progress markers. No data is copied."""
        self._record(
            replace(self.version(number), number=len(self._journal) + 1), "rollback"
        )

    def stage(
        self, df: DataFrame, base: Version, expected_rows: int | None = None
    ) -> Version:
        """Stage data files for the version after ``base``. Readers don't see them until :meth:`commit`.

        With ``expected_rows``, the new files are read back and counted. A mismatch raises :class:`RowCountError`.
        """
        if not base.number and not Folder(self.spark, self.path).holds_only(
            f"{{{_DATA_FOLDER},{VERSIONS_FOLDER}}}"
        ):
            raise FileExistsError(
                f"{self.path} holds something other than a table with versions"
            )
        write_id = f"{base.number + 1:010d}-{uuid4().hex[:12]}"
        aggregates = {"rows": "count(*)"}
        if self.partition_by:
            aggregates["partitions"] = (
                f"collect_set(coalesce(string({self.partition_by}), '{_NULL_PARTITION}'))"
            )
        if self.range_column:
            aggregates.update(
                low=f"min({self.range_column})", high=f"max({self.range_column})"
            )
        metadata = WriteMetadata(
            write_id,
            **write_with_metrics(
                df, self._folder(write_id), aggregates, self.partition_by
            ),
        )
        staged = Version(
            base.number + 1, schema=df.schema.jsonValue(), writes=[metadata]
        )
        if (
            expected_rows is not None
            and (actual_rows := self.scan(staged).count()) != expected_rows
        ):
            raise RowCountError(
                f"{self.path}: the new files hold {actual_rows} rows instead of {expected_rows}"
            )
        return staged

    def commit(
        self,
        staged: Version,
        operation: str,
        kept: Sequence[WriteMetadata],
        marks: Mapping[str, Any],
    ) -> int:
        """Commit the staged writes along with the earlier writes in ``kept``. Returns the number of rows added."""
        new_writes = [write for write in staged.writes if write.rows]
        self._record(
            replace(staged, writes=[*kept, *new_writes], marks=marks), operation
        )
        return sum(write.rows for write in new_writes)

    def _open(self, version: Version) -> DataFrame:
        if not version.schema:
            raise LookupError(f"{self.path} has not been written yet")
        reader = self.spark.read.schema(
            StructType.fromJson(version.schema).add(WRITE_ID_COLUMN, "string")
        )
        folders = [
            folder for write in version.writes for folder in self._folders(write)
        ]
        return reader.option("basePath", child(self.path, _DATA_FOLDER)).parquet(
            *folders
        )

    def _record(self, version: Version, operation: str) -> None:
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        self._journal.write(
            version.number,
            asdict(replace(version, operation=operation, committed_at=now)),
        )

    def _same_columns(self, df: DataFrame, version: Version) -> DataFrame:
        if not version.schema:
            return df
        expected_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(version.schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.selectExpr(*map(quoted, expected_dtypes))

    def _is_whole(self, write: WriteMetadata) -> bool:
        """Return True if all of the write's partitions are still active, so its recorded row count is valid."""
        if write.partitions is None:
            return True
        return Folder(self.spark, self._folder(write.write_id)).count(
            f"{self.partition_by}=*"
        ) == len(write.partitions)

    def _folder(self, write_id: str) -> str:
        return child(self.path, _DATA_FOLDER, f"{WRITE_ID_COLUMN}={write_id}")

    def _folders(self, write: WriteMetadata) -> list[str]:
        folder = self._folder(write.write_id)
        if write.partitions is None:
            return [folder]
        return [
            child(folder, f"{self.partition_by}={value}") for value in write.partitions
        ]


def _parse_version(record: dict[str, Any]) -> Version:
    return Version(
        **{**record, "writes": [WriteMetadata(**write) for write in record["writes"]]}
    )
