"""Tables that support upserts and deletes by key."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.combine import MAX_BROADCAST_KEYS
from meterlake.sources.versioned import WRITE_ID_COLUMN, Version, VersionedTable

DELETED_COLUMN = "is_deleted"


class KeyedTable:
    """A merge-on-read table with one row per key. Write cost scales with the change, not the table size.

    An upsert writes only the changed rows. Reads select the latest row per key, ordering by ``newest_by`` and
    breaking ties by write order. Deletes are stored as tombstones, so an older row that arrives late cannot
    restore a deleted key. Once there are more than ``max_writes`` writes, the recent ones are compacted into
    one, which bounds the number of rows scanned per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        range_column: str | None = None,
        max_writes: int = 16,
    ) -> None:
        if range_column is not None and range_column not in keys:
            raise ValueError("the range column must be part of the key")
        self.keys = keys
        self.newest_by = newest_by
        self.max_writes = max_writes
        self.versions = VersionedTable(spark, path, range_column=range_column)

    def exists(self) -> bool:
        return self.versions.exists()

    @property
    def marks(self) -> Mapping[str, Any]:
        """Progress markers recorded by writers for the input processed so far."""
        return self.versions.current().marks

    def read(
        self,
        between: tuple[int, int] | None = None,
        sift: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows. ``between`` gives inclusive bounds on the range column.

        ``sift`` filters the stored rows before the shuffle. If it keeps a row, it must also keep all newer rows
        for that key.
        """
        version = self.versions.current()
        df = (
            self._ranked(sift(self.versions.scan(version, between)))
            if sift
            else self._newest(version, between)
        )
        return df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)

    def replace(self, df: DataFrame, marks: Mapping[str, Any] | None = None) -> int:
        """Overwrite the table and its progress markers. Expects one row per key and returns the number written."""
        return self.versions.replace(_with_deletion_flag(df), marks)

    def upsert(
        self, changes_df: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> int:
        """Atomically apply changes, one per key. A row with ``is_deleted`` set to true deletes its key."""
        rows_written = self.versions.append(_with_deletion_flag(changes_df), marks)
        version = self.versions.current()
        if len(version.writes) > self.max_writes:
            self.versions.fold(_find_compaction_start(version), self._newest)
        return rows_written

    def compact(self) -> None:
        """Compact all writes into one, so that reads need no deduplication."""
        if len(self.versions.current().writes) > 1:
            self.versions.fold(0, self._newest)

    def _newest(
        self, version: Version, between: tuple[int, int] | None = None
    ) -> DataFrame:
        """Return the latest row per key. If the delta writes are small, only the changed keys are shuffled."""
        df = self.versions.scan(version, between)
        key = self.versions.range_column
        delta = replace(version, writes=version.writes[1:])
        if not delta.writes:
            return df.drop(WRITE_ID_COLUMN)
        if (
            key is None
            or sum(write.rows for write in delta.writes) > MAX_BROADCAST_KEYS
        ):
            return self._ranked(df)
        delta_keys_df = F.broadcast(
            self.versions.scan(delta, between).selectExpr(f"{key} AS _touched")
        )
        unchanged_df, changed_df = (
            df.join(delta_keys_df, F.expr(f"{key} = _touched"), how)
            for how in ("anti", "semi")
        )
        return unchanged_df.drop(WRITE_ID_COLUMN).union(self._ranked(changed_df))

    def _ranked(self, df: DataFrame) -> DataFrame:
        order_by = ", ".join(
            f"{name} DESC" for name in (*self.newest_by, WRITE_ID_COLUMN)
        )
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {order_by})"
        return (
            df.selectExpr("*", f"{row_number_expr} AS _age")
            .filter("_age = 1")
            .drop("_age", WRITE_ID_COLUMN)
        )


def _with_deletion_flag(df: DataFrame) -> DataFrame:
    return (
        df
        if DELETED_COLUMN in df.columns
        else df.selectExpr("*", f"false AS {DELETED_COLUMN}")
    )


def _find_compaction_start(version: Version) -> int:
    """Return the index of the first write to compact.

    Searches backwards, stopping short of a write that is larger than all later writes combined.
    """
    row_counts = [write.rows for write in version.writes]
    start = len(row_counts) - 2
    while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
        start -= 1
    return start
