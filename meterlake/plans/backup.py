"""Backup and restore of an entire lake, including all table versions and metadata.

A backup contains every file in the lake at its relative path, plus a manifest listing them. The manifest is written
last, so the previous backup stays current if a run is interrupted. Back up only while no job is writing to the lake.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.layers import Lake
from meterlake.sources.files import copy_files, list_files
from meterlake.sources.storage import Folder, child
from meterlake.sources.versioned import VersionedTable
from meterlake.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

MANIFEST = "_backup_manifest"

# Spark data files are immutable and have a UUID in their name, so the name identifies the content.
_IS_DATA_FILE = "path RLIKE '(^|/)part-[^/]*[0-9a-f-]{36}[^/]*$'"


class CopyReport(NamedTuple):
    """Number of files copied and their total size in bytes."""

    files: int
    size: int


def back_up(spark: SparkSession, lake: Lake, backup_path: str) -> CopyReport:
    """Back up a lake to any storage URI, skipping data files that are already in the previous backup."""
    _require_disjoint_paths(spark, lake.root, backup_path)
    manifest = _get_manifest_table(spark, backup_path)
    files = list_files(spark, lake.root)
    if files.isEmpty():
        raise FileNotFoundError(f"{lake.root} holds nothing to back up")
    if not manifest.exists():
        if not Folder(spark, backup_path).holds_only(MANIFEST):
            raise FileExistsError(f"{backup_path} holds something other than a backup")
        manifest.replace(files.limit(0))
    files_to_copy = files.join(
        manifest.read().filter(_IS_DATA_FILE), ["path", "size"], "anti"
    )
    report = _copy_files(files_to_copy, lake.root, backup_path)
    manifest.replace(files)
    return report


def recover(spark: SparkSession, backup_path: str, lake: Lake) -> CopyReport:
    """Restore the latest complete backup to a new location or over the original lake.

    Fails if the target contains files that are not in the backup: recovery never deletes files, so they would mix
    with the restored tables. An interrupted recovery is safe to rerun.
    """
    _require_disjoint_paths(spark, lake.root, backup_path)
    manifest = _get_manifest_table(spark, backup_path)
    if not manifest.current().writes:
        raise FileNotFoundError(f"{backup_path} holds no finished backup")
    files = manifest.read()
    if extra_file := list_files(spark, lake.root).join(files, "path", "anti").first():
        raise FileExistsError(
            f"{lake.root} holds {extra_file.path}, which the backup lacks; recover to an empty place"
        )
    return _copy_files(files, backup_path, lake.root)


def _get_manifest_table(spark: SparkSession, backup_path: str) -> VersionedTable:
    return VersionedTable(spark, child(backup_path, MANIFEST))


def _copy_files(files: DataFrame, source: str, target: str) -> CopyReport:
    """Copy data files before metadata, so that no version record references a file that is not yet copied."""
    files, metrics = materialize_with_metrics(
        files, files="count(*)", size="coalesce(sum(size), 0)"
    )
    for file_filter in (_IS_DATA_FILE, f"NOT {_IS_DATA_FILE}"):
        copy_files(files.filter(file_filter), source, target)
    log.info(
        "%d files (%d bytes) copied from %s to %s",
        metrics["files"],
        metrics["size"],
        source,
        target,
    )
    return CopyReport(**metrics)


def _require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    shorter_uri, longer_uri = sorted(
        (child(Folder(spark, path).uri, "") for path in paths), key=len
    )
    if longer_uri.startswith(shorter_uri):
        raise ValueError(
            f"a lake and its backup must lie apart, but {shorter_uri} holds {longer_uri}"
        )
