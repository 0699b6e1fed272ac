"""Distributed listing and byte-for-byte copying of folders.

Spark's readers skip names that start with an underscore or a dot, and its writers generate their own file names, so
these tasks use Arrow file systems (shared disks, HDFS, S3, GCS and Azure) with the executors' own credentials.
"""

import posixpath
import re
import shutil
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.storage import Folder
from meterlake.sources.workspace import materialize

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders down to this depth, that of a versioned table's write folders, are distributed across tasks.
_PARALLEL_LISTING_DEPTH = 3
_BUFFER_BYTES = 8 * 1024 * 1024
_TEMP_FILE_PREFIX = ".draft-"
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``path`` and the ``size`` of every file in a folder.

    Includes hidden files but skips temp files from incomplete writes. A missing folder gives an empty listing.
    """
    root_uri = Folder(spark, folder).uri
    entries_df = spark.sql("SELECT '' AS path, bigint(NULL) AS size")
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        input_df = (
            entries_df.repartition(spark.sparkContext.defaultParallelism)
            if depth > 1
            else entries_df
        )
        entries_df = input_df.mapInArrow(
            partial(_expand_folders, root_uri, depth == _PARALLEL_LISTING_DEPTH),
            "path string, size long",
        )
    return materialize(entries_df.filter("size IS NOT NULL"))


def copy_files(files_df: DataFrame, source: str, target: str) -> None:
    """Copy the listed files to the same relative paths under ``target``.

    Each copy is atomic, so tasks are safe to retry. Fails if a file's size differs from the listing.
    """
    spark = files_df.sparkSession
    copy_batches = partial(
        _copy_file_batches, Folder(spark, source).uri, Folder(spark, target).uri
    )
    repartitioned_df = files_df.select("path", "size").repartition(
        spark.sparkContext.defaultParallelism
    )
    repartitioned_df.mapInArrow(copy_batches, repartitioned_df.schema).write.save(
        format="noop", mode="append"
    )


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))


def _expand_folders(
    address: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry, identified by a null size, with its contents."""
    filesystem, root = _resolve_filesystem(address)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid()).cast(_LISTING_SCHEMA)
        for folder in batch["path"].filter(batch["size"].is_null()).to_pylist():
            selector = fs.FileSelector(
                f"{root}/{folder}".rstrip("/"),
                allow_not_found=True,
                recursive=recursive,
            )
            entries = [
                {"path": posixpath.relpath(entry.path, root), "size": entry.size}
                for entry in filesystem.get_file_info(selector)
                if _TEMP_FILE_PREFIX not in entry.base_name
            ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _copy_file_batches(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_root), (target_fs, target_root) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    for batch in batches:
        for file in batch.to_pylist():
            folder, name = posixpath.split(f"{target_root}/{file['path']}")
            temp_path = f"{folder}/{_TEMP_FILE_PREFIX}{uuid4().hex}"
            target_fs.create_dir(folder)
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{file['path']}", compression=None
                ) as reader,
                target_fs.open_output_stream(temp_path, compression=None) as writer,
            ):
                shutil.copyfileobj(reader, writer, _BUFFER_BYTES)
                size = writer.tell()
            if size != file["size"]:
                raise OSError(
                    f"{source}/{file['path']} has {size} bytes instead of {file['size']}"
                )
            target_fs.move(temp_path, f"{folder}/{name}")
        yield batch
