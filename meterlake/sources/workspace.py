"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession

from meterlake.functions.expressions import columns
from meterlake.sources.parquet import read_parquet, write_with_metrics
from meterlake.sources.storage import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    It may be left unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="meterlake-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).create_scratch(
        f"meterlake-{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, *columns(**aggregates)))
    return checkpointed_df, observation.get


def materialize_parquet_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize_with_metrics`, but backed by a Parquet table in scratch storage.

    A checkpoint inherits its plan's size estimate, which compounds across iterations. A Parquet table reports
    its actual size.
    """
    folder = create_workspace(rows.sparkSession, "step")
    metrics = write_with_metrics(rows, folder, aggregates)
    return read_parquet(rows.sparkSession, folder, rows.schema), metrics
