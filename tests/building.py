"""Helpers for building small test datasets."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.operators.silver import transform_to_silver
from meterlake.schemas import DROPOFF, PICKUP, TRIP_SCHEMA

MONDAY_NOON = datetime(2024, 1, 8, 12)


def trip(at: datetime = MONDAY_NOON, seconds: float = 600, **changes) -> dict:
    """Build a valid trip record with optional column overrides."""
    return {
        "vendorid": 1,
        PICKUP: at,
        DROPOFF: at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
    } | changes


def make_delivery_record(day: int, record: dict) -> dict:
    """Return the record with a delivery date on the given day of April 2024."""
    return {"delivery_date": date(2024, 4, day)} | record


def make_revision(
    revision_id: int, trip_id: int, hours: float, change_type: str = "amend", **changes
) -> dict:
    """Build a revision record that takes effect ``hours`` after ``MONDAY_NOON``."""
    revision = {
        "revision_id": revision_id,
        "trip_id": trip_id,
        "revised_at": MONDAY_NOON + timedelta(hours=hours),
    }
    return (
        revision
        | {"change_type": change_type}
        | ({} if change_type == "void" else trip(**changes))
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def silver(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return transform_to_silver(make_dataframe(spark, rows))


def write_file(
    path: Path, rows: Iterable[dict], schema: StructType = TRIP_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def values(df: DataFrame, *column_names: str) -> list:
    """Collect one column as a list, or several as a list of tuples, preserving row order."""
    rows = [tuple(row) for row in df.select(*column_names).collect()]
    return rows if len(column_names) > 1 else [value for (value,) in rows]


def data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}
