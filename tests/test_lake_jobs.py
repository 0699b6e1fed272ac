"""Tests for the jobs that build, validate and copy the lake layers."""

import logging
from datetime import datetime
from pathlib import Path

import pytest
from meterlake.operators.marts import build_revenue_trends
from meterlake.plans import layers
from meterlake.plans.layers import Lake
from meterlake.queries.lake import lake_publish_and_restore
from meterlake.schemas import GOLD_SCHEMAS
from meterlake.sources.parquet import read_parquet
from meterlake.sources.tables import read_table
from tests.building import trip, values, write_file

RAW_TRIPS = [
    trip(),
    trip(datetime(2024, 2, 3, 22), vendorid=2, tip_amount=50.0),
    trip(vendorid=None, fare_amount=-1.0),
    trip(seconds=1),
]


def build(spark, base_dir):
    lake = Lake(str(base_dir / "lake"))
    return lake, [
        layers.ingest_bronze(
            spark, write_file(base_dir / "raw.parquet", RAW_TRIPS), lake.bronze, "first"
        ),
        layers.build_silver(spark, lake.bronze, lake.silver),
        layers.build_gold(spark, lake.silver, lake.gold),
    ]


def list_subfolders(path):
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return build(spark, tmp_path_factory.mktemp("built"))[0]


def test_jobs_report_row_counts_and_overwrite_on_rerun(spark, tmp_path):
    for _ in range(2):
        lake, (bronze_count, cleaning_stats, gold_counts) = build(spark, tmp_path)
        assert (bronze_count, cleaning_stats, cleaning_stats.removed_pct) == (
            4,
            (4, 3, 2),
            25.0,
        )
        assert gold_counts == {
            "hourly_stats": 2,
            "location_stats": 1,
            "payment_stats": 2,
            "daily_summary": 2,
        }
    assert {
        name: df.count() for name, df in layers.read_gold(spark, lake.gold).items()
    } == gold_counts
    audit_rows = values(
        layers.open_bronze_layer(spark, lake.bronze).read(),
        "source_file",
        "ingestion_timestamp",
    )
    assert (
        len(audit_rows) == 4 and len(set(audit_rows)) == 1 and None not in audit_rows[0]
    )


def test_layer_layout_is_compatible_with_external_readers(spark, lake):
    assert list_subfolders(lake.bronze) == [
        "vendorid=1",
        "vendorid=2",
        "vendorid=__HIVE_DEFAULT_PARTITION__",
    ]
    assert list_subfolders(lake.silver) == ["pickup_month=1", "pickup_month=2"]
    assert list_subfolders(lake.gold) == sorted(GOLD_SCHEMAS)
    assert sorted(values(spark.read.parquet(lake.silver), "pickup_month")) == [1, 2]
