"""Tests for daily deliveries and silver layer maintenance."""

import math
import re
from datetime import date, datetime

import pytest

from meterlake.operators.bronze import with_audit_columns
from meterlake.operators.gold import daily_summary, build_gold_tables
from meterlake.operators.silver import transform_to_silver
from meterlake.plans import maintenance
from meterlake.plans.layers import (
    read_gold,
    open_silver_layer,
    store_silver,
    open_versioned_silver,
)
from meterlake.schemas import DELIVERY_SCHEMA, PICKUP
from meterlake.sources.journal import Journal
from tests.building import (
    data_file_mtimes,
    make_delivery_record,
    make_dataframe,
    silver,
    trip,
    values,
)
from tests.comparing import assert_same_rows

OLD_TRIP = trip(extra=math.nan, airport_fee=None)
LATE_TRIP = trip(pulocationid=11, fare_amount=10.01)
APRIL_TRIP = trip(datetime(2024, 4, 1))
INVALID_TRIP = trip(passenger_count=0)
FIRST = [
    make_delivery_record(2, record)
    for record in (OLD_TRIP, APRIL_TRIP, APRIL_TRIP, INVALID_TRIP)
]
SECOND_DELIVERY = [
    make_delivery_record(3, record) for record in (APRIL_TRIP, INVALID_TRIP, LATE_TRIP)
]


def deliveries(spark, rows):
    return make_dataframe(spark, rows, DELIVERY_SCHEMA)


def bronze(spark, rows):
    return with_audit_columns(
        make_dataframe(spark, rows), "history", datetime(2024, 4, 1)
    )


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("versioned", [False, True])
def test_backfill_overwrites_one_partition_and_preserves_other_years(
    spark, tmp_path, versioned
):
    history_df = bronze(
        spark, [OLD_TRIP, trip(datetime(2009, 1, 2)), trip(datetime(2024, 2, 1))]
    )
    store_silver(history_df, str(tmp_path), versioned=versioned)
    layer = open_silver_layer(spark, str(tmp_path))
    feb_mtimes = {
        path: mtime
        for path, mtime in data_file_mtimes(tmp_path).items()
        if "pickup_month=2" in path.parts
    }
    deliveries_df = deliveries(
        spark,
        FIRST
        + SECOND_DELIVERY
        + [
            make_delivery_record(4, LATE_TRIP),
            make_delivery_record(4, trip(datetime(2009, 1, 3))),
        ],
    )
    results = []
    for _ in range(2):
        assert (
            maintenance.backfill_month(layer, history_df, deliveries_df, 2024, 1) == 3
        )
        results.append(layer.read().toArrow())
    assert_same_rows(*results)
    pickups = sorted(values(layer.read(), PICKUP))
    assert pickups == [
        datetime(2009, 1, 2),
        OLD_TRIP[PICKUP],
        LATE_TRIP[PICKUP],
        datetime(2024, 2, 1),
    ]
    assert feb_mtimes == {
        path: mtime
        for path, mtime in data_file_mtimes(tmp_path).items()
        if "pickup_month=2" in path.parts
    }


def test_compaction_merges_files_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    layer = open_versioned_silver(spark, str(tmp_path))
    for rows in ([OLD_TRIP, APRIL_TRIP], [OLD_TRIP], [LATE_TRIP], [LATE_TRIP]):
        layer.append(transform_to_silver(bronze(spark, rows)).coalesce(1))
    original_df = layer.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", stop)
        maintenance.compact_silver(layer)
    assert_same_rows(layer.read(), original_df)

    jan_stats = maintenance.get_partition_file_stats(layer)[1]
    for target_size, file_counts in (
        (jan_stats.size // 2 + 1, (4, 2)),
        (jan_stats.size, (2, 1)),
    ):
        assert sorted(
            map(tuple, maintenance.compact_silver(layer, target_size).collect())
        ) == [
            (1, 4, 54.0, OLD_TRIP[PICKUP], LATE_TRIP[PICKUP], *file_counts),
            (4, 1, 13.5, APRIL_TRIP[PICKUP], APRIL_TRIP[PICKUP], 1, 1),
        ]
        assert_same_rows(layer.read(), original_df)
    assert len(set(layer.read().inputFiles()) & set(original_df.inputFiles())) == 1
    maintenance.compact_silver(layer)
    assert [version.operation for version in layer.history()] == ["append"] * 4 + [
        "compact"
    ] * 2


def test_compaction_skips_files_at_target_size(spark, tmp_path):
    layer = open_versioned_silver(spark, str(tmp_path))
    layer.append(
        transform_to_silver(
            bronze(spark, [trip(tip_amount=n / 7) for n in range(2000)])
        ).coalesce(1)
    )
    (large_file,), target_size = (
        layer.read().inputFiles(),
        maintenance.get_partition_file_stats(layer)[1].size,
    )
    for _ in range(2):
        layer.append(transform_to_silver(bronze(spark, [LATE_TRIP])).coalesce(1))
    assert values(
        maintenance.compact_silver(layer, target_size),
        "trips",
        "files_before",
        "files_after",
    ) == [(2002, 3, 2)]
    assert large_file in layer.read().inputFiles()
