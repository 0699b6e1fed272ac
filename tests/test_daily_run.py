"""Tests for the daily incremental refresh, which ingests deliveries without a full rebuild."""

from datetime import date, datetime
from itertools import count

import pytest

from meterlake.operators.gold import build_gold_tables
from meterlake.operators.silver import transform_to_silver
from meterlake.plans.daily import IncrementalRefresh
from meterlake.plans.layers import (
    Lake,
    open_bronze_layer,
    build_silver,
    ingest_bronze,
    read_gold,
)
from meterlake.schemas import DELIVERY_SCHEMA, PICKUP
from meterlake.sources.journal import Journal
from tests.building import make_delivery_record, trip, values, write_file
from tests.comparing import assert_same_rows

OLD = trip()
APRIL = trip(datetime(2024, 4, 1), vendorid=None)
UNDATED = trip() | {PICKUP: None}
INVALID_DELIVERY = [make_delivery_record(2, APRIL), make_delivery_record(2, UNDATED)]
VALID_DELIVERIES = [
    make_delivery_record(3, OLD),
    make_delivery_record(3, APRIL),
    make_delivery_record(3, APRIL),
    make_delivery_record(4, APRIL),
]

# Quarantined, redelivered, bronze, silver and gold row counts, followed by daily revenue and its rolling average.
EXPECTED_RECONCILIATION = {
    None: (1, 0, 0, 0, 0, None, None),
    date(2024, 1, 8): (0, 1, 2, 1, 1, 13.5, 13.5),
    date(2024, 4, 1): (1, 1, 2, 2, 2, 27.0, 20.25),
}


@pytest.fixture
def refresh(spark, tmp_path):
    refresh = IncrementalRefresh(spark, Lake(str(tmp_path / "lake")))
    refresh.start(
        write_file(tmp_path / "raw.parquet", [OLD, trip(seconds=0)]), "history"
    )
    return refresh


@pytest.fixture
def offered(tmp_path):
    return write_file(
        tmp_path / "deliveries.parquet",
        INVALID_DELIVERY + VALID_DELIVERIES,
        DELIVERY_SCHEMA,
    )


def account(refresh):
    return {row[0]: row[1:] for row in refresh.account().collect()}


def test_gold_matches_full_rebuild_after_bronze_reload(
    spark, tmp_path, refresh, offered
):
    reload_path = write_file(
        tmp_path / "reloaded.parquet", [OLD, OLD, trip(tip_amount=None), {}]
    )
    ingest_bronze(spark, reload_path, refresh.lake.bronze, "history")
    refresh.run(offered)
    expected_tables = build_gold_tables(
        transform_to_silver(open_bronze_layer(spark, refresh.lake.bronze).read())
    )
    for name, actual_df in read_gold(spark, refresh.lake.gold).items():
        assert_same_rows(actual_df, expected_tables[name])


def test_retries_after_each_commit_do_not_lose_or_duplicate_rows(
    refresh, offered, monkeypatch
):
    original_write = Journal.write
    write_counter = count()

    def fail_every_other_write(*args):
        if next(write_counter) % 2:
            raise InterruptedError
        original_write(*args)

    monkeypatch.setattr(Journal, "write", fail_every_other_write)
    for retries in count():
        try:
            refresh.run(offered)
            break
        except InterruptedError:
            assert retries < 10
    assert retries >= 5 and account(refresh) == EXPECTED_RECONCILIATION


def test_corrected_delivery_is_released_from_quarantine(tmp_path, refresh):
    assert refresh.run(
        write_file(tmp_path / "broken.parquet", INVALID_DELIVERY, DELIVERY_SCHEMA)
    ).held == ["2024-04-02"]
    corrected_path = write_file(
        tmp_path / "corrected.parquet", INVALID_DELIVERY[:1], DELIVERY_SCHEMA
    )
    assert refresh.run(corrected_path) == (["2024-04-02"], [], 1, 1)
    assert not any(
        quarantined_count for quarantined_count, *_ in account(refresh).values()
    )
