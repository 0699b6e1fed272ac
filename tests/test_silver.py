import math
from datetime import datetime, timedelta

import pytest

from meterlake.functions.rules import Period, TripRules
from meterlake.operators.audits import audit_cleaning_stages
from meterlake.operators.bronze import conform_to_schema, with_audit_columns
from meterlake.operators.silver import (
    clean_trips,
    get_rejected_trips,
    transform_to_silver,
    with_features,
)
from meterlake.schemas import DROPOFF, PICKUP, SILVER_SCHEMA, TRIP_SCHEMA
from tests.building import MONDAY_NOON, make_dataframe, trip, values

REJECTED_TRIPS = [
    (trip(fare_amount=0.0), "fare"),
    (trip(fare_amount=math.nan), "fare"),
    (trip(fare_amount=math.inf), "fare"),
    (trip(trip_distance=0.0), "distance"),
    (trip(trip_distance=500.0), "distance"),
    (trip(total_amount=0.0), "total"),
    (trip(total_amount=2000.0), "total"),
    (trip(passenger_count=None), "passengers"),
    (trip(seconds=0), "times"),
    (trip(**{PICKUP: None}), "times"),
    (trip(**{DROPOFF: None}), "times"),
    (trip(pulocationid=None), "zones"),
    (trip(dolocationid=None), "zones"),
    (trip(seconds=180 * 60), "duration"),
    (trip(MONDAY_NOON + timedelta(seconds=0.1), seconds=0.8), "duration"),
    (trip(seconds=3600, trip_distance=150.0), "speed"),
    (trip(seconds=1, fare_amount=None, passenger_count=9), "fare,passengers"),
    ({}, "fare,distance,total,passengers,times,zones"),
]
VALID_TRIPS = [
    trip(),
    trip(),
    trip(datetime(2009, 1, 1)),
    trip(tip_amount=-1.0, vendorid=None, payment_type=None),
    trip(seconds=180 * 60 - 1, passenger_count=8, total_amount=1999.99),
    trip(seconds=3600, trip_distance=149.99),
]


def feature(spark, column, rows):
    return values(with_features(make_dataframe(spark, rows)), column)


def test_every_row_is_either_valid_or_rejected_with_reasons(spark):
    trips_df = make_dataframe(spark, [row for row, _ in REJECTED_TRIPS] + VALID_TRIPS)
    assert [
        row.asDict()
        for row in transform_to_silver(trips_df).select(TRIP_SCHEMA.names).collect()
    ] == VALID_TRIPS
    assert values(get_rejected_trips(trips_df), "reasons") == [
        reasons for _, reasons in REJECTED_TRIPS
    ]
    assert tuple(audit_cleaning_stages(trips_df).first()) == (24, 9, 15, 62.5, 3, 6)


@pytest.mark.parametrize(
    "name, offered, kept",
    [
        ("fare_amount", [10.5, 25.0, 0.0, -5.0, 100.0], [10.5, 25.0, 100.0]),
        ("trip_distance", [0.5, 2.0, 600.0, -1.0, 10.0], [0.5, 2.0, 10.0]),
        ("passenger_count", [0, 1, 4, 8, 9, 3], [1, 4, 8, 3]),
    ],
)
def test_cleaning_filters_out_of_range_values(spark, name, offered, kept):
    assert (
        values(
            clean_trips(
                make_dataframe(spark, [trip(**{name: value}) for value in offered])
            ),
            name,
        )
        == kept
    )


def test_rules_accept_custom_limits_and_period(spark):
    rules = TripRules(max_minutes=10, period=Period.month(2024, 1))
    period_end = datetime(2024, 1, 31, 23, 59, 59, 999_999)
    trips_df = make_dataframe(
        spark,
        [trip(seconds=600), trip(period_end, 599), trip(datetime(2024, 2, 1), 599)],
    )
    assert values(transform_to_silver(trips_df, rules), PICKUP) == [period_end]
    assert values(get_rejected_trips(trips_df, rules), "reasons") == [
        "duration",
        "period",
    ]


def test_duration_truncates_timestamps_to_seconds(spark):
    second_boundary_trip = trip(MONDAY_NOON + timedelta(seconds=0.9), seconds=0.2)
    dst_transition_trip = trip(datetime(2024, 3, 10, 1, 50), seconds=80 * 60)
    rows = [
        trip(seconds=500),
        trip(seconds=-500),
        second_boundary_trip,
        dst_transition_trip,
        {},
    ]
    assert feature(spark, "trip_duration_minutes", rows) == [
        500 / 60,
        -500 / 60,
        1 / 60,
        80.0,
        None,
    ]


def test_speed_requires_positive_duration(spark):
    rows = [trip(seconds=seconds, trip_distance=10.0) for seconds in (1800, 0, -60)]
    rows += [trip(trip_distance=math.nan), trip(**{DROPOFF: None})]
    assert feature(spark, "speed_mph", rows) == [20.0, None, None, None, None]


def test_time_of_day(spark):
    rows = [trip(datetime(2024, 3, 10, hour)) for hour in range(24)] + [{}]
    expected = (
        ["night"] * 6
        + ["morning"] * 6
        + ["afternoon"] * 5
        + ["evening"] * 4
        + ["night"] * 4
    )
    assert feature(spark, "time_of_day", rows) == expected
    assert feature(spark, "pickup_hour", rows) == [*range(24), None]


def test_week_starts_on_sunday(spark):
    rows = [trip(datetime(2024, 1, day)) for day in range(7, 14)] + [{}]
    assert feature(spark, "pickup_day_of_week", rows) == [1, 2, 3, 4, 5, 6, 7, None]
    assert feature(spark, "is_weekend", rows) == [
        True,
        False,
        False,
        False,
        False,
        False,
        True,
        False,
    ]


def test_tip_percentage(spark):
    cases = [
        (2.0, 10.0, 20.0),
        (0.0, 15.0, 0.0),
        (5.0, 0.0, 0.0),
        (1.0, 3.0, 33.33),
        (-1.0, 32.0, -3.13),
    ]
    cases += [
        (None, 10.0, None),
        (math.nan, 10.0, None),
        (2.0, None, 0.0),
        (2.0, math.inf, 0.0),
    ]
    rows = [trip(tip_amount=tip, fare_amount=fare) for tip, fare, _ in cases]
    assert feature(spark, "tip_percentage", rows) == [
        expected for _, _, expected in cases
    ]


def test_fare_per_mile(spark):
    rows = [
        trip(fare_amount=9.0, trip_distance=miles)
        for miles in (8.0, 0.0, -1.0, math.inf, None)
    ]
    assert feature(spark, "fare_per_mile", rows) == [1.13, None, None, None, None]


def test_payment_labels(spark):
    rows = [trip(payment_type=code) for code in (1, 2, 3, 4, 0, 5, 6, 99, None)]
    expected = ["Credit Card", "Cash", "No Charge", "Dispute"] + ["Unknown"] * 5
    assert feature(spark, "payment_type_desc", rows) == expected


def test_silver_output_matches_declared_schema(spark):
    ingested_at = datetime(2024, 4, 1, 6)
    silver_df = transform_to_silver(
        with_audit_columns(make_dataframe(spark, [trip()]), "it's a batch", ingested_at)
    )
    assert silver_df.schema.simpleString() == SILVER_SCHEMA.simpleString()
    assert values(silver_df, "ingestion_timestamp", "source_file") == [
        (ingested_at, "it's a batch")
    ]


def test_conform_to_schema_matches_columns_by_name(spark):
    legacy_df = spark.sql(
        "SELECT 2.5D AS passenger_count, 2L AS VendorID, 4294967296 AS pulocationid, 7 AS extra, 1 AS gone"
    )
    conformed_df = conform_to_schema(legacy_df)
    assert conformed_df.schema.simpleString() == TRIP_SCHEMA.simpleString()
    assert {
        name: value for name, value in conformed_df.first().asDict().items() if value
    } == {"vendorid": 2, "extra": 7.0}
    with pytest.raises(TypeError, match="fare_amount"):
        conform_to_schema(spark.sql("SELECT '10' AS fare_amount"))
