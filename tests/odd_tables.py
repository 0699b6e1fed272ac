"""Generate synthetic source tables with a high proportion of edge cases.

The data includes nulls in every column, non-finite numbers, boundary values, half-cent amounts, duplicates, and
timestamps near DST transitions, midnight and the Unix epoch. One zone and one billing trip are hot keys, each with a
third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from meterlake.schemas import (
    DELIVERY_SCHEMA,
    DROPOFF,
    MESSAGE_SCHEMA,
    PICKUP,
    REVISION_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from tests.building import make_delivery_record, make_revision, trip, write_file

_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2009, 2, 14, 8),
    datetime(2023, 12, 31, 23, 30),
    *(datetime(2024, 1, 8, 5, 30) + timedelta(weeks=week) for week in range(3)),
    datetime(2024, 2, 10, 16, 30),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 31, 23, 30),
    datetime(2024, 11, 3, 1),
]
_EDGE_CASE_AMOUNTS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.0,
    0.004,
    1.005,
    2.675,
]
_EDGE_CASE_VALUES = {
    "vendorid": [-1, 6],
    "passenger_count": [0, 8, 9],
    "trip_distance": [*_EDGE_CASE_AMOUNTS, 25.0, 499.99, 500.0],
    "ratecodeid": [2, 99],
    "store_and_fwd_flag": ["", " N", "y", "Ｎ", "N" * 5000],
    "pulocationid": [-5, 999, 2**31 - 1],
    "dolocationid": [-5, 0, 2**31 - 1],
    "payment_type": [0, 5, 6, 99],
    "fare_amount": [*_EDGE_CASE_AMOUNTS, 900.0],
    "extra": _EDGE_CASE_AMOUNTS,
    "tip_amount": [*_EDGE_CASE_AMOUNTS, 400.0],
    "total_amount": [*_EDGE_CASE_AMOUNTS, 1999.99, 2000.0],
}
_ZONES = [
    {
        "locationid": 1,
        "borough": "Île Nord",
        "zone_name": "Port",
        "service_zone": "Airport",
    },
    {
        "locationid": 2,
        "borough": "Île Nord",
        "zone_name": "St. Anne's, East",
        "service_zone": "Core",
    },
    {
        "locationid": 3,
        "borough": "Unknown",
        "zone_name": "Port",
        "service_zone": "airport",
    },
    {"locationid": 4, "borough": None, "zone_name": None, "service_zone": None},
    {"locationid": 5, "borough": "South ", "zone_name": None, "service_zone": "Outer"},
    {
        "locationid": 2**32 + 6,
        "borough": "South",
        "zone_name": "port",
        "service_zone": "Outer",
    },
]
_ARCHIVE_TYPES = {
    "vendorid": LongType(),
    "pulocationid": LongType(),
    "dolocationid": LongType(),
    "passenger_count": DoubleType(),
    "ratecodeid": DoubleType(),
}
ARCHIVE_SCHEMA = StructType(
    [
        StructField(f.name, _ARCHIVE_TYPES.get(f.name, f.dataType))
        for f in TRIP_SCHEMA
        if f.name != "airport_fee"
    ]
).add("meter_note", StringType())


def make_edge_case_trips(size: int, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    trips = []
    while len(trips) < size:
        record = _make_edge_case_trip(rng)
        trips += [record] * rng.choice([1] * 15 + [2, 6])
        if record["total_amount"] and rng.random() < 0.08:
            trips += [
                record | {"total_amount": -record["total_amount"], "payment_type": 4}
            ] * rng.choice([1, 1, 3])
    rng.shuffle(trips)
    return trips


def make_edge_case_revisions(size: int) -> list[dict]:
    rng = random.Random(1)
    revisions = []
    for revision_id, record in enumerate(make_edge_case_trips(size, seed=3)):
        trip_id = 0 if rng.random() < 1 / 3 else rng.randrange(size // 3)
        change_type = rng.choice(["new", "amend", "amend", "void", "VOID"])
        revisions += [
            make_revision(
                revision_id, trip_id, 12 + 90 * rng.randrange(20), change_type, **record
            )
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(revisions)
    return revisions


def make_edge_case_messages(size: int) -> list[dict]:
    rng = random.Random(2)
    messages = []
    for message_id, record in enumerate(make_edge_case_trips(size, seed=4)):
        fields = {
            name: value
            for name, value in record.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        payload = json.dumps(
            fields | {"device": {DROPOFF: 1}}, default=datetime.isoformat
        )
        # Deliberately malformed synthetic payloads.
        malformed = [
            None,
            " ",
            "[]",
            "{}",
            payload[:-9],
            json.dumps(fields | {"extra": "n/a"}, default=datetime.isoformat),
        ]
        published_at = (record[DROPOFF] or _TIMESTAMPS[3]) + timedelta(
            seconds=rng.choice([-5, 30, 7200, 7201, 10**6])
        )
        message = {
            "message_id": message_id,
            "published_at": published_at,
            "payload": rng.choice([payload] * 30 + malformed),
        }
        messages += [message] * rng.choice([1, 1, 1, 3])
    rng.shuffle(messages)
    return messages


def write_edge_case_tables(output_dir: Path, size: int) -> str:
    """Write all source tables, with about ``size`` raw trips, and return the output directory."""
    rng = random.Random(3)
    raw_trips = make_edge_case_trips(size)
    new_trips = make_edge_case_trips(size // 2, seed=1)
    incoming_trips = (
        new_trips
        + rng.sample(raw_trips, size // 10)
        + rng.sample(new_trips, size // 10)
    )
    deliveries = [
        make_delivery_record(rng.randrange(2, 6), record) for record in incoming_trips
    ]
    deliveries += [
        make_delivery_record(9, trip(datetime(2024, 4, 8, hour)))
        for hour in range(min(size, 10))
    ]
    archive_trips = [
        _to_archive_record(record, rng)
        for record in make_edge_case_trips(size // 2, seed=2)
    ]
    write_file(output_dir / "raw_trips.parquet", raw_trips)
    write_file(output_dir / "archive_trips.parquet", archive_trips, ARCHIVE_SCHEMA)
    write_file(output_dir / "trip_deliveries.parquet", deliveries, DELIVERY_SCHEMA)
    write_file(
        output_dir / "trip_revisions.parquet",
        make_edge_case_revisions(size // 2),
        REVISION_SCHEMA,
    )
    write_file(
        output_dir / "trip_messages.parquet",
        make_edge_case_messages(size // 3),
        MESSAGE_SCHEMA,
    )
    write_file(output_dir / "zone_lookup.parquet", _ZONES if size else [], ZONE_SCHEMA)
    return str(output_dir)


def _make_edge_case_trip(rng: random.Random) -> dict:
    pickup_time = rng.choice(_TIMESTAMPS) + timedelta(
        seconds=300 * rng.randrange(24) + rng.choice([0, 0, 0, 0.4, 1, 77])
    )
    duration_seconds = rng.choice(
        [-60, 0, 0.5, 10799, 10800]
        if rng.random() < 0.1
        else [300, 600, 777.7, 1800, 3600]
    )
    distance_miles = rng.randrange(1, 800) / 100
    fare = round(3 + 2.5 * distance_miles + duration_seconds / 150 + rng.random(), 1)
    record = trip(
        pickup_time,
        duration_seconds,
        vendorid=rng.choice([1, 2, 2]),
        pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
        dolocationid=rng.randrange(1, 9),
        payment_type=rng.choice([1, 1, 1, 2, 3, 4]),
        trip_distance=distance_miles,
        fare_amount=fare,
        tip_amount=rng.choice([0.0, 1.01, 2.0]),
        total_amount=round(fare + 3.5, 2),
    )
    for name in TRIP_COLUMNS:
        if rng.random() < 0.04:
            record[name] = rng.choice(
                [None, *_EDGE_CASE_VALUES.get(name, [record[name]])]
            )
    return record


def _to_archive_record(record: dict, rng: random.Random) -> dict:
    prior_year_timestamps = {
        name: record[name] - timedelta(days=365)
        for name in (PICKUP, DROPOFF)
        if record[name]
    }
    edge_cases = [
        {"passenger_count": 1.5},
        {"passenger_count": math.nan},
        {"ratecodeid": 1e30},
        {"pulocationid": 2**40},
    ]
    return record | prior_year_timestamps | rng.choice([{}] * 20 + edge_cases)
