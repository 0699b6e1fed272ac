"""Test the interval, as-of and neighbour operators against brute-force pairwise implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from meterlake.operators import fleet
from meterlake.schemas import DROPOFF, PICKUP
from tests.building import silver, trip

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def records():
    """Generate trips around two midnights (one the Unix epoch) with many ties and gaps exactly at the thresholds."""
    rng = random.Random(0)
    return [
        trip(
            midnight
            + timedelta(
                seconds=300 * rng.randrange(-30, 30) + rng.choice([0, 0, 0.7, 1, -1])
            ),
            rng.choice([300, 301, 3600, 10_700]),
            pulocationid=rng.choice([1, 1, 2, 3]),
            dolocationid=rng.choice([1, 2, 3, 4]),
        )
        for midnight in (datetime(1970, 1, 1), datetime(2024, 3, 10))
        for _ in range(120)
    ]


@pytest.fixture(scope="module")
def rides(records):
    return [
        (
            r[PICKUP].replace(microsecond=0),
            r[DROPOFF].replace(microsecond=0),
            r["pulocationid"],
            r["dolocationid"],
        )
        for r in records
    ]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_concurrent_trips_match_brute_force(spark, records, rides):
    expected = []
    for hour in sorted(
        {
            start.replace(minute=0, second=0) + offset * HOUR
            for start, *_ in rides
            for offset in range(4)
        }
    ):
        overlaps = [
            (max(s, hour), min(e, hour + HOUR))
            for s, e, *_ in rides
            if s < hour + HOUR and e > hour
        ]
        if overlaps:
            peak = max(
                sum(s <= instant < e for s, e in overlaps) for instant, _ in overlaps
            )
            expected.append(
                (hour, len(overlaps), sum((e - s).seconds for s, e in overlaps), peak)
            )
    assert rows(fleet.count_concurrent_trips(silver(spark, records))) == expected


@pytest.mark.parametrize("limit", [300, 3600, 200_000])
def test_next_pickup_wait_matches_brute_force(spark, records, rides, limit):
    waits_by_zone_hour = defaultdict(list)
    for _, end, _, zone in rides:
        gaps = [
            (start - end).total_seconds()
            for start, _, origin, _ in rides
            if origin == zone and start > end
        ]
        waits_by_zone_hour[zone, end.hour].append(min(gaps, default=limit + 1))
    expected = []
    for key, waits in sorted(waits_by_zone_hour.items()):
        matched_waits = [wait for wait in waits if wait <= limit]
        mean = sum(matched_waits) / len(matched_waits) if matched_waits else None
        expected.append(
            (
                *key,
                len(waits),
                len(matched_waits),
                mean,
                max(matched_waits, default=None),
            )
        )
    assert (
        rows(fleet.compute_next_pickup_wait(silver(spark, records), limit)) == expected
    )


@pytest.mark.parametrize("gap", [0, 300, 200_000])
def test_poolable_trips_match_brute_force(spark, records, rides, gap):
    match_counts = defaultdict(list)
    for start, _, *route in rides:
        num_matches = sum(
            other == route and abs((time - start).total_seconds()) <= gap
            for time, _, *other in rides
        )
        match_counts[route[0]].append(num_matches - 1)
    expected = [
        (zone, len(counts), sum(map(bool, counts)), sum(counts) // 2)
        for zone, counts in sorted(match_counts.items())
    ]
    assert (
        rows(fleet.poolable_trips(silver(spark, records), gap).drop("poolable_pct"))
        == expected
    )
