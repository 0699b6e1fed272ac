"""Tests for reports, using small tables with hand-computable results."""

from datetime import date, datetime, timedelta

import pytest

from meterlake.functions.rules import Period
from meterlake.operators import demand, revenue, routes
from meterlake.operators.outages import detect_vendor_outages
from meterlake.queries.inputs import REPORTING_PERIOD
from meterlake.sources.tables import read_table
from tests.building import MONDAY_NOON, make_dataframe, silver, trip, values


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_outage_detection_flags_vendor_shortfall_but_not_low_demand_day(spark):
    trips_per_day = {
        1: [30, 0, 2, 30, 3, 30, 30, 30],
        2: [20, 20, 20, 20, 2, 20, 20, 33],
        None: [99] + [0] * 7,
    }
    records = [
        trip(datetime(2024, 1, day), vendorid=vendor)
        for vendor, counts in trips_per_day.items()
        for day, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    outages_df = detect_vendor_outages(
        make_dataframe(spark, records), Period.month(2024, 1)
    )
    assert rows(outages_df) == [
        (
            1,
            "silent",
            date(2024, 1, 2),
            date(2024, 1, 3),
            2,
            38.0,
            38 * 13.5,
            6.49,
            True,
        )
    ]


def test_small_shortfall_is_reported_as_not_significant(spark):
    counts = {(1, 1): 1, (1, 2): 3, (2, 1): 3, (2, 2): 1}
    records = [
        trip(datetime(2024, 1, day), vendorid=vendor)
        for (vendor, day), n in counts.items()
        for _ in range(n)
    ]
    outages_df = detect_vendor_outages(
        make_dataframe(spark, records), Period.month(2024, 1)
    )
    assert (
        values(outages_df, "missing_trips", "sigmas", "beyond_chance")
        == [(2.0, 1.02, False)] * 2
    )


def test_rejected_records_count_as_outage_with_single_vendor(spark):
    records = [
        trip(datetime(2024, 1, day), trip_distance=0.0 if day == 3 else 2.0)
        for day in range(1, 6)
    ] * 10
    outages_df = detect_vendor_outages(
        make_dataframe(spark, records), Period.month(2024, 1)
    )
    assert rows(outages_df) == [
        (1, "rejected", date(2024, 1, 3), date(2024, 1, 3), 0, 8.0, 108.0, 5.67, True)
    ]


# In the smallest tables, only 3 of the vendor's 10 records on 22 February are valid, which extends the outage.
@pytest.mark.parametrize(
    "tables, last_day",
    [("small_tables", 22), ("medium_tables", 21), ("large_tables", 21)],
)
def test_same_outage_is_significant_at_every_dataset_size(
    spark, request, tables, last_day
):
    outages_df = detect_vendor_outages(
        read_table(spark, request.getfixturevalue(tables), "raw_trips"),
        REPORTING_PERIOD,
    )
    significant_outages = values(
        outages_df.filter("beyond_chance"),
        "vendorid",
        "cause",
        "first_date",
        "last_date",
    )
    assert significant_outages == [
        (1, "rejected", date(2024, 2, 20), date(2024, 2, last_day))
    ]


def test_volume_mix_and_price_effects_sum_to_revenue_change(spark):
    def make_trips(year, *zone_totals):
        return silver(
            spark,
            [
                trip(datetime(year, 1, 1), pulocationid=zone, total_amount=t)
                for zone, t in zone_totals
            ],
        )

    prior_df = make_trips(2023, (1, 10.0), (2, 30.0))
    current_df = make_trips(2024, (1, 11.0), (2, 30.0), (2, 32.0), (3, 50.0))
    effects_df = revenue.decompose_revenue_change(
        revenue.compute_zone_year_over_year(prior_df, current_df, 2024)
    )
    assert rows(effects_df) == [(1, 2, 4, 40.0, 123.0, 40.0, 40.0, 3.0)]


def test_congestion_uses_per_route_baseline(spark):
    night = [trip(datetime(2024, 1, 8, 3), seconds=300)] * 3
    day = [trip(seconds=600), trip(seconds=1200, trip_distance=4.0)]
    assert rows(routes.compute_hourly_congestion(silver(spark, night + day))) == [
        (0, 3, 3, 1.0, 0.0),
        (0, 12, 2, 2.0, 0.25),
    ]


def test_route_without_night_trips_falls_back_to_similar_trips_or_global_baseline(
    spark,
):
    night = [
        trip(datetime(2024, 1, 8, 3), seconds=400),
        trip(datetime(2024, 1, 8, 3), seconds=800, trip_distance=8.0),
    ]
    similar = trip(seconds=1300, dolocationid=21)
    dissimilar = trip(datetime(2024, 1, 8, 13), 2400, trip_distance=5.0)
    congestion_df = routes.compute_hourly_congestion(
        silver(spark, [*night, similar, dissimilar])
    )
    assert rows(congestion_df) == [
        (0, 3, 2, 1.0, 0.0),
        (0, 12, 1, 3.25, 0.25),
        (0, 13, 1, 4.0, 0.5),
    ]


def test_reversal_cancels_at_most_one_charge(spark):
    charge = trip(vendorid=None)
    reversal = trip(vendorid=None, fare_amount=-10.0, total_amount=-13.5)
    records = (
        [charge] * 3
        + [reversal] * 2
        + [trip(total_amount=20.0)]
        + [trip(total_amount=-20.0)] * 2
    )
    records.append(reversal | {"vendorid": 2})
    assert rows(revenue.net_revenue(make_dataframe(spark, records))) == [
        (MONDAY_NOON.date(), 4, 5, 3, 60.5, 47.0, 13.5)
    ]


def test_one_cent_above_flat_fare_is_outlier_on_route_with_enough_trips(spark):
    flat_fare_trips = [trip()] * 7 + [trip(fare_amount=10.01)]
    low_volume_trips = [record | {"dolocationid": 21} for record in flat_fare_trips[1:]]
    outliers_df = routes.detect_fare_outliers(
        silver(spark, flat_fare_trips + low_volume_trips)
    )
    assert values(
        outliers_df, "dolocationid", "fare_cents", "q3_cents", "route_trips"
    ) == [(20, 1001, 1000, 8)]


def test_demand_spike_must_exceed_three_times_baseline(spark):
    next_week = MONDAY_NOON + timedelta(weeks=1)
    three_weeks = Period(date(2024, 1, 8), date(2024, 1, 28))
    counts = {
        (1, MONDAY_NOON): 6,
        (1, next_week): 4,
        (2, MONDAY_NOON): 7,
        (2, next_week): 4,
        (3, next_week): 4,
    }
    trips_df = silver(
        spark,
        [
            trip(hour, pulocationid=zone)
            for (zone, hour), n in counts.items()
            for _ in range(n)
        ],
    )
    assert rows(demand.detect_demand_spikes(trips_df, three_weeks)) == [
        (2, MONDAY_NOON, 7, 2.0)
    ]
    with pytest.raises(ValueError, match="whole weeks"):
        demand.detect_demand_spikes(trips_df, Period.month(2024, 1))
