"""Test aggregations by zone, route, hour and payment method with results that can be verified by hand."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterlake.functions.rules import Period
from meterlake.operators import (
    audits,
    dashboard,
    demand,
    drift,
    fleet,
    revenue,
    revisions,
    routes,
)
from meterlake.schemas import REVISION_SCHEMA, ZONE_SCHEMA
from tests.building import (
    MONDAY_NOON,
    make_dataframe,
    make_revision,
    silver,
    trip,
    values,
)


@pytest.fixture(scope="module")
def trips(spark):
    """Return three trips from zone 10 on a Monday at noon, plus one from another vendor a week and an hour later."""
    later_trip = trip(
        datetime(2024, 1, 15, 13), vendorid=2, dolocationid=22, total_amount=81.0
    )
    return silver(
        spark, [trip(), trip(seconds=1200), trip(dolocationid=21), later_trip]
    ).coalesce(1)


def test_zone_trends_fill_missing_days_with_zero(trips):
    trends_df = revenue.compute_zone_revenue_trends(
        trips, Period(date(2024, 1, 8), date(2024, 1, 15))
    ).orderBy("trip_date")
    daily_rows = values(
        trends_df,
        "revenue",
        "revenue_7day_avg",
        "revenue_to_date",
        "week_over_week_pct",
    )
    assert daily_rows[:2] == [(40.5, 40.5, 40.5, None), (0.0, 20.25, 40.5, None)]
    assert daily_rows[7:] == [(81.0, 11.57, 121.5, 100.0)]


def test_cube_subtotals_count_distinct_zones(trips):
    totals_df = (
        revenue.build_revenue_cube(trips)
        .filter("rolled_up IN (11, 15)")
        .orderBy("vendorid")
    )
    actual = values(totals_df, "vendorid", "trips", "revenue", "pickup_zones")
    assert actual == [(None, 4, 121.5, 1), (1, 3, 40.5, 1), (2, 1, 81.0, 1)]


def test_borough_flows_map_unmatched_zones_to_unknown(spark, trips):
    lookup = [
        (10, "North", "Mill", "City"),
        (20, "South", "Field", "Airport"),
        (21, "South", "Dock", "City"),
    ]
    flows_df = routes.compute_borough_flows(
        trips, spark.createDataFrame(lookup, ZONE_SCHEMA)
    )
    assert sorted(flows_df.collect()) == [
        ("North", "South", 3, 40.5, 2, 75.0),
        ("North", "Unknown", 1, 81.0, 0, 25.0),
    ]


def test_top_destinations_break_ties_by_id(trips):
    actual = values(
        routes.get_top_destinations(trips, count=2),
        "destination_rank",
        "dolocationid",
        "share_pct",
    )
    assert sorted(actual) == [(1, 20, 50.0), (2, 21, 25.0)]


def test_frequent_route_threshold_is_inclusive(trips):
    assert routes.find_frequent_routes(trips, Decimal("0.5")).collect() == [
        (10, 20, 2, 4)
    ]


def test_route_duration_quantiles_are_exact(spark):
    stats_df = routes.compute_route_stats(
        silver(spark, [trip(seconds=100 * step) for step in range(1, 12)])
    )
    assert stats_df.collect() == [(10, 20, 11, 148.5, 2.0, 600, 1000)]


def test_fleet_speed_is_weighted_by_trip_duration(trips):
    hourly_df = demand.compute_weighted_peak_hours(trips)
    actual = values(
        hourly_df,
        "demand_rank",
        "pickup_hour",
        "share_of_month_pct",
        "avg_speed_mph",
        "fleet_speed_mph",
    )
    assert sorted(actual) == [(1, 12, 75.0, 10.0, 9.0), (2, 13, 25.0, 12.0, 12.0)]


def test_zone_flow_balance_resets_daily(trips):
    hourly_df = (
        fleet.compute_zone_flow_balance(trips)
        .filter("locationid <= 20")
        .orderBy("locationid", "hour_start")
    )
    assert values(hourly_df, "pickups", "dropoffs", "day_balance") == [
        (3, 0, -3),
        (1, 0, -1),
        (0, 2, 2),
    ]


def test_total_above_itemized_charges_counts_as_overbilled(trips):
    assert sorted(audits.summarize_billing_discrepancies(trips).collect()) == [
        (1, 1, 3, 0, 0, 0, 0),
        (2, 1, 1, 1, 0, 6750, 6750),
    ]


def test_record_is_counted_for_each_violated_rule(spark):
    records_df = make_dataframe(
        spark,
        [
            trip(),
            trip(fare_amount=0.0, passenger_count=None),
            trip(datetime(2009, 1, 1), 10),
        ],
    )
    violations_df = audits.count_vendor_violations(records_df, Period.month(2024, 1))
    actual = values(
        violations_df,
        "outside_period",
        "total_rows",
        "valid_trips",
        "bad_fare",
        "bad_passengers",
        "too_fast",
    )
    assert sorted(actual) == [(False, 2, 1, 1, 1, 0), (True, 1, 0, 0, 0, 1)]


def test_drift_index_when_all_fares_shift_to_upper_bin(spark):
    baseline_df, current_df = (
        silver(spark, [trip(fare_amount=fare) for fare in fares])
        for fares in ([5.0, 9.0], [9.0, 9.0])
    )
    drift_df = drift.measure_drift(
        baseline_df, current_df, {"fare": "fare_amount"}, bins=2
    ).orderBy("bin")
    assert values(drift_df, "archive_count", "current_count") == [(1, 0), (1, 2)]
    assert values(drift_df, "drift_index") == pytest.approx([math.log(5) / 3] * 2)


def test_revisions_at_or_after_cutoff_restate_revenue(spark):
    change_log = [
        make_revision(1, 1, 1),
        make_revision(2, 2, 1),
        make_revision(3, 1, 2, total_amount=20.0),
        make_revision(4, 2, 3, "void"),
    ]
    restated_df = revisions.compute_revenue_restatement(
        make_dataframe(spark, change_log, REVISION_SCHEMA),
        MONDAY_NOON + timedelta(hours=2),
    )
    assert restated_df.collect() == [(MONDAY_NOON.date(), 2, 1, 27.0, 20.0, -7.0)]


def test_weekend_only_hour_has_null_weekday_fare(spark):
    hourly_rows = [(8, False, 5, 10.0), (8, True, 2, 30.0), (9, True, 1, 7.0)]
    mart_df = spark.createDataFrame(
        hourly_rows,
        "pickup_hour int, is_weekend boolean, total_trips long, avg_fare double",
    )
    assert dashboard.weekday_weekend_hours(mart_df).collect() == [
        (8, 5, 2, 10.0),
        (9, 0, 1, None),
    ]


def test_payment_methods_without_trips_default_to_zero(spark):
    schema = "pickup_month int, payment_type_desc string, market_share_pct double, total_revenue double"
    row = (
        dashboard.payment_monthly(
            spark.createDataFrame([(1, "Cash", 100.0, 9.0)], schema)
        )
        .first()
        .asDict()
    )
    assert [
        row.pop(name) for name in ("pickup_month", "cash_share_pct", "cash_revenue")
    ] == [1, 100.0, 9.0]
    assert set(row.values()) == {0}
