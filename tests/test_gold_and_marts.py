from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from meterlake.operators import dashboard, gold, marts
from meterlake.operators.staging import conformed, staged
from meterlake.queries.inputs import valid_trips
from meterlake.schemas import GOLD_SCHEMAS
from meterlake.session import settings
from tests.building import make_dataframe, silver, trip, values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def trips(spark, small_tables):
    return valid_trips(spark, small_tables)


@pytest.fixture(scope="module")
def tables(trips):
    return {
        name: gold.in_order(df, name)
        for name, df in gold.build_gold_tables(trips).items()
    }


def make_gold_table(spark, name, rows):
    return make_dataframe(spark, rows, GOLD_SCHEMAS[name])


def make_hourly_stats(spark, *trips_per_hour):
    rows = [
        {"pickup_hour": hour, "is_weekend": False, "total_trips": n}
        for hour, n in enumerate(trips_per_hour)
    ]
    return make_gold_table(spark, "hourly_stats", rows)


def is_sorted(df, *sort_keys):
    key_values = [tuple(row) for row in df.selectExpr(*sort_keys).collect()]
    return len(key_values) > 1 and key_values == sorted(key_values)


@pytest.mark.parametrize("name", GOLD_SCHEMAS)
def test_shared_scan_matches_standalone_aggregation_regardless_of_partitioning(
    trips, tables, name
):
    assert tables[name].schema.simpleString() == GOLD_SCHEMAS[name].simpleString()
    assert (
        tables[name].collect()
        == gold.in_order(getattr(gold, name)(trips.repartition(7)), name).collect()
    )
    assert sum(values(tables[name], gold.GOLD_TOTAL_COLUMNS[name][0])) == trips.count()


def test_output_rows_are_sorted(tables):
    locations_df = marts.location_performance(
        staged(tables["location_stats"], "location_stats")
    )
    payments_df = marts.payment_insights(tables["payment_stats"])
    trends_df = marts.build_revenue_trends(tables["daily_summary"])
    assert is_sorted(
        tables["hourly_stats"], "pickup_month", "pickup_day_of_week", "pickup_hour"
    )
    assert is_sorted(tables["location_stats"], "-total_pickups")
    assert is_sorted(tables["payment_stats"], "pickup_month", "-total_trips")
    assert is_sorted(tables["daily_summary"], "trip_date")
    assert is_sorted(marts.build_peak_hours(tables["hourly_stats"]), "-total_trips")
    assert is_sorted(trends_df, "trip_date")
    assert is_sorted(locations_df, "-total_revenue")
    assert is_sorted(payments_df, "pickup_month", "-total_trips")
    assert is_sorted(dashboard.daily_trend(trends_df), "trip_date")
    assert is_sorted(dashboard.tier_distribution(locations_df), "-zones")
    assert is_sorted(dashboard.payment_method_totals(payments_df), "avg_tip_rate_pct")


def test_month_grouping_aggregates_across_years(spark):
    mondays_df = silver(
        spark, [trip(datetime(2024, 1, 8, 12)), trip(datetime(2009, 1, 5, 12))]
    )
    assert values(gold.hourly_stats(mondays_df), "pickup_month", "total_trips") == [
        (1, 2)
    ]
    assert gold.daily_summary(mondays_df).count() == 2


def test_peak_hours_averages_are_unweighted_by_default(spark):
    rows = [
        {"total_trips": 1, "avg_fare": 10.0},
        {"total_trips": 9, "avg_fare": 20.0},
        {"total_trips": 90},
    ]
    hourly_df = make_gold_table(spark, "hourly_stats", rows)
    assert values(marts.build_peak_hours(hourly_df), "avg_fare") == [15.0]
    assert values(marts.build_peak_hours(hourly_df, weighted=True), "avg_fare") == [
        19.0
    ]


def test_count_at_threshold_gets_lower_demand_level(spark):
    fixed_df = marts.build_peak_hours(
        make_hourly_stats(spark, 150_000, 150_001, 300_000, 300_001)
    )
    assert values(fixed_df, "demand_level") == [
        "Peak",
        "Moderate",
        "Moderate",
        "Off-Peak",
    ]
    assert values(
        marts.build_peak_hours(make_hourly_stats(spark, 1, 2, 3), 2, 1), "demand_level"
    ) == ["Peak", "Moderate", "Off-Peak"]
    scaled_df = dashboard.demand_mix(
        marts.build_peak_hours(make_hourly_stats(spark, 7, 8, 14, 15, 356))
    ).filter("cutoffs = 'scaled'")
    assert dict(values(scaled_df, "demand_level", "total_trips")) == {
        "Off-Peak": 7,
        "Moderate": 22,
        "Peak": 371,
    }


def test_revenue_trends_filter_dates_before_row_based_windows(spark):
    revenue = {
        date(2023, 12, 31): 999.0,
        date(2024, 1, 1): 100.0,
        date(2024, 1, 2): 150.0,
    }
    revenue |= {date(2024, 1, 5): 0.0, date(2024, 1, 6): 50.0}
    daily_df = make_gold_table(
        spark,
        "daily_summary",
        [{"trip_date": day, "daily_revenue": r} for day, r in revenue.items()],
    )
    trends_df = marts.build_revenue_trends(daily_df)
    assert values(trends_df, "revenue_7day_avg") == [100.0, 125.0, 83.33, 75.0]
    assert values(trends_df, "revenue_day_over_day_pct") == [None, 50.0, -100.0, None]
    assert values(dashboard.revenue_changes(trends_df), "is_down") == [False, True]
    assert marts.build_revenue_trends(daily_df, start=date(2024, 1, 3)).count() == 2


def test_day_over_day_rounds_half_even_and_trip_average_rounds_half_up(spark):
    daily_revenue = [(1, 8.0), (2, 9.0), (3, 200.0), (4, 199.0)]
    rows = [
        {"trip_date": date(2024, 1, day), "daily_revenue": revenue, "total_trips": day}
        for day, revenue in daily_revenue
    ]
    trends_df = marts.build_revenue_trends(
        make_gold_table(spark, "daily_summary", rows)
    )
    assert values(trends_df, "revenue_day_over_day_pct") == [None, 12.0, 2122.0, 0.0]
    assert values(trends_df, "trips_7day_avg") == [1.0, 2.0, 2.0, 3.0]
    assert values(dashboard.daily_trend(trends_df), "is_down") == [
        None,
        False,
        False,
        False,
    ]


def test_tied_zones_are_ranked_by_id(spark):
    rows = [
        {"pulocationid": zone, "total_pickups": 0, "total_revenue": 5.0}
        for zone in (4, 2, 6, 1, 3, 5)
    ]
    performance_df = marts.location_performance(
        staged(make_gold_table(spark, "location_stats", rows), "location_stats")
    )
    assert values(performance_df, "pickup_volume_quartile") == [1, 1, 2, 2, 3, 4]
    assert set(values(performance_df, "revenue_per_trip")) == {None}
    assert values(
        dashboard.top_zones(performance_df, 2), "pu_location_id", "revenue_rank"
    ) == [(1, 1), (2, 2)]


def test_busiest_hour_counts_weekdays_and_weekends_separately(spark):
    pickups = [datetime(2024, 1, 8, 9)] * 2 + [datetime(2024, 1, 7, 9)] * 2
    pickups += [datetime(2024, 1, 8, 20)] * 3 + [datetime(2024, 1, 7, 19)] * 3
    peak_hours_df = marts.build_peak_hours(
        gold.hourly_stats(silver(spark, map(trip, pickups)))
    )
    assert tuple(dashboard.busiest_hour(peak_hours_df).first()) == (19, 3)


@pytest.mark.parametrize("name", GOLD_SCHEMAS)
def test_conformed_adds_id_and_created_at_and_preserves_values(tables, name):
    conformed_df = conformed(tables[name], name)
    staged_df = staged(tables[name], name)
    assert conformed_df.columns == ["id", *staged_df.columns, "created_at"]
    assert "double" not in dict(conformed_df.dtypes).values()
    ids, timestamps = zip(*values(conformed_df, "id", "created_at"))
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert len(set(timestamps)) == 1 and timestamps[0] is not None
    assert_same_rows(
        conformed_df.selectExpr(
            *(f"CAST({column} AS {dtype})" for column, dtype in staged_df.dtypes)
        ),
        staged_df,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "name, row, fault",
    [
        ("daily_summary", {"pickup_month": 1}, "trip_date is null"),
        ("location_stats", {}, "pu_location_id is null"),
        (
            "location_stats",
            {"pulocationid": 1, "avg_fare": 1e8},
            "avg_fare does not fit",
        ),
        (
            "payment_stats",
            {"pickup_month": 1, "total_revenue": 1e13},
            "total_revenue does not fit",
        ),
        (
            "payment_stats",
            {"pickup_month": 1, "payment_type_desc": "x" * 51},
            "longer than 50",
        ),
        (
            "hourly_stats",
            {
                "pickup_month": 1,
                "pickup_day_of_week": 1,
                "pickup_hour": 1,
                "time_of_day": "x" * 21,
            },
            "longer than 20",
        ),
    ],
)
def test_conformed_raises_on_warehouse_constraint_violations(
    spark, ansi, name, row, fault
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SparkRuntimeException, match=fault
    ):
        conformed(make_gold_table(spark, name, [row]), name).collect()


def test_conformed_accepts_maximum_values(spark):
    row = {"pickup_month": 1, "payment_type_desc": "é" * 50, "avg_fare": 99_999_999.99}
    conformed_df = conformed(
        make_gold_table(spark, "payment_stats", [row]), "payment_stats"
    )
    assert values(conformed_df, "avg_fare", "avg_tip") == [
        (Decimal("99999999.99"), None)
    ]
