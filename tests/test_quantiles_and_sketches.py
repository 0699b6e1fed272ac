import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql.types import DoubleType, LongType, StructType

from meterlake.operators.quantiles import rank_values, rank_values_in_bands
from meterlake.operators.revenue import compute_value_deciles
from meterlake.queries.demand import approx_fare_percentiles
from meterlake.queries.routes import approx_active_routes
from meterlake.queries.shared_sql import VALID_TRIPS
from tests.building import make_dataframe, silver, trip, values
from tests.comparing import run_sql

TABLE_FIXTURES = ["large_tables", "odd_tables", "empty_tables"]


@pytest.mark.parametrize("rank", [rank_values, rank_values_in_bands])
def test_ranks_equal_cumulative_counts_across_double_range(spark, rank):
    rng = random.Random(0)
    samples = sorted(
        [5e-324, 1.0, 1.7e308, *(rng.lognormvariate(0, 0.3) for _ in range(500))]
    )
    counts = [rng.randrange(1, 10**10) for _ in samples]
    schema = StructType().add("value", DoubleType()).add("occurrences", LongType())
    histogram_df = make_dataframe(
        spark, ({"value": x, "occurrences": n} for x, n in zip(samples, counts)), schema
    )
    actual = values(rank(histogram_df, []), "value", "last_rank", "group_rows")
    assert sorted(actual) == [
        (x, last_rank, sum(counts)) for x, last_rank in zip(samples, accumulate(counts))
    ]


@pytest.mark.parametrize(
    "trips, sizes", [(3, [1, 1, 1]), (23, [3, 3, 3, 2, 2, 2, 2, 2, 2, 2])]
)
def test_tied_totals_are_split_across_deciles(spark, trips, sizes):
    deciles_df = compute_value_deciles(silver(spark, [trip(total_amount=2.0)] * trips))
    assert values(deciles_df, "trips", "revenue") == [
        (size, 2.0 * size) for size in sizes
    ]


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_approx_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = run_sql(
        data_dir,
        f"""SELECT pulocationid, list_sort(list(fare)) AS fare_amount, list_sort(list(miles)) AS trip_distance,
            list_sort(list(trip_seconds)) AS duration_seconds
        FROM {VALID_TRIPS} GROUP BY ROLLUP (pulocationid) HAVING count(*) > 0""",
    )
    values_by_zone = {group["pulocationid"]: group for group in groups.to_pylist()}
    estimates = approx_fare_percentiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in estimates}) == len(estimates) == 3 * len(values_by_zone)
    )
    for row in estimates:
        sorted_values = values_by_zone[row.pulocationid][row.measure]
        assert row.trips == len(sorted_values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(sorted_values, estimate)
            upper_rank = bisect_right(sorted_values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * row.trips + 1
                and upper_rank >= (quantile - 0.005) * row.trips - 1
            )


@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_approx_distinct_route_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    routes_by_day = defaultdict(list)
    for row in run_sql(
        data_dir, f"SELECT trip_date, pulocationid, dolocationid FROM {VALID_TRIPS}"
    ).to_pylist():
        routes_by_day[row["trip_date"]].append(
            (row["pulocationid"], row["dolocationid"])
        )
    estimates = approx_active_routes(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(routes)) for day, routes in routes_by_day.items()
    )
    for day, _, *window_estimates in estimates:
        for start, estimate in zip(
            (day, day - timedelta(days=6), day.replace(day=1)), window_estimates
        ):
            exact = len(
                set().union(
                    *(
                        routes
                        for trip_day, routes in routes_by_day.items()
                        if start <= trip_day <= day
                    )
                )
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 3)
