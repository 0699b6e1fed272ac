import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterlake.operators import constraints
from meterlake.operators.profiling import profile_columns
from meterlake.queries.inputs import valid_trips
from meterlake.queries.quality import sampled_quality_estimate, silver_sample
from meterlake.queries.shared_sql import ALL_TRIPS
from meterlake.schemas import PICKUP, TRIP_COLUMNS
from tests.building import make_dataframe, silver, trip, values
from tests.comparing import assert_same_rows, run_sql


def collect_by_name(df):
    return {row[0]: row for row in df.collect()}


def test_run_column_tests_accepts_custom_constraints(spark):
    tables = {
        "rides": spark.sql(
            "SELECT * FROM VALUES ('a'), ('a'), ('A'), ('z'), (NULL), (NULL) AS rides (`cab id`)"
        ),
        "cabs": spark.sql("SELECT * FROM VALUES ('a'), ('a'), (NULL) AS cabs (id)"),
    }
    column_tests = [
        constraints.NotNull("cabs", "id"),
        constraints.Unique("rides", "cab id"),
        constraints.AcceptedValues("rides", "cab id", ["a", "A", "z"]),
        constraints.Relationship("rides", "cab id", "cabs", "id"),
    ]
    results = values(
        constraints.run_column_tests(tables, column_tests),
        "test_name",
        "failing_rows",
        "total_rows",
        "status",
    )
    assert sorted(results) == [
        ("accepted_values", 0, 6, "PASS"),
        ("not_null", 1, 3, "FAIL"),
        ("relationships", 2, 6, "FAIL"),
        ("unique", 2, 6, "FAIL"),
    ]


def test_profile_distinguishes_null_from_nan(spark):
    rows = [
        trip(fare_amount=fare, tip_amount=None) for fare in (10.0, 20.0, None, math.nan)
    ]
    rows[0] |= {PICKUP: None, "tip_amount": 1.0}
    profile = collect_by_name(profile_columns(make_dataframe(spark, rows)))
    assert tuple(profile["fare_amount"])[1:] == (
        11,
        "double",
        4,
        1,
        2,
        15.0,
        pytest.approx(50**0.5),
        10.0,
        20.0,
    )
    assert tuple(profile["tip_amount"])[4:] == (3, 1, 1.0, None, 1.0, 1.0)
    assert tuple(profile[PICKUP])[1:] == (
        2,
        "timestamp_ntz",
        4,
        1,
        None,
        None,
        None,
        None,
        None,
    )


def test_sample_of_small_table_returns_all_rows(spark, odd_tables):
    assert_same_rows(
        silver_sample(spark, odd_tables),
        valid_trips(spark, odd_tables).select(*TRIP_COLUMNS),
    )


def test_sample_is_deterministic_and_representative(spark, large_tables):
    trips_df = valid_trips(spark, large_tables).select(*TRIP_COLUMNS)
    sample_df = silver_sample(spark, large_tables)
    assert abs(sample_df.count() - 50_000) < 1200
    assert sample_df.exceptAll(trips_df).isEmpty()
    assert_same_rows(sample_df, silver_sample(spark, large_tables))
    for group_expr in ("vendorid", "pulocationid", f"date({PICKUP})"):
        full_counts, sample_counts = (
            Counter(dict(df.groupBy(F.expr(group_expr)).count().collect()))
            for df in (trips_df, sample_df)
        )
        assert (
            max(
                abs(
                    sample_counts[key] / sample_counts.total()
                    - full_counts[key] / full_counts.total()
                )
                for key in full_counts
            )
            < 0.012
        )


@pytest.mark.parametrize(
    "tables, margin", [("odd_tables", 1e-9), ("large_tables", 1.2)]
)
def test_estimated_pass_rates_are_within_tolerance(spark, request, tables, margin):
    data_dir = request.getfixturevalue(tables)
    flags_sql = f"SELECT COLUMNS('^ok_'), (payment_type BETWEEN 1 AND 6) IS TRUE AS ok_payment FROM {ALL_TRIPS}"
    (expected,) = run_sql(
        data_dir, f"SELECT count(*) AS n, avg(COLUMNS(*)::INT) FROM ({flags_sql})"
    ).to_pylist()
    estimates = sampled_quality_estimate(spark, data_dir).collect()
    assert len(estimates) == 7
    for row in estimates:
        assert (
            row.total_rows == expected["n"]
            and abs(row.sampled_rows - min(expected["n"], 50_000)) <= 1000 * margin
        )
        assert row.pass_rate_pct == pytest.approx(
            100 * expected[f"ok_{row.rule_name}"], abs=margin
        )
