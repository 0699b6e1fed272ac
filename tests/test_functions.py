import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.types import DoubleType, StructType

from meterlake.functions import clock, numeric
from meterlake.functions.expressions import explode_rows, columns, literal, is_in
from meterlake.functions.rules import Period
from meterlake.session import settings
from tests.building import make_dataframe, values


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def over(spark, numbers, expression):
    df = make_dataframe(
        spark,
        ({"x": number} for number in numbers),
        StructType().add("x", DoubleType()),
    )
    return values(df.selectExpr(f"{expression} AS y"), "y")


def round_repr_to_cents(number):
    return Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_literals_round_trip(spark):
    originals = [
        None,
        True,
        -7,
        2**40,
        0.1,
        -math.inf,
        "it's \\d `é`",
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    ]
    assert evaluate(spark, *map(literal, originals)) == originals


def test_expression_helpers(spark):
    assert spark.range(1).select(*columns(**{"odd `name`.x": "id"})).columns == [
        "odd `name`.x"
    ]
    assert evaluate(spark, is_in("1", []), is_in("'a'", ["a", "b"])) == [False, True]
    assert values(
        spark.range(1).selectExpr(explode_rows([{"n": "id"}, {"n": "id + 1"}])), "n"
    ) == [0, 1]


def test_round2_tolerates_floating_point_error(spark):
    numbers = [1.005, 1.0049999999, 1.00499999, -2.675, 1e30, None]
    assert over(spark, numbers, numeric.round2("x")) == [
        1.01,
        1.01,
        1.0,
        -2.68,
        1e30,
        None,
    ]


def test_rounded_sum_avoids_floating_point_drift(spark):
    amounts_df = spark.range(100_001, numPartitions=1).selectExpr(
        "if(id = 0, 5e12, 0.01D) AS x"
    )
    exact_sum, naive_sum = amounts_df.selectExpr(
        numeric.rounded_sum("x"), "round(sum(x), 2)"
    ).first()
    assert exact_sum == 5e12 + 1000 != naive_sum
    assert over(spark, [0.004, 0.004, None, 1.007], numeric.rounded_sum("x")) == [1.02]
    assert over(spark, [], numeric.rounded_sum("x")) == [0.0]


def test_round_ratio_matches_decimal_rounding_near_half_cents(spark):
    rng = random.Random(0)
    midpoints = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(1, 14)
        for _ in range(300)
    ]
    numbers = [
        x
        for mid in midpoints
        for x in (mid, math.nextafter(mid, 0), math.nextafter(mid, 2 * mid))
    ]
    assert over(spark, numbers, numeric.round_ratio("x")) == [
        float(round_repr_to_cents(x)) for x in numbers
    ]


@hypothesis_settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.floats(), min_size=30))
def test_round_ratio_matches_spark_round(spark, numbers):
    assert all(over(spark, numbers, f"{numeric.round_ratio('x')} <=> round(x, 2)"))


def test_to_cents_rounds_half_cents_away_from_zero(spark):
    amounts = [
        mills / 1000
        for start in (-3000, 1_234_000, 10**11)
        for mills in range(start, start + 6000)
    ]
    assert over(spark, amounts, numeric.to_cents("x")) == [
        int(100 * round_repr_to_cents(x)) for x in amounts
    ]
    assert (
        over(spark, [None, math.nan, math.inf, -1e300], numeric.to_cents("x"))
        == [None] * 4
    )


def test_try_cast_integer_returns_null_for_non_integer_or_out_of_range_values(spark):
    numbers = [3.0, -0.0, 2.0**62, -(2.0**63), 2.5, 2.0**63, math.nan, -math.inf, None]
    assert over(spark, numbers, numeric.try_cast_integer("x", "bigint")) == [
        3,
        0,
        2**62,
        -(2**63),
        *[None] * 5,
    ]
    assert over(
        spark, [2.0**31 - 1, 2.0**31], numeric.try_cast_integer("x", "int")
    ) == [2**31 - 1, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_percent_returns_null_for_zero_denominator(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, numeric.percent("1", "id"), numeric.percent("1 + 2", "4")
        ) == [None, 75.0]


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    before_dst = literal(datetime(2024, 3, 10, 1, 59, 0, 900_000))
    in_dst_gap = literal(datetime(2024, 3, 10, 2, 30, 0, 1))
    hour = clock.clock_time(clock.floor_to(clock.clock_seconds(in_dst_gap), clock.HOUR))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, clock.seconds_between(before_dst, in_dst_gap), hour) == [
            31 * 60,
            datetime(2024, 3, 10, 2),
        ]


def test_clock_seconds_floors_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 58, micros) for micros in (0, 1, 999_999)
    ]
    assert evaluate(
        spark, *(clock.clock_seconds(literal(ts)) for ts in timestamps)
    ) == [-2, -2, -2]


def test_period_bounds_and_validation():
    assert Period.month(2024, 2).days == 29
    assert Period.month(2023, 12) == Period(date(2023, 12, 1), date(2023, 12, 31))
    assert Period.year(2024).days == 366
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2), date(2024, 1, 1))
