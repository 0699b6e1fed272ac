"""Ordinary least squares (OLS) regression of fare on trip distance and duration.

The fit only needs means and covariances, which Spark computes with partial aggregation. Any number of groups can
therefore be fitted in one scan, without collecting a group's trips in a single task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, GroupedData, SparkSession

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import PICKUP_DATE
from meterlake.operators.combine import broadcast_if_small
from meterlake.sources.parquet import write_parquet

# Only the standard rate is charged by distance and time.
IS_METERED = "ratecodeid = 1"

COEFFICIENTS = ("intercept", "per_mile", "per_minute")

_VARIABLES = {
    "miles": "trip_distance",
    "minutes": "trip_duration_minutes",
    "fare": "fare_amount",
}
_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))
_PREDICTORS = ("miles", "minutes")

# Above this correlation, distance and duration are collinear within floating-point error.
_COLLINEARITY_THRESHOLD = 1 - 1e-12


def predicted_fare_expr(
    intercept: str = "intercept",
    per_mile: str = "per_mile",
    per_minute: str = "per_minute",
) -> str:
    """Return a SQL expression for a trip's predicted fare under the given coefficients."""
    return f"({intercept} + {per_mile} * trip_distance + {per_minute} * trip_duration_minutes)"


def fit_ols_by_group(
    groups: GroupedData, max_correlation: float = _COLLINEARITY_THRESHOLD, **aggs: str
) -> DataFrame:
    """Fit an OLS model per group and return the keys, any extra ``aggs``, ``trips``, the coefficients and ``rmse``.

    The coefficients are null where distance or duration is constant, or the two are too highly correlated.
    """
    moments = groups.agg(*columns(**aggs, trips="count(*)", **_moment_exprs()))
    passthrough_cols = [name for name in moments.columns if name not in _moment_exprs()]
    residual_variance = "fare_fare - per_mile * miles_fare - per_minute * minutes_fare"
    return moments.select(
        "*", *columns(**_distance_time_coefficient_exprs(max_correlation))
    ).selectExpr(
        *passthrough_cols,
        *COEFFICIENTS,
        f"sqrt(if({residual_variance} < 0, 0, {residual_variance})) AS rmse",
    )


def fit_zone_tariffs(
    silver: DataFrame, min_trips: int = 30, max_correlation: float = 0.9999
) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each pickup zone with enough metered trips."""
    return fit_ols_by_group(
        silver.filter(IS_METERED).groupBy("pulocationid"), max_correlation
    ).filter(f"trips >= {min_trips}")


def backtest(silver: DataFrame, start: date, min_train_trips: int = 100) -> DataFrame:
    """Compute weekly MAE and RMSE for the 'distance' and 'distance_time' models, each trained on all prior weeks.

    One scan computes the weekly moments, which are pooled to fit every model. A second scan computes the errors.
    """
    metered = silver.filter(
        f"{IS_METERED} AND {PICKUP_DATE} >= {literal(start)}"
    ).selectExpr("*", f"trunc({PICKUP_DATE}, 'week') AS week_start")
    weekly_moments = metered.groupBy("week_start").agg(
        *columns(trips="count(*)", **_moment_exprs())
    )
    candidates = explode_rows(
        [
            {"model_name": "'distance'", **_distance_coefficient_exprs()},
            {
                "model_name": "'distance_time'",
                **_distance_time_coefficient_exprs(_COLLINEARITY_THRESHOLD),
            },
        ]
    )
    models = _pool_prior_week_moments(weekly_moments).filter(
        f"train_trips >= {min_train_trips}"
    )
    residual = f"fare_amount - {predicted_fare_expr()}"
    return (
        metered.join(
            broadcast_if_small(
                models.selectExpr("week_start", "train_trips", candidates)
            ),
            "week_start",
        )
        .groupBy("week_start", "model_name", "train_trips")
        .agg(
            *columns(
                test_trips="count(*)",
                mae=f"avg(abs({residual}))",
                rmse=f"sqrt(avg(pow({residual}, 2)))",
            )
        )
    )


@dataclass(frozen=True)
class MeterTariff:
    """Citywide fare model fitted on metered trips. The coefficients are None if there is no unique solution."""

    intercept: float | None
    per_mile: float | None
    per_minute: float | None

    @staticmethod
    def train(silver: DataFrame, path: str) -> None:
        write_parquet(fit_ols_by_group(silver.filter(IS_METERED).groupBy()), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MeterTariff":
        schema = ", ".join(f"{name} double" for name in COEFFICIENTS)
        return cls(*spark.read.schema(schema).parquet(path).first())

    def score(self, silver: DataFrame, max_ratio: float = 1.5) -> DataFrame:
        """Return metered trips with ``expected_fare``; fares over ``max_ratio`` times that are ``suspicious``."""
        expected = predicted_fare_expr(
            *map(literal, (self.intercept, self.per_mile, self.per_minute))
        )
        return silver.filter(IS_METERED).selectExpr(
            "*",
            f"{expected} AS expected_fare",
            f"fare_amount > {literal(max_ratio)} * {expected} AS suspicious",
        )


def _moment_exprs() -> dict[str, str]:
    """Return mean, covariance and min/max expressions. Unlike variance, min/max detect a constant column exactly."""
    return {
        **{f"mean_{name}": f"avg({column})" for name, column in _VARIABLES.items()},
        **{
            f"{a}_{b}": f"covar_pop({_VARIABLES[a]}, {_VARIABLES[b]})"
            for a, b in _PAIRS
        },
        **{
            f"{agg}_{name}": f"{agg}({_VARIABLES[name]})"
            for name in _PREDICTORS
            for agg in ("min", "max")
        },
    }


def _pool_prior_week_moments(weekly_moments: DataFrame) -> DataFrame:
    """For each week, pool the moments of all prior weeks over an expanding window."""
    window = (
        "OVER (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )

    def pooled_mean(expr: str) -> str:
        return f"(sum(trips * ({expr})) {window} / sum(trips) {window})"

    pooled = {
        **{f"mean_{name}": pooled_mean(f"mean_{name}") for name in _VARIABLES},
        **{
            f"{a}_{b}": f"{pooled_mean(f'{a}_{b} + mean_{a} * mean_{b}')} - {pooled_mean(f'mean_{a}')} * {pooled_mean(f'mean_{b}')}"
            for a, b in _PAIRS
        },
        **{
            f"{agg}_{name}": f"{agg}({agg}_{name}) {window}"
            for name in _PREDICTORS
            for agg in ("min", "max")
        },
    }
    return weekly_moments.select(
        "week_start", *columns(train_trips=f"sum(trips) {window}", **pooled)
    )


def _distance_coefficient_exprs() -> Mapping[str, str]:
    return _coefficients_with_intercept(
        "if(min_miles < max_miles, try_divide(miles_fare, miles_miles), NULL)", "0D"
    )


def _distance_time_coefficient_exprs(max_correlation: float) -> Mapping[str, str]:
    is_solvable = (
        "min_miles < max_miles AND min_minutes < max_minutes"
        f" AND abs(miles_minutes) <= {literal(max_correlation)} * sqrt(miles_miles * minutes_minutes)"
    )
    determinant = f"if({is_solvable}, miles_miles * minutes_minutes - miles_minutes * miles_minutes, NULL)"
    return _coefficients_with_intercept(
        f"try_divide(miles_fare * minutes_minutes - minutes_fare * miles_minutes, {determinant})",
        f"try_divide(minutes_fare * miles_miles - miles_fare * miles_minutes, {determinant})",
    )


def _coefficients_with_intercept(per_mile: str, per_minute: str) -> Mapping[str, str]:
    intercept = f"mean_fare - {per_mile} * mean_miles - {per_minute} * mean_minutes"
    return dict(zip(COEFFICIENTS, (intercept, per_mile, per_minute)))
