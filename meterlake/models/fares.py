"""Predict trip fares."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterlake.functions.expressions import literal
from meterlake.models.holdout import compute_regression_metrics
from meterlake.models.tariff import COEFFICIENTS, predicted_fare_expr, fit_ols_by_group
from meterlake.operators.combine import broadcast_if_small
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from meterlake.sources.parquet import read_parquet, write_parquet


@dataclass(frozen=True)
class FareModel:
    """A linear regression on distance and duration per rate code, which matches both metered and flat fares.

    Rate codes that are unseen or have fewer than ``min_trips`` trips fall back to the fit over all codes. The mean
    fare is used when a fit has no unique solution.
    """

    min_trips: int = 20

    prediction = "predicted_fare"
    reported_columns = (
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        "trip_distance",
        "ratecodeid",
        "fare_amount",
    )

    def examples(self, silver: DataFrame) -> DataFrame:
        return silver

    def train(self, examples: DataFrame, path: str) -> None:
        fits = fit_ols_by_group(
            examples.rollup("ratecodeid"),
            is_overall="grouping_id() = 1",
            flat="avg(fare_amount)",
        )
        tariffs = fits.filter(f"is_overall OR trips >= {self.min_trips}").selectExpr(
            "is_overall",
            "ratecodeid",
            "coalesce(intercept, flat) AS intercept",
            "coalesce(per_mile, 0) AS per_mile",
            "coalesce(per_minute, 0) AS per_minute",
        )
        write_parquet(tariffs, path)

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        tariffs = read_parquet(trips.sparkSession, path)
        fallback_tariff = tariffs.filter("is_overall").selectExpr(
            *COEFFICIENTS
        ).first() or (None, None, None)
        tariffs_by_code = broadcast_if_small(
            tariffs.filter("NOT is_overall").selectExpr("ratecodeid", *COEFFICIENTS)
        )
        fare_expr = f"coalesce({predicted_fare_expr()}, {predicted_fare_expr(*map(literal, fallback_tariff))})"
        return trips.join(tariffs_by_code, "ratecodeid", "left").selectExpr(
            *trips.columns, f"greatest({fare_expr}, 0D) AS {self.prediction}"
        )

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        return compute_regression_metrics(predictions, "fare_amount", self.prediction)
