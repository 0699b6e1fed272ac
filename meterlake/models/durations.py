"""Predict trip duration from features available at pickup."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import HOUR_SLOT, UNDIRECTED_ROUTE_KEY, TRIP_SECONDS
from meterlake.models.effects import add_effect, store_effects, with_effects
from meterlake.models.holdout import compute_regression_metrics
from meterlake.operators.combine import broadcast_if_small, union_by_name
from meterlake.schemas import PICKUP, ROUTE_KEYS
from meterlake.sources.workspace import materialize_with_metrics


class _Term(NamedTuple):
    """A categorical model term. Each group's effect is shrunk towards zero by a pseudo-count of ``prior_trips``."""

    name: str
    key: str
    prior_trips: float


# Ordered from general to specific, so a rare or unseen route falls back to its zone effects.
_TERMS = (
    _Term("within_zone", "pulocationid = dolocationid", 5.0),
    _Term("pickup_zone", "pulocationid", 3.0),
    _Term("dropoff_zone", "dolocationid", 3.0),
    _Term("hour_slot", HOUR_SLOT, 10.0),
    _Term("route", UNDIRECTED_ROUTE_KEY, 0.5),
)
_KEYS = {term.name: term.key for term in _TERMS}


class DurationModel:
    """A multiplicative model: a baseline duration times factors for each zone, the hour and the route.

    Factors are fitted sequentially on log duration, each on the residuals of the previous ones. Predictions
    therefore approximate the median and are robust to a few very slow trips.
    """

    prediction = "predicted_seconds"
    reported_columns = (PICKUP, *ROUTE_KEYS, "actual_seconds")

    def examples(self, silver: DataFrame) -> DataFrame:
        return silver.selectExpr("*", f"{TRIP_SECONDS} AS actual_seconds")

    def train(self, examples: DataFrame, path: str) -> None:
        aggregates = columns(trips="count(*)", log_seconds="sum(ln(actual_seconds))")
        group_stats, metrics = materialize_with_metrics(
            examples.groupBy(*columns(**_KEYS)).agg(*aggregates),
            mean="sum(log_seconds) / sum(trips)",
        )
        group_stats = group_stats.selectExpr(
            "*", f"{literal(metrics['mean'])} AS fitted"
        )
        term_effects = []
        for name, _, prior_trips in _TERMS:
            effect = f"sum(log_seconds - trips * fitted) / (sum(trips) + {literal(prior_trips)})"
            grouped = group_stats.groupBy(*columns(key=f"bigint({name})"))
            term_effects.append(
                broadcast_if_small(
                    grouped.agg(*columns(term=literal(name), effect=effect))
                )
            )
            group_stats = add_effect(group_stats, name, term_effects[-1])
        store_effects(metrics["mean"], union_by_name(term_effects), path)

    def predict(self, trips: DataFrame, path: str) -> DataFrame:
        return with_effects(trips, _KEYS, path).selectExpr(
            "* EXCEPT (fitted)", f"exp(fitted) AS {self.prediction}"
        )

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        return compute_regression_metrics(
            predictions, "actual_seconds", self.prediction
        )
