"""Detect meter faults and fraud by scoring each trip's deviation from its peer group."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import UNDIRECTED_ROUTE_KEY
from meterlake.functions.numeric import finite
from meterlake.models.fares import FareModel
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.quantiles import quantile_expr, rank_values
from meterlake.sources.parquet import read_parquet, write_parquet
from meterlake.sources.storage import child


class _Signal(NamedTuple):
    """An anomaly signal, with SQL expressions for its log-scale value and its peer group key."""

    name: str
    value: str
    peers: str


_SIGNALS = (
    _Signal("fare", "ln((fare_amount + 1) / (predicted_fare + 1))", "ratecodeid"),
    _Signal("distance", "ln(trip_distance)", UNDIRECTED_ROUTE_KEY),
    _Signal(
        "speed", "ln(speed_mph)", "24 * floor(log2(1 + trip_distance)) + pickup_hour"
    ),
    _Signal("tip", f"asinh({finite('tip_amount')} / fare_amount)", "payment_type"),
)

# Signals are binned in steps of 1%, which bounds the number of distinct values per peer group.
_STEPS = 100

# The distance between the 10th and the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE = 2.563


@dataclass(frozen=True)
class AnomalyModel:
    """Robust z-scores of four signals, combined into one anomaly score.

    The signals are fare relative to the rate code's tariff, distance by route, speed by hour and trip distance,
    and tip by payment method. The baseline is each peer group's median and spread, which are robust to outliers.
    Groups with fewer than ``min_peers`` trips fall back to the citywide baseline. The spread is floored at
    ``min_spread``, so a deviation of a few cents on a flat fare is not flagged.
    """

    min_peers: int = 20
    min_spread: float = 0.05
    threshold: float = 6.0

    def train(self, silver: DataFrame, path: str) -> None:
        """Fit the tariffs and baselines, and save them under ``path``."""
        FareModel().train(silver, child(path, "tariffs"))
        unpivot_expr = explode_rows(
            {
                "signal": literal(name),
                "peers": f"{name}_peers",
                "value": f"rint({name}_value * {_STEPS})",
            }
            for name, _, _ in _SIGNALS
        )
        histograms = (
            _with_signals(silver, path)
            .selectExpr(unpivot_expr)
            .filter("value IS NOT NULL")
            .groupBy("signal", "peers", "value")
            .agg(*columns(occurrences="count(*)"))
            .groupingSets(
                [["signal", "peers", "value"], ["signal", "value"]],
                "signal",
                "peers",
                "value",
            )
            .agg(
                *columns(
                    is_citywide="grouping(peers) = 1", occurrences="sum(occurrences)"
                )
            )
        )
        keys = ["signal", "is_citywide", "peers"]
        p10, median, p90 = (
            f"{quantile_expr(Fraction(decile, 10))} / {_STEPS}" for decile in (1, 5, 9)
        )
        aggregates = columns(
            trips="sum(occurrences)",
            centre=median,
            spread=f"greatest(({p90} - {p10}) / {literal(_INTERDECILE_RANGE)}, {literal(self.min_spread)})",
        )
        baselines = rank_values(histograms, keys).groupBy(*keys).agg(*aggregates)
        write_parquet(
            baselines.filter(f"is_citywide OR trips >= {self.min_peers}"),
            child(path, "norms"),
        )

    def score(self, silver: DataFrame, path: str) -> DataFrame:
        """Add each signal's z-score, their L2 norm as ``anomaly_score``, the ``main_signal`` and ``is_anomaly``."""
        baselines = read_parquet(silver.sparkSession, child(path, "norms"))
        citywide = {
            row.signal: (row.centre, row.spread)
            for row in baselines.filter("is_citywide").collect()
        }
        peer_baselines = broadcast_if_small(baselines.filter("NOT is_citywide"))
        trips, z_scores = _with_signals(silver, path), {}
        for name, _, _ in _SIGNALS:
            signal_baselines = peer_baselines.filter(
                f"signal = {literal(name)}"
            ).selectExpr(
                *(
                    f"{column} AS {name}_{column}"
                    for column in ("peers", "centre", "spread")
                )
            )
            trips = trips.join(signal_baselines, f"{name}_peers", "left")
            centre, spread = map(literal, citywide.get(name, (None, None)))
            z_scores[f"{name}_z"] = (
                f"coalesce(({name}_value - {name}_centre) / {name}_spread, ({name}_value - {centre}) / {spread}, 0)"
            )
        l2_norm = f"sqrt({' + '.join(f'{z} * {z}' for z in z_scores)})"
        abs_z = ", ".join(
            f"named_struct('size', abs({name}_z), 'name', {literal(name)})"
            for name, _, _ in _SIGNALS
        )
        return trips.select(*silver.columns, *columns(**z_scores)).selectExpr(
            "*",
            f"{l2_norm} AS anomaly_score",
            f"greatest({abs_z}).name AS main_signal",
            f"{l2_norm} > {literal(self.threshold)} AS is_anomaly",
        )


def _with_signals(silver: DataFrame, path: str) -> DataFrame:
    return (
        FareModel()
        .predict(silver, child(path, "tariffs"))
        .selectExpr(
            "*",
            *(f"{signal.value} AS {signal.name}_value" for signal in _SIGNALS),
            *(f"{signal.peers} AS {signal.name}_peers" for signal in _SIGNALS),
        )
    )
