"""Measure distribution drift between two sets of trips."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.operators.quantiles import quantile_expr, rank_values_in_bands

# Maps each monitored measure to its positive-valued silver column.
DRIFT_MEASURES = {
    "fare_amount": "fare_amount",
    "trip_distance": "trip_distance",
    "total_amount": "total_amount",
    "minutes": "trip_duration_minutes",
}


def measure_drift(
    archive: DataFrame,
    current: DataFrame,
    measures: Mapping[str, str] = DRIFT_MEASURES,
    bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) of each measure, returning one row per measure and bin.

    Bin edges are the archive's exact quantiles. A pseudocount of 0.5 is added to every bin so that empty bins
    have a finite PSI term. Returns no rows if either input is empty.
    """
    bin_edges = _compute_bin_edges(archive, measures, bins)
    counts = (
        _count_by_bin(archive, measures, bin_edges, "archive_count")
        .join(
            _count_by_bin(current, measures, bin_edges, "current_count"),
            ["measure", "bin"],
        )
        .selectExpr(
            "*",
            "sum(archive_count) OVER (PARTITION BY measure) AS archive_trips",
            "sum(current_count) OVER (PARTITION BY measure) AS current_trips",
        )
        .filter("archive_trips > 0 AND current_trips > 0")
    )
    expected, actual = (
        f"(({prefix}_count + 0.5D) / ({prefix}_trips + {bins} / 2))"
        for prefix in ("archive", "current")
    )
    psi_terms = counts.selectExpr(
        "measure",
        "bin",
        "archive_count",
        "current_count",
        f"({actual} - {expected}) * ln({actual} / {expected}) AS drift_term",
    )
    return psi_terms.selectExpr(
        "*", "sum(drift_term) OVER (PARTITION BY measure) AS drift_index"
    )


def _compute_bin_edges(
    archive: DataFrame, measures: Mapping[str, str], bins: int
) -> dict[str, Sequence[float]]:
    """Compute the ``bins - 1`` bin edges of each measure. These are the only values collected to the driver."""
    values = archive.selectExpr(
        explode_rows(
            {"measure": literal(name), "value": expr} for name, expr in measures.items()
        )
    )
    histogram = values.groupBy("measure", "value").agg(*columns(occurrences="count(*)"))
    quantiles = ", ".join(
        quantile_expr(Fraction(edge_index, bins)) for edge_index in range(1, bins)
    )
    bin_edges = (
        rank_values_in_bands(histogram, ["measure"])
        .groupBy("measure")
        .agg(*columns(cuts=f"array({quantiles})"))
    )
    return {row.measure: row.cuts for row in bin_edges.collect()}


def _count_by_bin(
    silver: DataFrame,
    measures: Mapping[str, str],
    bin_edges: Mapping[str, Sequence[float]],
    count_col: str,
) -> DataFrame:
    """Count trips per bin in one pass by counting the trips above each edge and subtracting adjacent counts."""
    agg_exprs, bin_rows = {}, []
    for measure_index, (name, expr) in enumerate(measures.items()):
        above_counts = {
            f"above_{measure_index}_{edge_index}": f"count_if({expr} > {literal(edge)})"
            for edge_index, edge in enumerate(bin_edges.get(name, ()))
        }
        agg_exprs.update(above_counts)
        bin_rows += [
            {
                "measure": literal(name),
                "bin": literal(bin_number),
                count_col: f"{lower} - {upper}",
            }
            for bin_number, (lower, upper) in enumerate(
                zip(["all_rows", *above_counts], [*above_counts, "0"]), start=1
            )
        ]
    return silver.agg(*columns(all_rows="count(*)", **agg_exprs)).selectExpr(
        explode_rows(bin_rows)
    )
