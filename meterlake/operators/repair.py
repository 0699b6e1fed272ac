"""Imputation to recover paid trips that cleaning rejects only for a missing passenger count or invalid distance."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import explode_rows, columns, fails, literal
from meterlake.functions.rules import STANDARD_RULES, TripRules
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.quantiles import quantile_expr, rank_values_in_bands
from meterlake.schemas import ROUTE_KEYS

IMPUTATION_FLAGS = ("passenger_gap", "distance_gap")


def compute_route_medians(valid_df: DataFrame) -> DataFrame:
    """Compute each route's exact ``median_passengers`` and ``median_distance``, using the lower median.

    Equal values are counted before the shuffle, and values are ranked in narrow buckets to handle high-volume routes.
    """
    unpivot_expr = explode_rows(
        {"measure": literal(name), "value": f"double({name})"}
        for name in ("passenger_count", "trip_distance")
    )
    keys = [*ROUTE_KEYS, "measure"]
    histogram = (
        valid_df.selectExpr(*ROUTE_KEYS, unpivot_expr)
        .groupBy(*keys, "value")
        .agg(*columns(occurrences="count(*)"))
    )
    medians_df = (
        rank_values_in_bands(histogram, keys)
        .groupBy(*keys)
        .agg(*columns(median=quantile_expr(Fraction(1, 2))))
    )
    return medians_df.groupBy(*ROUTE_KEYS).agg(
        *columns(
            median_passengers="bigint(max(median) FILTER (WHERE measure = 'passenger_count'))",
            median_distance="max(median) FILTER (WHERE measure = 'trip_distance')",
        )
    )


def impute_with_route_medians(
    trips_df: DataFrame, rules: TripRules = STANDARD_RULES
) -> DataFrame:
    """Return rows flagged ``passenger_gap`` or ``distance_gap``, imputed with the route medians of valid trips.

    Passenger counts are imputed only when null, as 0 marks a test record. The imputed value is null if the route is
    unknown or has no valid trips. ``recovered`` indicates whether the imputed row is valid. Duplicates are kept.
    """
    candidates_df = trips_df.selectExpr(
        "*",
        "passenger_count IS NULL AS passenger_gap",
        f"{fails(rules.cleaning['distance'])} AS distance_gap",
    ).filter(" OR ".join(IMPUTATION_FLAGS))
    medians_df = broadcast_if_small(
        compute_route_medians(trips_df.filter(rules.is_valid))
    )
    imputed_df = candidates_df.join(medians_df, list(ROUTE_KEYS), "left").withColumns(
        {
            "passenger_count": F.expr(
                "if(passenger_gap, median_passengers, passenger_count)"
            ),
            "trip_distance": F.expr("if(distance_gap, median_distance, trip_distance)"),
        }
    )
    return imputed_df.select(
        *candidates_df.columns, *columns(recovered=f"{rules.is_valid} IS TRUE")
    )
