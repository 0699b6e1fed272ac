"""Approximate percentiles and distinct counts using mergeable sketches."""

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import PICKUP_DATE, ROUTE_KEY, TRIP_SECONDS

_MEASURES = {
    "fare_amount": "fare_amount",
    "trip_distance": "trip_distance",
    "duration_seconds": f"double({TRIP_SECONDS})",
}
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Each input partition produces a sketch per zone. Merge them in batches first so no single task receives them all.
_SKETCHES_PER_MERGE = 500


def estimate_zone_percentiles(silver: DataFrame, sketch_size: int = 2048) -> DataFrame:
    """Estimate median and tail percentiles of fare, distance and duration per pickup zone and citywide (null zone).

    Builds a KLL sketch per zone and measure, then merges them into citywide sketches. Each estimate is an observed
    value; at the default sketch size, the normalized rank error is typically below 0.1%.
    """
    sketch_aggs = columns(
        **{
            name: f"kll_sketch_agg_double({expr}, {sketch_size})"
            for name, expr in _MEASURES.items()
        }
    )
    unpivot_expr = explode_rows(
        {"measure": literal(name), "sketch": name} for name in _MEASURES
    )
    quantile_exprs = {
        name: f"kll_sketch_get_quantile_double(sketch, {rank}D)"
        for name, rank in _PERCENTILES.items()
    }
    return (
        silver.selectExpr("*", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS lot")
        .groupBy("pulocationid", "lot")
        .agg(*columns(trips="count(*)"), *sketch_aggs)
        .selectExpr("pulocationid", "trips", unpivot_expr)
        .groupingSets(
            [["measure", "pulocationid"], ["measure"]], "measure", "pulocationid"
        )
        .agg(
            *columns(
                trips="sum(trips)",
                sketch=f"kll_merge_agg_double(sketch, {sketch_size})",
            )
        )
        .select("measure", "pulocationid", "trips", *columns(**quantile_exprs))
    )


def build_daily_route_sketches(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of routes per date. The default precision uses 8 KB with about 0.8% error."""
    return silver.groupBy(*columns(trip_date=PICKUP_DATE)).agg(
        *columns(trips="count(*)", routes=f"hll_sketch_agg({ROUTE_KEY}, {precision})")
    )


def estimate_active_routes(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and month-to-date distinct routes using only the daily sketches."""

    def distinct_count_expr(window: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(routes) OVER ({window}))"

    count_exprs = columns(
        routes_day="hll_sketch_estimate(routes)",
        routes_7day=distinct_count_expr(
            "ORDER BY unix_date(trip_date) RANGE 6 PRECEDING"
        ),
        routes_month_to_date=distinct_count_expr(
            "PARTITION BY trunc(trip_date, 'month') ORDER BY trip_date"
        ),
    )
    return sketches.select("trip_date", "trips", *count_exprs)
