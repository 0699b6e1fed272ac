"""Route analytics. A route is an ordered pair of pickup and drop-off zones."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import TRIP_SECONDS, UNKNOWN
from meterlake.functions.numeric import percent, rounded_sum, sum_money, to_cents
from meterlake.operators.combine import broadcast_if_small
from meterlake.operators.quantiles import (
    compute_group_quantiles,
    quantile_expr,
    rank_values,
)
from meterlake.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from meterlake.sources.workspace import materialize_with_metrics


def route_trips(silver: DataFrame) -> DataFrame:
    """Return the trip count of each route in a ``trips`` column."""
    return silver.groupBy(*ROUTE_KEYS).agg(*columns(trips="count(*)"))


def compute_route_stats(silver: DataFrame) -> DataFrame:
    """Compute volume, revenue and the exact median and 90th-percentile travel time per route.

    Trips are pre-aggregated by duration, so even a busy route ranks at most one row per valid duration in seconds.
    """
    duration_histogram = silver.groupBy(*ROUTE_KEYS, *columns(value=TRIP_SECONDS)).agg(
        *columns(
            occurrences="count(*)",
            revenue=sum_money("total_amount"),
            distance="sum(trip_distance)",
        )
    )
    agg_exprs = columns(
        trips="sum(occurrences)",
        revenue=rounded_sum("revenue"),
        avg_distance="sum(distance) / sum(occurrences)",
        median_seconds=quantile_expr(Fraction(1, 2)),
        p90_seconds=quantile_expr(Fraction(9, 10)),
    )
    return (
        rank_values(duration_histogram, ROUTE_KEYS).groupBy(*ROUTE_KEYS).agg(*agg_exprs)
    )


def detect_fare_outliers(
    silver: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` interquartile ranges above their route's upper quartile.

    Routes with fewer than ``min_trips`` trips have no reliable baseline and are excluded.
    """
    fares = silver.selectExpr(
        "vendorid",
        PICKUP,
        DROPOFF,
        *ROUTE_KEYS,
        "ratecodeid",
        f"{to_cents('fare_amount')} AS fare_cents",
    )
    quartiles = {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)}
    baselines = compute_group_quantiles(
        fares, ROUTE_KEYS, "fare_cents", quartiles
    ).filter(f"trips >= {min_trips}")
    return (
        fares.join(broadcast_if_small(baselines), list(ROUTE_KEYS))
        .filter(f"fare_cents > q3_cents + {iqr_multiplier} * (q3_cents - q1_cents)")
        .selectExpr(*fares.columns, *quartiles, "trips AS route_trips")
    )


def compute_hourly_congestion(
    silver: DataFrame, night_end_hour: int = 6, min_night_trips: int = 3
) -> DataFrame:
    """Compute the travel time index and delay per weekday and weekend hour, relative to each route's night pace.

    Unlike mean speed, this ratio controls for changes in the route mix, such as airport trips at dawn.
    All trips are included: a route with fewer than ``min_night_trips`` pickups between midnight and ``night_end_hour``
    falls back to the night pace of trips in the same whole-mile bucket, then to that of all trips. If there are no
    night trips, the index and the delay are null.
    """

    def night_sum_expr(measure: str, window: str) -> str:
        return f"sum(if(pickup_hour < {night_end_hour}, {measure}, 0)) OVER ({window})"

    def night_pace_expr(window: str) -> str:
        return f"try_divide({night_sum_expr('seconds', window)}, {night_sum_expr('miles', window)})"

    route_window = f"PARTITION BY {', '.join(ROUTE_KEYS)}"
    group_keys = ["is_weekend", "pickup_hour", "whole_miles"]
    subtotal_exprs = columns(
        trips="sum(trips)",
        seconds="sum(seconds)",
        miles="sum(miles)",
        paced_seconds="coalesce(sum(miles * pace), 0)",
        unpaced_miles="sum(if(pace IS NULL, miles, 0))",
    )
    route_pace = f"if({night_sum_expr('trips', route_window)} >= {min_night_trips}, {night_pace_expr(route_window)}, NULL)"
    fallback_pace = f"coalesce({night_pace_expr('PARTITION BY whole_miles')}, {night_pace_expr('')})"
    agg_exprs = columns(
        trips="sum(trips)",
        travel_time_index="sum(seconds) / sum(free_seconds)",
        delay_hours="sum(seconds - free_seconds) / 3600",
    )
    return (
        silver.selectExpr("*", "floor(trip_distance) AS whole_miles")
        .groupBy(*ROUTE_KEYS, *group_keys)
        .agg(
            *columns(
                trips="count(*)",
                seconds=f"sum({TRIP_SECONDS})",
                miles="sum(trip_distance)",
            )
        )
        .selectExpr("*", f"{route_pace} AS pace")
        .groupBy(*group_keys)
        .agg(*subtotal_exprs)
        .selectExpr(
            "*", f"paced_seconds + unpaced_miles * {fallback_pace} AS free_seconds"
        )
        .groupBy("is_weekend", "pickup_hour")
        .agg(*agg_exprs)
    )


def compute_borough_flows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and airport traffic between boroughs. Missing boroughs are labeled 'Unknown'.

    The zone lookup is joined to route totals rather than to individual trips.
    """

    def alias_zone_lookup(prefix: str, join_key: str) -> DataFrame:
        return zones.selectExpr(
            f"locationid AS {join_key}",
            f"borough AS {prefix}_borough",
            f"service_zone = 'Airport' AS {prefix}_airport",
        )

    borough_exprs = {
        name: f"coalesce({name}, {literal(UNKNOWN)})"
        for name in ("pickup_borough", "dropoff_borough")
    }
    agg_exprs = columns(
        trips="sum(trips)",
        revenue=rounded_sum("revenue"),
        airport_trips="sum(if(pickup_airport OR dropoff_airport, trips, 0))",
    )
    flows = (
        silver.groupBy(*ROUTE_KEYS)
        .agg(*columns(trips="count(*)", revenue=sum_money("total_amount")))
        .join(alias_zone_lookup("pickup", "pulocationid"), "pulocationid", "left")
        .join(alias_zone_lookup("dropoff", "dolocationid"), "dolocationid", "left")
        .groupBy(*columns(**borough_exprs))
        .agg(*agg_exprs)
    )
    share_expr = percent("trips", "sum(trips) OVER (PARTITION BY pickup_borough)")
    return flows.selectExpr("*", f"{share_expr} AS share_of_origin_pct")


def get_top_destinations(silver: DataFrame, count: int = 3) -> DataFrame:
    """Return the most common destinations per pickup zone and time of day, breaking ties by lowest zone ID."""
    origin_window = "PARTITION BY pulocationid, time_of_day"
    return (
        silver.groupBy(*ROUTE_KEYS, "time_of_day")
        .agg(*columns(trips="count(*)"))
        .selectExpr(
            "pulocationid",
            "time_of_day",
            f"row_number() OVER ({origin_window} ORDER BY trips DESC, dolocationid) AS destination_rank",
            "dolocationid",
            "trips",
            f"{percent('trips', f'sum(trips) OVER ({origin_window})')} AS share_pct",
        )
        .filter(f"destination_rank <= {count}")
    )


def find_frequent_routes(
    silver: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return routes that account for at least ``min_share`` of all trips, with their counts and the overall total.

    The counts are exact. Each task keeps one counter per route, which is no more than a frequent-items sketch of
    this precision would need, so approximating would save nothing.
    """
    route_counts, metrics = materialize_with_metrics(
        route_trips(silver), trips="coalesce(sum(trips), 0)"
    )
    return (
        route_counts.withColumn("all_trips", F.lit(metrics["trips"]).cast("bigint"))
        .filter(f"trips >= {min_share} * all_trips")
        .withColumnRenamed("trips", "estimated_trips")
    )
