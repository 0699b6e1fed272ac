"""Forecast pickups per zone and cluster zones by their hourly demand profile."""

from datetime import datetime, time, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from meterlake.functions.clock import HOUR, clock_seconds, clock_time
from meterlake.functions.expressions import columns, literal
from meterlake.functions.features import HOUR_SLOT, PICKUP_SECOND, is_weekend
from meterlake.functions.rules import Period
from meterlake.sources.workspace import materialize

_WEEK_HOURS = 7 * 24
_PROFILE_SLOTS = 2 * 24
_CLUSTERING_ATTEMPTS = 20


def forecast_next_week(
    silver: DataFrame, training_period: Period, prior_pickups: float = 10.0
) -> DataFrame:
    """Return forecast and actual pickups per zone for each hour of the week after the training period.

    The baseline is the zone's share of the citywide weekly seasonality. It is scaled by the zone's observed-to-baseline
    ratio for that weekday or weekend hour, which is shrunk towards 1 unless pickups far exceed ``prior_pickups``.
    """
    weeks, remaining_days = divmod(training_period.days, 7)
    if remaining_days:
        raise ValueError("the training period must be whole weeks")
    start = clock_seconds(
        literal(datetime.combine(training_period.last + timedelta(days=1), time()))
    )
    slot = f"int(pmod({PICKUP_SECOND} - {start}, {_WEEK_HOURS * HOUR}) div {HOUR})"
    hourly = (
        silver.filter(
            Period(
                training_period.first, training_period.last + timedelta(days=7)
            ).holds()
        )
        .groupBy("pulocationid", *columns(slot=slot))
        .agg(
            *columns(
                seen=f"count_if({PICKUP_SECOND} < {start})",
                actual=f"count_if({PICKUP_SECOND} >= {start})",
            )
        )
        .groupBy("pulocationid")
        .agg(
            *columns(
                in_zone="sum(seen)",
                slots="map_from_entries(collect_list(struct(slot, struct(seen, actual))))",
            )
        )
        .filter("in_zone > 0")
        .selectExpr("*", f"explode(sequence(0, {_WEEK_HOURS - 1})) AS slot")
        .selectExpr(
            "pulocationid",
            "in_zone",
            f"{clock_time(f'{start} + slot * {HOUR}')} AS hour_start",
            "coalesce(slots[slot].seen, 0) AS seen",
            "coalesce(slots[slot].actual, 0) AS actual_pickups",
        )
    )
    city_window = "OVER (PARTITION BY hour_start)"
    zone_hour_window = f"OVER (PARTITION BY pulocationid, {is_weekend('dayofweek(hour_start)')}, hour(hour_start))"
    prior = literal(prior_pickups)
    correction = f"(sum(seen) {zone_hour_window} + {prior}) / (sum(by_rhythm) {zone_hour_window} + {prior})"
    return hourly.selectExpr(
        "*",
        f"in_zone / sum(in_zone) {city_window} * sum(seen) {city_window} AS by_rhythm",
    ).selectExpr(
        "pulocationid",
        "hour_start",
        "actual_pickups",
        f"by_rhythm * {correction} / {weeks} AS forecast_pickups",
    )


def demand_profiles(silver: DataFrame, min_trips: int = 30) -> DataFrame:
    """Compute each zone's ``profile``: the distribution of its trips over 24 weekday and 24 weekend hours."""
    profile_expr = f"transform(sequence(0, {_PROFILE_SLOTS - 1}), slot -> coalesce(slots[slot], 0) / trips)"
    return (
        silver.groupBy("pulocationid", *columns(slot=HOUR_SLOT))
        .agg(*columns(trips="count(*)"))
        .groupBy("pulocationid")
        .agg(
            *columns(
                trips="sum(trips)",
                slots="map_from_entries(collect_list(struct(slot, trips)))",
            )
        )
        .filter(f"trips >= {min_trips}")
        .selectExpr("pulocationid", "trips", f"{profile_expr} AS profile")
    )


def cluster_zones(
    silver: DataFrame, num_clusters: int = 4, min_trips: int = 30, seed: int = 42
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` trips by demand profile using k-means.

    ``cluster_id`` is the cluster's smallest zone id. Returns fewer than ``num_clusters`` clusters only if there are
    fewer distinct profiles.
    """
    profiles = materialize(demand_profiles(silver, min_trips).orderBy("pulocationid"))
    if profiles.select("profile").distinct().count() <= num_clusters:
        assignments = profiles.selectExpr("*", "profile AS centre")
    else:
        assignments = _with_centres(profiles, num_clusters, seed)
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    return assignments.selectExpr(
        "pulocationid",
        "trips",
        "min(pulocationid) OVER (PARTITION BY centre) AS cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def _with_centres(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence and add each profile's ``centre``, retrying with a new seed if a cluster is empty."""
    points = profiles.withColumn("features", array_to_vector(profiles["profile"]))
    for attempt in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            tol=1e-12,
            maxIter=1000,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            centres = (
                f"array({', '.join(map(literal, centre.tolist()))})"
                for centre in model.clusterCenters()
            )
            return model.transform(points).selectExpr(
                "*", f"array({', '.join(centres)})[prediction] AS centre"
            )
    raise RuntimeError(
        f"k-means left a cluster empty in all of {_CLUSTERING_ATTEMPTS} attempts"
    )
