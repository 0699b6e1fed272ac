"""Graph algorithms with zones as nodes and routes as edges.

Trips are scanned once and aggregated to one row per route. Each iteration joins and aggregates those rows, with
reliable checkpoints in between. Only convergence metrics are collected to the driver.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.functions.features import TRIP_SECONDS
from meterlake.operators.combine import broadcast_if_small, union_by_name
from meterlake.operators.quantiles import compute_group_quantiles
from meterlake.operators.routes import route_trips
from meterlake.schemas import ROUTE_KEYS
from meterlake.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_parquet_with_metrics,
)

# Virtual node through which every random jump passes. Its ID cannot collide with a 32-bit zone ID.
_TELEPORT_NODE_ID = 2**32

_CHECKPOINT_INTERVAL = 6

# Path cost packs seconds into the high bits and edge count into the low bits, so a single min() finds the
# fastest path and breaks ties by fewest edges.
_LINK_BITS = 24


def compute_zone_pagerank(
    silver_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's pickup count, drop-off count and trip-weighted PageRank.

    With probability ``damping`` the random walk follows a trip from its current zone; otherwise, or if the zone
    has no outgoing trips, it teleports to a random zone. Iteration stops once the L1 change of a step is below
    ``tolerance``.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must be between 0 and 1")
    routes_df = materialize(route_trips(silver_df))
    endpoints_expr = explode_rows(
        [
            {"locationid": "pulocationid", "pickups": "trips", "dropoffs": "0L"},
            {"locationid": "dolocationid", "pickups": "0L", "dropoffs": "trips"},
        ]
    )
    aggregates = columns(pickups="sum(pickups)", dropoffs="sum(dropoffs)")
    zones_df, zone_metrics = materialize_with_metrics(
        routes_df.selectExpr(endpoints_expr).groupBy("locationid").agg(*aggregates),
        zones="count(*)",
    )
    if not zone_metrics["zones"]:
        return zones_df.selectExpr("*", "0D AS importance")
    transitions_df = materialize(
        _build_transitions(routes_df, zones_df, zone_metrics["zones"], damping)
    )

    initial_rank_expr = f"{literal(damping / zone_metrics['zones'])} AS chance"
    teleport_df = silver_df.sparkSession.range(1).selectExpr(
        f"{_TELEPORT_NODE_ID} AS zone", f"{literal(1 - damping)} AS chance"
    )
    ranks_df = union_by_name(
        [
            zones_df.selectExpr("bigint(locationid) AS zone", initial_rank_expr),
            teleport_df,
        ]
    )
    max_iterations = math.log(tolerance / 2) / math.log(damping)
    for _ in range(math.ceil(max_iterations / _CHECKPOINT_INTERVAL)):
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks_df = _run_pagerank_iteration(ranks_df, transitions_df)
        ranks_df, rank_metrics = materialize_with_metrics(
            ranks_df,
            change="sum(abs(chance - before))",
            in_city=f"sum(if(zone = {_TELEPORT_NODE_ID}, 0, chance))",
        )
        if rank_metrics["change"] < tolerance:
            break
    return zones_df.join(
        ranks_df.selectExpr("zone AS locationid", "chance"), "locationid"
    ).selectExpr(
        *zones_df.columns, f"chance / {literal(rank_metrics['in_city'])} AS importance"
    )


def _build_transitions(
    routes_df: DataFrame, zones_df: DataFrame, zone_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities. The teleport node replaces all-pairs jumps with two edges per zone."""
    follow_prob = literal(damping)
    teleport_prob = literal(1 - damping)
    route_edges_df = routes_df.selectExpr(
        "bigint(pulocationid) AS zone",
        "bigint(dolocationid) AS target",
        f"{follow_prob} * trips / sum(trips) OVER (PARTITION BY pulocationid) AS probability",
    )
    zone_id = "bigint(locationid)"
    teleport_id = literal(_TELEPORT_NODE_ID)
    virtual_edges_expr = explode_rows(
        [
            {
                "zone": zone_id,
                "target": teleport_id,
                "probability": f"if(pickups > 0, {teleport_prob}, 1D)",
            },
            {
                "zone": teleport_id,
                "target": zone_id,
                "probability": f"{follow_prob} / {zone_count}",
            },
            {"zone": zone_id, "target": zone_id, "probability": "0D"},
        ]
    )
    teleport_loop_df = routes_df.sparkSession.range(1).selectExpr(
        f"{teleport_id} AS zone",
        f"{teleport_id} AS target",
        f"{teleport_prob} AS probability",
    )
    return union_by_name(
        [route_edges_df, zones_df.selectExpr(virtual_edges_expr), teleport_loop_df]
    )


def _run_pagerank_iteration(
    ranks_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Run one power iteration. Every node has a self-loop, which carries its previous rank into ``before``."""
    aggregates = columns(
        chance="sum(chance * probability)",
        before="max(if(zone = target, chance, NULL))",
    )
    return (
        transitions_df.join(ranks_df, "zone")
        .groupBy("target")
        .agg(*aggregates)
        .withColumnRenamed("target", "zone")
    )


def compute_shortest_paths(silver_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between all pairs of connected zones.

    Each route with at least ``min_trips`` trips is an edge weighted by its median duration in seconds. Ties are
    broken by fewest edges. Each iteration extends only the paths that the previous iteration improved.
    """
    interzone_df = silver_df.filter("pulocationid != dolocationid")
    medians_df = compute_group_quantiles(
        interzone_df, ROUTE_KEYS, TRIP_SECONDS, {"seconds": Fraction(1, 2)}
    )
    direct_routes_df = materialize(medians_df.filter(f"trips >= {min_trips}"))
    cost_expr = f"shiftleft(seconds, {_LINK_BITS}) + 1"
    edge_count_expr = f"int(cost & {2**_LINK_BITS - 1})"
    next_hops_df = direct_routes_df.selectExpr(
        "pulocationid AS to_zone", "dolocationid AS onward", f"{cost_expr} AS step"
    )
    edges_df = broadcast_if_small(next_hops_df)
    paths_df = direct_routes_df.selectExpr(
        "pulocationid AS from_zone",
        "dolocationid AS to_zone",
        f"{cost_expr} AS cost",
        "seconds AS direct_seconds",
    )
    for path_length in count(1):
        extended_df = (
            paths_df.filter(f"{edge_count_expr} = {path_length}")
            .join(edges_df, "to_zone")
            .filter("from_zone != onward")
            .selectExpr("from_zone", "onward AS to_zone", "cost + step AS cost")
        )
        aggregates = columns(cost="min(cost)", direct_seconds="max(direct_seconds)")
        paths_df, path_metrics = materialize_parquet_with_metrics(
            union_by_name([paths_df, extended_df])
            .groupBy("from_zone", "to_zone")
            .agg(*aggregates),
            longest=f"max({edge_count_expr})",
        )
        if path_metrics["longest"] != path_length + 1:
            break
    return paths_df.selectExpr(
        "from_zone",
        "to_zone",
        f"shiftright(cost, {_LINK_BITS}) AS best_seconds",
        f"{edge_count_expr} AS links",
        "direct_seconds",
    )
