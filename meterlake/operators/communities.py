"""Detect service areas: communities of zones with more trips among themselves than with the rest of the city.

The algorithm optimizes weighted modularity with a variant of the Louvain method (Blondel et al., 2008), where
each step is a join and an aggregation. Zones move to the neighbouring community with the highest modularity gain.
When moves stop improving modularity, communities are merged. Both phases repeat until convergence.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterlake.functions.expressions import explode_rows, columns, literal
from meterlake.operators.routes import route_trips
from meterlake.sources.workspace import (
    materialize_with_metrics,
    materialize_parquet_with_metrics,
)


def detect_zone_communities(
    silver: DataFrame, zones: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Assign each zone that has inter-zone trips to a ``community``, identified by its smallest zone id.

    In the result, no zone move or community merge would increase modularity by more than ``tolerance``. The search
    starts from singleton communities, and restarts from the boroughs if they score higher than its first result.
    """
    graph = _ZoneGraph(silver)
    best = graph.improve(
        graph.rate(graph.zones.selectExpr("*", "zone AS area")), tolerance
    )
    boroughs = graph.zones.join(
        zones.selectExpr("locationid AS zone", "borough"), "zone", "left"
    )
    baseline = graph.rate(
        boroughs.selectExpr(
            "zone", "degree", "min(zone) OVER (PARTITION BY borough) AS area"
        )
    )
    if baseline.modularity > best.modularity:
        best = graph.improve(baseline, tolerance)
    return best.zones.selectExpr(
        "zone AS locationid",
        "degree AS linked_trips",
        "min(zone) OVER (PARTITION BY area) AS community",
    )


class _CommunityAssignment(NamedTuple):
    """Each zone's ``area``, its ``best_area`` and the modularity ``gain`` of moving there, plus overall metrics."""

    zones: DataFrame
    modularity: float
    total_gain: float
    keenest_zone: int | None


class _ZoneGraph:
    """Weighted zone graph with edges in both directions. A zone's ``degree`` is the sum of its edge weights."""

    def __init__(self, silver: DataFrame) -> None:
        # Add a zero-weight self-loop to each zone so that its current area is always a candidate.
        endpoints = [("pulocationid", "dolocationid"), ("dolocationid", "pulocationid")]
        edges_expr = explode_rows(
            {"zone": zone, "other": other, "weight": weight}
            for zone, neighbour in endpoints
            for other, weight in ((neighbour, "trips"), (zone, "0L"))
        )
        edges = (
            route_trips(silver.filter("pulocationid != dolocationid"))
            .selectExpr(edges_expr)
            .groupBy("zone", "other")
            .agg(*columns(weight="sum(weight)"))
            .selectExpr("*", "sum(weight) OVER (PARTITION BY zone) AS degree")
        )
        self.ties, metrics = materialize_parquet_with_metrics(
            edges, weight="coalesce(sum(weight), 1)"
        )
        self.total = literal(float(metrics["weight"]))
        self.zones = self.ties.filter("zone = other").selectExpr("zone", "degree")

    def improve(
        self, assignment: _CommunityAssignment, tolerance: float
    ) -> _CommunityAssignment:
        """Iterate until no step gains more than ``tolerance``. Each step increases modularity, so this terminates."""
        for iteration in count():
            if assignment.total_gain > tolerance:
                assignment = self._move_zones(assignment, seed=iteration)
            elif merged := self._merge_areas(assignment, tolerance):
                assignment = merged
            else:
                break
        return assignment

    def rate(self, members: DataFrame) -> _CommunityAssignment:
        """Compute the modularity of a zone-to-area assignment and find each zone's best move."""
        areas = members.selectExpr(
            "zone AS other", "area", "sum(degree) OVER (PARTITION BY area) AS volume"
        )
        candidates = (
            self.ties.join(areas, "other")
            .repartition("zone")
            .groupBy("zone", "degree", "area", "volume")
            .agg(*columns(weight="sum(weight)", is_own="bool_or(zone = other)"))
            .selectExpr(
                "*",
                f"weight - degree / {self.total} * (volume - if(is_own, degree, 0)) AS pull",
            )
        )
        own_area_filter = "FILTER (WHERE is_own)"
        best_moves = candidates.groupBy("zone", "degree").agg(
            *columns(
                area=f"max(area) {own_area_filter}",
                best_area="max(struct(pull, area)).area",
                is_larger=f"max(struct(pull, area, volume)).volume > max(volume) {own_area_filter}",
                gain=f"2 * (max(pull) - max(pull) {own_area_filter}) / {self.total}",
                share=f"max(weight - degree / {self.total} * volume) {own_area_filter} / {self.total}",
            )
        )
        zones, metrics = materialize_with_metrics(
            best_moves,
            modularity="coalesce(sum(share), 0)",
            total_gain="coalesce(sum(gain), 0)",
            keenest_zone="max(struct(gain, zone)).zone",
        )
        return _CommunityAssignment(zones, **metrics)

    def _move_zones(
        self, assignment: _CommunityAssignment, seed: int
    ) -> _CommunityAssignment:
        """Move a batch of zones, or only the highest-gain zone if the batch does not improve modularity.

        Only about half of the moves to a smaller area are applied, so two zones cannot swap areas indefinitely.
        """

        def apply_moves(condition: str) -> _CommunityAssignment:
            return self.rate(
                assignment.zones.selectExpr(
                    "zone", "degree", f"if({condition}, best_area, area) AS area"
                )
            )

        batch = apply_moves(f"gain > 0 AND (is_larger OR hash(zone, '{seed}') > 0)")
        return (
            batch
            if batch.modularity > assignment.modularity
            else apply_moves(f"zone = {assignment.keenest_zone}")
        )

    def _merge_areas(
        self, assignment: _CommunityAssignment, tolerance: float
    ) -> _CommunityAssignment | None:
        """Merge areas that are mutual best matches. These pairs are disjoint, so their gains are additive."""
        members = assignment.zones.selectExpr(
            "zone", "degree", "area", "sum(degree) OVER (PARTITION BY area) AS volume"
        )
        gain = f"2 * (sum(weight) - double(volume) * partner_volume / {self.total}) / {self.total}"
        best_pairs, metrics = materialize_parquet_with_metrics(
            self.ties.join(members.drop("degree"), "zone")
            .join(
                members.selectExpr(
                    "zone AS other", "area AS partner", "volume AS partner_volume"
                ),
                "other",
            )
            .filter("area != partner")
            .groupBy("area", "volume", "partner", "partner_volume")
            .agg(*columns(gain=gain))
            .filter("gain > 0")
            .groupBy("area")
            .agg(
                *columns(gain="max(gain)", partner="max(struct(gain, partner)).partner")
            ),
            gain="coalesce(max(gain), 0)",
        )
        if metrics["gain"] <= tolerance:
            return None
        reversed_pairs = best_pairs.selectExpr("partner AS area", "area AS partner")
        mutual_pairs = best_pairs.join(reversed_pairs, ["area", "partner"], "left_semi")
        paired_members = members.join(mutual_pairs, "area", "left")
        return self.rate(
            paired_members.selectExpr("zone", "degree", "least(area, partner) AS area")
        )
