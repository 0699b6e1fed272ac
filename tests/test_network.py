"""Test the graph operators against dense-matrix reference implementations."""

import statistics
from itertools import combinations

import numpy as np
import pytest

from meterlake.operators import communities, network
from meterlake.queries import routes
from meterlake.queries.shared_sql import VALID_TRIPS
from meterlake.schemas import ZONE_SCHEMA
from tests.building import make_dataframe, silver, trip, values
from tests.comparing import run_sql


def rides(spark, *edges):
    """Build a silver DataFrame from (origin, destination, trip count, duration in seconds) edges."""
    return silver(
        spark,
        [
            trip(seconds=s, pulocationid=a, dolocationid=b)
            for a, b, n, s in edges
            for _ in range(n)
        ],
    )


def durations_by_route(data_dir):
    result = run_sql(
        data_dir,
        f"SELECT pulocationid, dolocationid, list(trip_seconds) FROM {VALID_TRIPS} GROUP BY ALL",
    )
    return {(a, b): seconds for a, b, seconds in zip(*result.to_pydict().values())}


def trip_matrix(edge_weights):
    zones = sorted({zone for route in edge_weights for zone in route})
    return zones, np.array(
        [[edge_weights.get((a, b), 0) for b in zones] for a in zones], float
    )


def assert_stationary(result_df, counts):
    zones, adjacency = trip_matrix(counts)
    num_zones = len(zones)
    pickups = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0, adjacency / np.maximum(pickups, 1), 1 / num_zones
    )
    expected = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    actual = sorted(result_df.collect())
    assert [row[:3] for row in actual] == list(
        zip(zones, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    np.testing.assert_allclose([row.importance for row in actual], expected, rtol=1e-7)


def test_pagerank_matches_stationary_distribution(spark, medium_tables):
    counts = {
        route: len(seconds)
        for route, seconds in durations_by_route(medium_tables).items()
    }
    assert_stationary(routes.zone_importance(spark, medium_tables), counts)


def test_pagerank_handles_dangling_nodes_self_loops_and_extreme_ids(spark):
    counts = {(1, 1): 2, (1, -5): 1, (1, 2**31 - 1): 3, (0, 1): 1, (7, 8): 1}
    assert_stationary(
        network.compute_zone_pagerank(
            rides(spark, *((*r, n, 600) for r, n in counts.items()))
        ),
        counts,
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_shortest_paths_match_floyd_warshall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    route_durations = durations_by_route(data_dir).items()
    edge_weights = {
        (a, b): statistics.median_low(seconds)
        for (a, b), seconds in route_durations
        if a != b and len(seconds) >= 3
    }
    zones, seconds = trip_matrix(edge_weights)
    cost = np.where(seconds > 0, 1000 * seconds + 1, np.inf)
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (
            zones[a],
            zones[b],
            *divmod(cost[a, b], 1000),
            edge_weights.get((zones[a], zones[b])),
        )
        for a, b in np.argwhere(np.isfinite(cost))
        if a != b
    ]
    assert (
        sorted(map(tuple, routes.zone_fastest_paths(spark, data_dir).collect()))
        == expected
    )


def test_shortest_paths_break_ties_by_fewest_hops_and_exclude_rare_routes(spark):
    trips_df = rides(
        spark,
        (1, 2, 3, 100),
        (2, 3, 3, 100),
        (1, 3, 3, 200),
        (3, 4, 3, 100),
        (1, 4, 3, 301),
        (4, 1, 2, 100),
    )
    paths_df = network.compute_shortest_paths(trips_df).filter("from_zone IN (1, 4)")
    assert sorted(map(tuple, paths_df.collect())) == [
        (1, 2, 100, 1, 100),
        (1, 3, 200, 1, 200),
        (1, 4, 300, 2, 301),
    ]


@pytest.mark.parametrize(
    "tables, at_least", [("medium_tables", 0.27), ("odd_tables", -0.005)]
)
def test_community_modularity_is_locally_optimal(spark, request, tables, at_least):
    data_dir = request.getfixturevalue(tables)
    zones, adjacency = trip_matrix(
        {(a, b): len(s) for (a, b), s in durations_by_route(data_dir).items() if a != b}
    )
    weights = adjacency + adjacency.T
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / weights.sum()
    ) / weights.sum()

    def modularity(candidate_labels):
        return modularity_matrix[
            np.equal.outer(candidate_labels, candidate_labels)
        ].sum()

    actual = sorted(routes.zone_communities(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(zip(zones, degrees))
    labels = np.array([row.community for row in actual])
    zone_ids = np.array(zones)
    assert all(label == zone_ids[labels == label].min() for label in labels)
    candidates = [
        np.where(zone_ids == zone, label, labels)
        for zone in zones
        for label in {*labels, 2**40}
    ]
    candidates += [
        np.where(labels == source, target, labels)
        for source, target in combinations(set(labels), 2)
    ]
    boroughs = dict(
        zip(
            *run_sql(data_dir, "SELECT locationid, borough FROM zone_lookup")
            .to_pydict()
            .values()
        )
    )
    candidates.append(np.array([boroughs.get(zone) for zone in zones], object))
    assert max(map(modularity, candidates)) <= modularity(labels) + 0.005
    assert modularity(labels) >= at_least


def test_two_cliques_and_a_pair_form_three_communities(spark):
    edges = [
        (a, b, 5, 600)
        for clique in ([1, 2, 3, 4], [5, 6, 7, 8])
        for a, b in combinations(clique, 2)
    ]
    trips_df = rides(spark, *edges, (4, 5, 1, 600), (20, 21, 2, 600), (30, 30, 9, 600))
    result_df = communities.detect_zone_communities(
        trips_df, make_dataframe(spark, [], ZONE_SCHEMA)
    ).orderBy("locationid")
    assert values(result_df, "community") == [1] * 4 + [5] * 4 + [20] * 2


def test_communities_fall_back_to_boroughs_without_modularity_gain(spark):
    lookup_df = make_dataframe(
        spark,
        [{"locationid": zone, "borough": "North"} for zone in (1, 2)],
        ZONE_SCHEMA,
    )
    result_df = communities.detect_zone_communities(
        rides(spark, (1, 2, 3, 600), (3, 4, 3, 600)), lookup_df, tolerance=10.0
    )
    assert values(result_df.orderBy("locationid"), "community") == [1, 1, 3, 3]


@pytest.mark.parametrize(
    "query",
    [routes.zone_importance, routes.zone_fastest_paths, routes.zone_communities],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
