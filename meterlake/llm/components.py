"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame

from meterlake.functions.expressions import columns
from meterlake.llm.frames import store, store_and_measure


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has the endpoint columns ``node`` and ``other``. Large-star and small-star steps alternate until
    the graph is a forest of stars (Kiveris et al., "Connected Components in MapReduce and Beyond"). The edge count
    never grows, long paths shrink geometrically, and no step collects a node's adjacency list.
    """
    directed = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = store(directed.filter("node != root").distinct())
    while True:
        large_star = edges.join(
            _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
        ).selectExpr(
            "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
        )
        small_star = large_star.join(_min_neighbours(large_star), "node").selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        edges, metrics = store_and_measure(
            small_star.groupBy("node", "root").agg(*columns(moved="max(moved)")),
            moves="count_if(moved)",
        )
        edges = edges.drop("moved")
        if not metrics["moves"]:
            return edges


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``(2, n)`` edges to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour.

    The result is materialised because Spark won't split skewed keys when joining directly to an aggregate.
    """
    return store(edges.groupBy("node").agg(*columns(lowest="min(root)")))
