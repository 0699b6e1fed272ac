"""An M-tree for maximum inner product search (MIPS) over a bounded set of integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that gives all vectors the same norm,
and queries are padded with 0. A smaller Euclidean distance to the query then means a larger inner product, and that
distance satisfies the triangle inequality.
"""

from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_ID = -1
NO_SCORE = np.iinfo(np.int64).min


class Hits(NamedTuple):
    """Each query's top ``scores`` (padded with ``NO_SCORE``), their ``ids``, and the total ``products`` computed."""

    scores: np.ndarray
    ids: np.ndarray
    products: int


@dataclass(frozen=True)
class MTree:
    """An M-tree stored as pages of entries. Page 0 is the root, with vector 0 as its routing vector.

    The last four arrays are indexed by page and slot. An entry holds an index into ``vectors`` (``member``) and its
    distance to the page's routing vector (``parent_distance``). A routing entry also points to a ``child`` page, and
    all vectors in that subtree lie within its covering ``radius``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    member: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load top-down, splitting by rank so that the tree is balanced even if all vectors are equal."""
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        pages = []
        pending = deque([(np.arange(len(ids)), 0)])
        while pending:
            indices, routing_idx = pending.popleft()
            member = np.full(page_size, NO_ID)
            child = np.full(page_size, NO_ID)
            radius = np.zeros(page_size)
            if len(indices) <= page_size:
                member[: len(indices)] = indices
            else:
                subtree_size = page_size
                while subtree_size * page_size < len(indices):
                    subtree_size *= page_size
                for slot, group in enumerate(
                    _partition_points(points, indices, -(-len(indices) // subtree_size))
                ):
                    member[slot] = group[
                        _distances(points[group], points[group].mean(axis=0)).argmin()
                    ]
                    radius[slot] = _distances(points[group], points[member[slot]]).max()
                    pending.append((group, member[slot]))
                    child[slot] = len(pages) + len(pending)
            pages.append(
                (member, child, radius, _distances(points[member], points[routing_idx]))
            )
        return cls(ids, vectors, *map(np.stack, zip(*pages)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        prior_hits: Hits | None = None,
    ) -> Hits:
        """Return each query's exact top ``k``, excluding its own id and breaking ties by smaller id.

        Each query has a priority queue of pages ordered by lower-bound distance, and all queries advance one page
        per iteration. A query finishes when no page can match its k-th hit. An entry is pruned if its stored
        distance to the routing vector rules it out for all queries on that page. ``prior_hits`` from other trees
        are merged into the result and used for pruning from the first page.
        """
        count = len(queries)
        num_dims = min(queries.shape[1], self.vectors.shape[1])
        sq_norm_sums = _squared_norms(queries) + _squared_norms(self.vectors).max()
        # float64 multiplication is much faster, and is exact as long as every sum fits in 53 bits.
        dtype = np.float64 if sq_norm_sums.max() < 2**53 else np.int64
        queries = queries[:, :num_dims].astype(dtype)
        vectors = self.vectors[:, :num_dims].astype(dtype)
        tol = 1e-6 * np.sqrt(sq_norm_sums)

        def to_distance(query: np.ndarray, score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(sq_norm_sums[query] - 2.0 * score, 0))

        prior_hits = prior_hits or Hits(
            np.full((count, k), NO_SCORE), np.zeros((count, k), np.int64), 0
        )
        best = prior_hits.scores.copy()
        best_ids = prior_hits.ids.copy()
        queue = np.full((count, len(self.member)), np.inf)
        routing_dist = np.zeros((count, len(self.member)))
        active = np.arange(count)
        num_products = prior_hits.products + count
        queue[:, 0], routing_dist[:, 0] = 0, to_distance(active, queries @ vectors[0])
        while True:
            page = queue[active].argmin(axis=1)
            max_dist = np.where(
                best[active, -1] == NO_SCORE,
                1e300,
                to_distance(active, best[active, -1]) + tol[active],
            )
            remaining = np.flatnonzero(queue[active, page] <= max_dist)
            if not remaining.size:
                return Hits(best, best_ids, num_products)
            remaining = remaining[page[remaining].argsort()]
            active = active[remaining]
            page = page[remaining]
            max_dist = max_dist[remaining]
            queue[active, page] = np.inf

            lower_bound = (
                np.abs(routing_dist[active, page, None] - self.parent_distance[page])
                - self.radius[page]
            )
            is_candidate = (lower_bound <= max_dist[:, None]) & (
                self.member[page] != NO_ID
            )
            scores = np.zeros(is_candidate.shape, np.int64)
            group_starts = np.flatnonzero(np.diff(page, prepend=NO_ID))
            for start, end in zip(group_starts, [*group_starts[1:], len(page)]):
                slots = is_candidate[start:end].any(axis=0)
                block = (
                    queries[active[start:end]]
                    @ vectors[self.member[page[start], slots]].T
                )
                scores[start:end, slots] = block
                num_products += block.size

            has_child = self.child[page] != NO_ID
            row, slot = np.nonzero(is_candidate & has_child)
            query, child = active[row], self.child[page[row], slot]
            routing_dist[query, child] = to_distance(query, scores[row, slot])
            queue[query, child] = (
                routing_dist[query, child] - self.radius[page[row], slot]
            )

            row, slot = np.nonzero(
                is_candidate & ~has_child & (scores >= best[active, -1:])
            )
            hit_ids = self.ids[self.member[page[row], slot]]
            not_self = hit_ids != query_ids[active[row]]
            _merge_hits(
                best,
                best_ids,
                active[row][not_self],
                scores[row, slot][not_self],
                hit_ids[not_self],
            )


def _merge_hits(
    best: np.ndarray,
    best_ids: np.ndarray,
    query: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new hits into each query's top-k results, in place."""
    k = best.shape[1]
    updated_queries = np.unique(query)
    query = np.concatenate([updated_queries.repeat(k), query])
    scores = np.concatenate([best[updated_queries].ravel(), scores])
    ids = np.concatenate([best_ids[updated_queries].ravel(), ids])
    order = np.lexsort((ids, ~scores, query))
    top_k = order[
        np.searchsorted(query[order], updated_queries)[:, None] + np.arange(k)
    ]
    best[updated_queries], best_ids[updated_queries] = scores[top_k], ids[top_k]


def _partition_points(
    points: np.ndarray, members: np.ndarray, parts: int
) -> list[np.ndarray]:
    """Partition ``members`` into compact clusters of nearly equal size using balanced bisecting k-means."""
    if parts == 1:
        return [members]
    subset = points[members]
    cut = len(members) * (parts // 2) // parts
    pivot = subset[_distances(subset, subset[0]).argmax()]
    order = np.argsort(_distances(subset, pivot), kind="stable")
    for _ in range(2):
        order = np.argsort(
            subset
            @ (subset[order[cut:]].mean(axis=0) - subset[order[:cut]].mean(axis=0)),
            kind="stable",
        )
    return _partition_points(
        points, members[order[:cut]], parts // 2
    ) + _partition_points(points, members[order[cut:]], parts - parts // 2)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_norms(points - centre))
