"""A vantage-point tree (Yianilos, SODA 1993) for batched nearest-neighbour search over one shard.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit
sphere with one extra coordinate (Bachrach et al., RecSys 2014). In that space, a smaller distance from a
normalised query means a larger inner product, and the triangle inequality holds.
"""

from typing import NamedTuple

import numpy as np

# Exceeds the rounding error of a distance on the unit sphere, so that rounding never prunes a neighbour.
_DISTANCE_TOLERANCE = 1e-6


class _Fork(NamedTuple):
    """An internal node. Points within ``radius`` of the vantage point are inside. Leaves are arrays of row indices."""

    vantage: np.ndarray
    radius: float
    inside: "_Fork | np.ndarray"
    outside: "_Fork | np.ndarray"


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 128):
        self.ids, self.vectors = ids, vectors
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        self.points = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        ) / np.sqrt(squared_norms.max())
        self.root = self._grow(np.arange(len(ids)), leaf_size)

    def _grow(self, row_idx: np.ndarray, leaf_size: int) -> _Fork | np.ndarray:
        """Build a subtree from rows sorted by distance to the parent's vantage point, pivoting on the farthest."""
        if len(row_idx) <= leaf_size:
            return row_idx
        vantage = self.points[row_idx[-1]]
        distances = _cosine_to_euclidean(self.points[row_idx] @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(row_idx) // 2
        inside, outside = (
            self._grow(row_idx[side], leaf_size) for side in (order[:mid], order[mid:])
        )
        return _Fork(vantage, distances[order[mid]], inside, outside)


class KnnSearch:
    """Search a tree for each query's ``k`` nearest neighbours, excluding rows with the query's own id.

    A node's far subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th
    best distance. ``compared`` counts the query-row pairs that were not pruned.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = ids
        self._vectors = vectors
        self._k = k
        self._relaxation = relaxation
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self._points = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        self._nearest = np.full((len(ids), k), np.inf)
        self._seen: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._waiting = 0
        self.compared = 0
        query_idx = np.arange(len(ids))
        # The first pass scans only each query's own leaf, so that the full traversal starts with a pruning bound.
        for is_first_pass in (True, False):
            self._walk(tree.root, query_idx, np.full(len(ids), -np.inf), is_first_pass)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and inner products, with up to ``k`` entries per query."""
        query_idx, row_idx, _, scores = self._best()
        return self._query_ids[query_idx], self._tree.ids[row_idx], scores

    def _walk(
        self,
        node: _Fork | np.ndarray,
        query_idx: np.ndarray,
        lower_bounds: np.ndarray,
        is_first_pass: bool,
    ) -> None:
        """Traverse the subtree at ``node`` for the queries that cannot prune it.

        ``lower_bounds`` holds each query's minimum possible distance to ``node``, or -inf on the path to its own leaf.
        """
        if is_first_pass:
            should_visit = np.isinf(lower_bounds)
        else:
            should_visit = (
                lower_bounds - _DISTANCE_TOLERANCE
            ) * self._relaxation <= self._nearest[query_idx, -1]
        query_idx = query_idx[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if not len(query_idx):
            return
        if not isinstance(node, _Fork):
            self._scan(
                node,
                query_idx if is_first_pass else query_idx[np.isfinite(lower_bounds)],
            )
            return
        margins = (
            _cosine_to_euclidean(self._points[query_idx] @ node.vantage) - node.radius
        )
        self._walk(
            node.inside,
            query_idx,
            np.where(margins < 0, lower_bounds, np.maximum(lower_bounds, margins)),
            is_first_pass,
        )
        self._walk(
            node.outside,
            query_idx,
            np.where(margins < 0, np.maximum(lower_bounds, -margins), lower_bounds),
            is_first_pass,
        )

    def _scan(self, row_idx: np.ndarray, query_idx: np.ndarray) -> None:
        distances = _cosine_to_euclidean(
            self._points[query_idx] @ self._tree.points[row_idx].T
        )
        self.compared += distances.size
        is_self_match = self._query_ids[query_idx, None] == self._tree.ids[row_idx]
        distances[is_self_match] = np.inf
        nearest = np.partition(
            np.hstack([self._nearest[query_idx], distances]), self._k - 1, axis=1
        )[:, : self._k]
        self._nearest[query_idx] = nearest
        query_pos, row_pos = np.nonzero(
            (distances <= nearest[:, -1:] + _DISTANCE_TOLERANCE) & ~is_self_match
        )
        self._seen.append(
            (query_idx[query_pos], row_idx[row_pos], distances[query_pos, row_pos])
        )
        self._waiting += len(query_pos)
        # Compact the candidate buffer, which would otherwise keep growing when there are many ties.
        if self._waiting > 16 * self._nearest.size:
            self._seen, self._waiting = [self._best()[:3]], 0

    def _best(self) -> tuple[np.ndarray, ...]:
        """Return the query index, row index, distance and inner product of each query's current top-k candidates.

        Ties are broken by the smaller id. Products are summed in dimension order, so identical vectors get
        identical scores in every shard.
        """
        query_idx, row_idx, distances = map(np.concatenate, zip(*self._seen))
        within_bound = distances <= self._nearest[query_idx, -1] + _DISTANCE_TOLERANCE
        query_idx = query_idx[within_bound]
        row_idx = row_idx[within_bound]
        distances = distances[within_bound]
        scores = np.zeros(len(row_idx))
        for query_coords, row_coords in zip(self._vectors.T, self._tree.vectors.T):
            scores += query_coords[query_idx] * row_coords[row_idx]
        order = np.lexsort((self._tree.ids[row_idx], -scores, query_idx))
        top_k = order[cumcount_sorted(query_idx[order]) < self._k]
        return query_idx[top_k], row_idx[top_k], distances[top_k], scores[top_k]


def cumcount_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of preceding equal values for each element of a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
