"""Maximum inner product search between two blocks of integer vectors, using dual cover trees.

For a query within radius r of centre c and a vector within radius s of centre d, the inner product is at most
c·d + r|d| + s|c| + rs (Curtin and Ram, 2014). A pair of nodes is pruned if this bound is below the lowest
kth-best score among the queries in the query node.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

# Factor by which the covering radius shrinks at each level; 1.3 works better than 2 on real data.
_SCALE_BASE = 1.3
# Target number of vectors scored per matrix product before the pruning bounds are rechecked.
_VECTORS_PER_CHUNK = 512
# Relative tolerance added to bounds so that rounding error never prunes a tie.
_ROUNDING_TOLERANCE = 1e-9

_LONG = np.iinfo(np.int64)
UNSET = _LONG.min


class Cells(NamedTuple):
    """One level of a cover tree over all vectors: each node's centre, radius and number of vectors."""

    centre: np.ndarray
    radius: np.ndarray
    size: np.ndarray

    def within_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a query-by-cell mask of the cells that may contain a vector meeting the query's score threshold."""
        padded_radius = self.radius + _ROUNDING_TOLERANCE * (
            self.radius + np.linalg.norm(self.centre, axis=1)
        )
        bounds = queries @ self.centre.T + np.outer(
            np.linalg.norm(queries, axis=1), padded_radius
        )
        return np.maximum(bounds, UNSET) >= thresholds[:, None]


def select_cell_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` centres for one cover tree level, ordered so that siblings are adjacent.

    Uses farthest-first traversal. Each new centre becomes a child of the nearest existing centre.
    """
    centre_indices, paths = [0], [()]
    distance = _distances(points, points[0])
    nearest = np.zeros(len(points), np.intp)
    while len(centre_indices) < count and distance[farthest := distance.argmax()]:
        paths.append((*paths[nearest[farthest]], -len(centre_indices)))
        new_distance = _distances(points, points[farthest])
        nearest[new_distance < distance], distance = len(centre_indices), np.minimum(
            new_distance, distance
        )
        centre_indices.append(farthest)
    return points[[idx for _, idx in sorted(zip(paths, centre_indices))]]


class CoverTree:
    """A tree of nested balls centred on input points. Nodes are array indices, with the root at 0.

    A node's children cover it at the next smaller scale, their centres are more than that scale apart,
    and the first child shares its parent's centre. A node is a leaf if it has at most ``leaf_size`` points,
    or if most of them would become singleton children, since bounding one point costs as much as scoring
    it. A node's point indices are ``order[start:end]``.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.order = np.arange(len(vectors))
        self.children: list[np.ndarray] = []
        ranges = [(0, len(vectors))]
        centres = []
        radii = []
        for start, end in ranges:
            members = self.points[self.order[start:end]]
            distance = _distances(members, members[0])
            centres.append(members[0].copy())
            radii.append(distance.max())
            child_offsets = []
            if (
                end - start > leaf_size
                and (child_idx := _assign_children(members, distance)) is not None
            ):
                self.order[start:end] = self.order[start:end][
                    np.lexsort((distance, child_idx))
                ]
                child_offsets = [start, *(start + np.bincount(child_idx).cumsum())]
            self.children.append(
                np.arange(len(ranges), len(ranges) + len(child_offsets[1:]))
            )
            ranges.extend(zip(child_offsets, child_offsets[1:]))

        self.start, self.end = np.array(ranges).T
        self.centre = np.array(centres)
        self.radius = np.array(radii)
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.is_leaf = np.array([not len(children) for children in self.children])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points under the given nodes."""
        sizes = self.end[nodes] - self.start[nodes]
        return self.order[
            np.repeat(self.end[nodes] - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        ]


class DualTreeSearch:
    """Find the top k vectors for each query, excluding the query's own id. Ties go to the smaller id.

    Vectors that score below the query's entry in ``thresholds`` are ignored.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        data: CoverTree,
        ids: np.ndarray,
        k: int,
        thresholds: np.ndarray | int = UNSET,
    ):
        self.floors = np.full(len(query_ids), thresholds)
        self.queries = queries
        self.query_ids = query_ids
        self.data = data
        self.ids = ids
        self.k = k
        self.best_scores = np.full((len(query_ids), k), UNSET)
        self.best_ids = np.zeros_like(self.best_scores)
        self.products_computed = 0
        self._visit(0, np.array([0]))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matches as parallel arrays of query ids, vector ids and scores."""
        row, rank = np.nonzero(self.best_scores != UNSET)
        return (
            self.query_ids[row],
            self.best_ids[row, rank],
            self.best_scores[row, rank],
        )

    def _visit(self, query_node: int, nodes: np.ndarray) -> None:
        """Search data nodes best-first for a query node, expanding the side with the larger radius."""
        queries, data = self.queries, self.data
        query_rows = queries.order[queries.start[query_node] : queries.end[query_node]]
        bounds = self._upper_bounds(query_node, nodes)
        while len(
            candidates := np.flatnonzero(bounds >= self.floors[query_rows].min())
        ):
            candidates = candidates[np.argsort(-bounds[candidates])]
            nodes = nodes[candidates]
            bounds = bounds[candidates]
            batch_size = 1 + np.searchsorted(
                (data.end[nodes] - data.start[nodes]).cumsum(), _VECTORS_PER_CHUNK
            )
            batch = nodes[:batch_size]
            prefer_data_node = queries.is_leaf[query_node] | (
                data.radius[batch] >= queries.radius[query_node]
            )
            should_expand = prefer_data_node & ~data.is_leaf[batch]
            if should_expand.any():
                expanded = np.flatnonzero(should_expand)
                children = np.concatenate(
                    [data.children[node] for node in batch[expanded]]
                )
                nodes = np.append(np.delete(nodes, expanded), children)
                bounds = np.append(
                    np.delete(bounds, expanded),
                    self._upper_bounds(query_node, children),
                )
            elif queries.is_leaf[query_node]:
                for tile in product(
                    _split_into_chunks(query_rows),
                    _split_into_chunks(data.members(batch)),
                ):
                    self._score(*tile)
                nodes = nodes[batch_size:]
                bounds = bounds[batch_size:]
            else:
                for child in queries.children[query_node]:
                    self._visit(child, nodes)
                return

    def _upper_bounds(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        query_norm = self.queries.norm[query_node]
        data_norms = self.data.norm[nodes]
        norm_bound = (query_norm + self.queries.radius[query_node]) * (
            data_norms + self.data.radius[nodes]
        )
        bounds = (
            self.data.centre[nodes] @ self.queries.centre[query_node]
            - query_norm * data_norms
            + norm_bound * (1 + _ROUNDING_TOLERANCE)
        )
        return np.maximum(bounds, UNSET)

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        scores = self._products(query_rows, data_rows)
        self.products_computed += scores.size
        scores[self.query_ids[query_rows, None] == self.ids[data_rows]] = UNSET
        thresholds = self.floors[query_rows, None]
        if thresholds.min() == UNSET and len(data_rows) > self.k:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k)[:, -self.k, None]
            )
        row, column = np.divmod(np.flatnonzero(scores >= thresholds), len(data_rows))
        merged_rows = np.append(np.arange(len(query_rows)).repeat(self.k), row)
        merged_scores = np.append(self.best_scores[query_rows], scores[row, column])
        merged_ids = np.append(self.best_ids[query_rows], self.ids[data_rows[column]])
        ranked = np.lexsort((merged_ids, ~merged_scores, merged_rows))
        top_k = ranked[
            np.searchsorted(merged_rows[ranked], np.arange(len(query_rows)))[:, None]
            + np.arange(self.k)
        ]
        self.best_scores[query_rows], self.best_ids[query_rows] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self.floors[query_rows] = np.maximum(
            self.floors[query_rows], self.best_scores[query_rows, -1]
        )

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products: in float64 if all sums fit in 53 bits, else as Python ints clipped to int64."""
        queries, data = self.queries, self.data
        if (queries.norm[0] + queries.radius[0]) * (
            data.norm[0] + data.radius[0]
        ) < 2.0**52:
            return (queries.points[query_rows] @ data.points[data_rows].T).astype(
                np.int64
            )
        exact = (
            queries.vectors[query_rows].astype(object)
            @ data.vectors[data_rows].astype(object).T
        )
        return exact.clip(-_LONG.max, _LONG.max).astype(np.int64)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, max(1, len(rows) // _VECTORS_PER_CHUNK))


def _assign_children(points: np.ndarray, distance: np.ndarray) -> np.ndarray | None:
    """Return the child index assigned to each point, or None if the node should be a leaf.

    Centres are chosen greedily, starting from the first point and then taking the first uncovered point.
    ``distance`` is updated in place with each point's distance to its assigned centre.
    """
    scale = distance.max() / _SCALE_BASE
    child_idx = np.zeros(len(points), np.intp)
    uncovered = np.flatnonzero(distance > scale)
    while len(uncovered) and 2 * child_idx[uncovered[0]] < len(points):
        child_idx[uncovered] += 1
        distance[uncovered] = _distances(points[uncovered], points[uncovered[0]])
        uncovered = uncovered[distance[uncovered] > scale]
    return child_idx if scale and not len(uncovered) else None
