"""A KD-tree for batched nearest-neighbour search over the integer vectors of one shard.

Both metrics are expressed as a *distance*, where lower is better: the negated inner product or the squared Euclidean
distance. All arithmetic is exact, falling back to Python integers where int64 could overflow.
"""

from __future__ import annotations

import heapq
import io

import numpy as np

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# Sentinel distance and id for a neighbour that has not been found yet.
NO_NEIGHBOUR = np.iinfo(np.int64).max

# Distances are clipped to this magnitude.
OUT_OF_RANGE = NO_NEIGHBOUR - 1


class KDTree:
    """A balanced KD-tree stored in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Attributes:
        ids, points: The ids and vectors, ordered so that each node's rows are contiguous.
        spans: The half-open row range ``[start, stop)`` of each node.
        lows, highs: The lower and upper corners of each node's minimum bounding box.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        spans: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ):
        self.ids = ids
        self.points = points
        self.spans = spans
        self.lows = lows
        self.highs = highs

    @staticmethod
    def build(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree by median splits on each node's widest dimension until no leaf exceeds ``leaf_size`` points."""
        n_internal_nodes = (1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()) - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        lows = []
        highs = []
        for node in range(2 * n_internal_nodes + 1):
            start, stop = spans[node]
            node_points = points[order[start:stop]]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if node < n_internal_nodes:
                mid = len(node_points) // 2
                order[start:stop] = order[start:stop][
                    np.argpartition(
                        node_points[:, np.argmax(highs[-1] - lows[-1])], mid
                    )
                ]
                spans += [(start, start + mid), (start + mid, stop)]
        return KDTree(
            ids[order], points[order], np.array(spans), np.array(lows), np.array(highs)
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting its points to the smallest signed integer dtype that fits."""
        downcast_points = self.points.astype(
            np.min_scalar_type(min(self.points.min(), ~self.points.max(), -1))
        )
        stream = io.BytesIO()
        np.savez(stream, self.ids, downcast_points, self.spans, self.lows, self.highs)
        return stream.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> KDTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return KDTree(
            *[array.astype(np.int64) for array in np.load(io.BytesIO(data)).values()]
        )

    def search(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        cutoffs: np.ndarray,
        k: int,
        metric: str,
    ) -> np.ndarray:
        """Return each query's ``k`` nearest neighbours below its cutoff, as an array of ``(distance, id)`` pairs.

        Nodes are visited best-first. A query prunes a node when its lower bound for the bounding box exceeds its
        current k-th distance. ``cutoffs`` holds one ``(distance, id)`` per query, from other shards, which initializes
        that distance. Unfilled result slots keep the cutoff value. Ties are broken by lowest id.
        """
        nearest = np.repeat(cutoffs[:, None, :], k, axis=1)
        query_max_abs = _max_abs(queries)
        frontier = [
            (
                0,
                0,
                np.arange(len(queries)),
                self._bounds(0, self._widened(0, queries, query_max_abs), metric),
            )
        ]
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds <= nearest[active, -1, 0]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = self._bounds(
                        child,
                        self._widened(child, queries[active], query_max_abs),
                        metric,
                    )
                    heapq.heappush(frontier, (bounds.min(), child, active, bounds))
                continue
            rows = slice(*self.spans[node])
            active_queries = self._widened(node, queries[active], query_max_abs)
            ids = self.ids[rows]
            distances = _distances(active_queries, self.points[rows], metric)
            kth_distance, kth_id = nearest[active, -1].T[:, :, None]
            is_better = (distances < kth_distance) | (
                (distances == kth_distance) & (ids < kth_id)
            )
            if exclude_ids is not None:
                is_better &= ids != exclude_ids[active, None]
            query_idx, point_idx = np.nonzero(is_better)
            _merge_neighbours(
                nearest,
                active[query_idx],
                np.column_stack([distances[query_idx, point_idx], ids[point_idx]]),
            )
        return nearest

    def _bounds(self, node: int, queries: np.ndarray, metric: str) -> np.ndarray:
        """Return a lower bound on the distance from each query to any point in the node's bounding box."""
        low, high = self.lows[node], self.highs[node]
        if metric == INNER_PRODUCT:
            return _clip_distances(
                -(np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low)
            )
        return _clip_distances(
            np.square(queries - np.clip(queries, low, high)).sum(axis=1)
        )

    def _widened(
        self, node: int, queries: np.ndarray, query_max_abs: int
    ) -> np.ndarray:
        """Upcast queries to Python ints if components up to ``query_max_abs`` could overflow distances to the node."""
        max_diff = query_max_abs + max(
            -int(self.lows[node].min()), int(self.highs[node].max())
        )
        return (
            queries
            if max_diff**2 * queries.shape[1] < OUT_OF_RANGE
            else queries.astype(object)
        )


def _max_abs(values: np.ndarray) -> int:
    return max(-int(values.min()), int(values.max()))


def _clip_distances(distances: np.ndarray) -> np.ndarray:
    return (
        distances.clip(-OUT_OF_RANGE, OUT_OF_RANGE).astype(np.int64)
        if distances.dtype == object
        else distances
    )


def _distances(queries: np.ndarray, points: np.ndarray, metric: str) -> np.ndarray:
    points = points.astype(queries.dtype, copy=False)
    # Matrix multiplication is much faster in float64, and is exact as long as every sum stays below 2**53.
    if _max_abs(queries) * _max_abs(points) * points.shape[1] < 1 << 53:
        products = (queries.astype(float) @ points.T.astype(float)).astype(np.int64)
    else:
        products = queries @ points.T
    if metric == INNER_PRODUCT:
        return _clip_distances(-products)
    return _clip_distances(
        np.square(queries).sum(axis=1)[:, None]
        + np.square(points).sum(axis=1)
        - 2 * products
    )


def _merge_neighbours(
    nearest: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge each candidate ``(distance, id)`` into its query's sorted top-k neighbours, in place."""
    k = nearest.shape[1]
    updated_idx = np.flatnonzero(np.bincount(queries))
    query_idx = np.concatenate([np.repeat(updated_idx, k), queries])
    merged = np.concatenate([nearest[updated_idx].reshape(-1, 2), candidates])
    order = np.lexsort((merged[:, 1], merged[:, 0], query_idx))
    nearest[updated_idx] = merged[
        order[np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)]
    ]
