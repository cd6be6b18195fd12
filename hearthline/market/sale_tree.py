"""A k-d tree over the sales in one dense grid cell, with nearest-neighbour search vectorized across queries."""

import math

import numpy as np
import pyarrow as pa

from hearthline.functions.geometry import MEAN_EARTH_RADIUS_METRES

LEAF_SIZE = 16

_NO_SALE_SENTINEL = np.iinfo(np.int64).max


def haversine(north: np.ndarray, east: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return the haversine of the central angle between points, which increases monotonically with distance.

    ``north`` and ``east`` are the latitude and longitude differences in degrees, and ``cosines`` is the
    product of the cosines of the two latitudes.
    """
    return (
        np.sin(np.radians(north) / 2) ** 2 + cosines * np.sin(np.radians(east) / 2) ** 2
    )


class SaleKDTree:
    """A k-d tree of sales, split at the median of the wider spatial axis. Node n has children 2n and 2n + 1.

    Each node stores the latitude, longitude and day bounds of its sales. A query prunes nodes that are
    outside its date window or farther away than its current k-th nearest neighbour.
    """

    def __init__(self, sales: pa.Table):
        self.points = _to_point_array(sales)
        self.row_ids = sales["row_id"].to_numpy()
        self.keys, self.has_key = _to_keys_and_mask(sales["listing_key"])
        self.depth = math.ceil(math.log2(max(len(sales) / LEAF_SIZE, 1)))
        order = np.arange(len(sales))
        self.low, self.high = np.zeros((2, 2 ** (self.depth + 1), 3))
        for level in range(self.depth + 1 if len(sales) else 0):
            nodes = slice(2**level, 2 ** (level + 1))
            offsets = np.arange(2**level + 1) * len(sales) // 2**level
            self.low[nodes] = np.minimum.reduceat(self.points[order], offsets[:-1])
            self.high[nodes] = np.maximum.reduceat(self.points[order], offsets[:-1])
            node_idx = np.repeat(np.arange(2**level), np.diff(offsets))
            split_axis = (self.high[nodes] - self.low[nodes])[:, :2].argmax(axis=1)
            order = order[
                np.lexsort([self.points[order, split_axis[node_idx]], node_idx])
            ]
        offsets = np.arange(2**self.depth + 1) * len(sales) // 2**self.depth
        leaf_slots = offsets[:-1, None] + np.arange(LEAF_SIZE)
        self.leaves = np.append(order, -1)[
            np.where(leaf_slots < offsets[1:, None], leaf_slots, -1)
        ]

    def nearest(
        self, homes: pa.Table, count: int, metres: float, max_age_days: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (home, sale) row indices for each home's ``count`` nearest sales within about ``metres``.

        Ties are broken by row ID.
        """
        points, (excluded_keys, has_excluded_key) = _to_point_array(
            homes
        ), _to_keys_and_mask(homes["excluded_key"])
        cosines = np.cos(np.radians(points[:, 0]))
        distances = np.full(
            (len(homes), count),
            math.sin(1.001 * metres / MEAN_EARTH_RADIUS_METRES / 2) ** 2,
        )
        neighbours = np.full((len(homes), count), -1)
        stacks = np.ones((len(homes), self.depth + 2), np.int64)
        stack_sizes = np.full(len(homes), min(len(self.points), 1))

        def distance_lower_bound(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            low = self.low[nodes]
            high = self.high[nodes]
            query_points = points[queries]
            deltas = np.clip(query_points, low, high) - query_points
            min_cos_lat = np.cos(
                np.radians(np.maximum(np.abs(low[:, 0]), np.abs(high[:, 0])))
            )
            in_date_window = (low[:, 2] < query_points[:, 2]) & (
                high[:, 2] >= query_points[:, 2] - max_age_days
            )
            return np.where(
                in_date_window,
                haversine(deltas[:, 0], deltas[:, 1], cosines[queries] * min_cos_lat),
                np.inf,
            )

        def update_neighbours(queries: np.ndarray, sales: np.ndarray) -> None:
            deltas = self.points[sales] - points[queries, None]
            is_excluded = (
                has_excluded_key[queries, None]
                & self.has_key[sales]
                & (self.keys[sales] == excluded_keys[queries, None])
            )
            is_eligible = (
                (sales >= 0)
                & (deltas[..., 2] < 0)
                & (deltas[..., 2] >= -max_age_days)
                & ~is_excluded
            )
            cos_products = cosines[queries, None] * np.cos(
                np.radians(self.points[sales, 0])
            )
            leaf_distances = np.where(
                is_eligible,
                haversine(deltas[..., 0], deltas[..., 1], cos_products),
                np.inf,
            )
            candidate_distances = np.hstack([distances[queries], leaf_distances])
            candidates = np.hstack([neighbours[queries], sales])
            top_k = np.lexsort(
                [
                    np.where(
                        candidates >= 0, self.row_ids[candidates], _NO_SALE_SENTINEL
                    ),
                    candidate_distances,
                ]
            )[:, :count]
            distances[queries], neighbours[queries] = (
                np.take_along_axis(arr, top_k, 1)
                for arr in (candidate_distances, candidates)
            )

        while len(queries := np.flatnonzero(stack_sizes)):
            stack_sizes[queries] -= 1
            nodes = stacks[queries, stack_sizes[queries]]
            should_visit = (
                distance_lower_bound(queries, nodes) <= distances[queries, -1]
            )
            is_leaf = nodes >= len(self.leaves)
            update_neighbours(
                queries[should_visit & is_leaf],
                self.leaves[nodes[should_visit & is_leaf] - len(self.leaves)],
            )
            queries, left = (
                queries[should_visit & ~is_leaf],
                2 * nodes[should_visit & ~is_leaf],
            )
            nearer_child = left + (
                distance_lower_bound(queries, left + 1)
                < distance_lower_bound(queries, left)
            )
            (
                stacks[queries, stack_sizes[queries]],
                stacks[queries, stack_sizes[queries] + 1],
            ) = (nearer_child ^ 1, nearer_child)
            stack_sizes[queries] += 2
        return np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]


def _to_point_array(rows: pa.Table) -> np.ndarray:
    return np.column_stack(
        [rows[name].to_numpy() for name in ("latitude", "longitude", "day")]
    )


def _to_keys_and_mask(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return column.fill_null(0).to_numpy(), column.is_valid().to_numpy()
