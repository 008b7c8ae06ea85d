"""A task-local M-tree (Ciaccia, Patella and Zezula) over a bounded block of integer vectors.

The inner product is not a metric, so maximum inner product search is reduced to nearest neighbour search. Each
vector is augmented with a coordinate that raises its norm to the maximum norm, and queries are augmented with a
zero. A smaller distance to a query then means a larger inner product.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128

_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE = 2.0**52
# Pruning bounds are relaxed by this fraction of the vector norms, far more than the rounding error in a distance.
_ROUNDING_TOLERANCE = 1e-5


class Page(NamedTuple):
    """A tree node. `targets` are vector ids in a leaf, otherwise child pages whose vectors lie within `radii`."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[Page]:
    """Bulk-load a tree top-down, assigning vectors to the nearest sampled routing vector. The root is the last page."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    extra_coords = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, extra_coords])
    rng, pages = np.random.default_rng(0), []

    def compute_distances(members: np.ndarray, center: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[center], axis=1)

    def split_into_clusters(members: np.ndarray) -> list[tuple[int, np.ndarray]]:
        centers = rng.choice(
            members,
            min(PAGE_ENTRIES // 8, math.ceil(2 * len(members) / PAGE_ENTRIES)),
            False,
        )
        nearest = (points[members] @ points[centers].T).argmax(axis=1)
        groups = [(center, members[nearest == i]) for i, center in enumerate(centers)]
        # Duplicate vectors are all assigned to one center. Split oversized clusters to keep the tree shallow.
        max_size = max(PAGE_ENTRIES, len(members) // 3)
        return [
            (center, group[i : i + max_size])
            for center, group in groups
            for i in range(0, len(group), max_size)
        ]

    def add_page(members: np.ndarray, parent: int | None) -> int:
        is_leaf = len(members) <= PAGE_ENTRIES
        if is_leaf:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            clusters = split_into_clusters(members)
            entries = np.array([center for center, _ in clusters])
            targets = np.array([add_page(group, center) for center, group in clusters])
            radii = np.array(
                [compute_distances(group, center).max() for center, group in clusters]
            )
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else compute_distances(entries, parent)
        )
        pages.append(
            Page(
                is_leaf,
                targets,
                vectors[entries],
                extra_coords[entries],
                radii,
                parent_distances,
            )
        )
        return len(pages) - 1

    add_page(np.argsort(ids, kind="stable"), None)
    return pages


class BestFirstSearch:
    """Top-`k` inner product search for a batch of queries in one tree, with ties broken by the smaller id.

    Each query has its own frontier of pages, ordered by the distance lower bound from their covering radii. In each
    round all queries visit their most promising pages, so a page scores its queries in one matrix multiplication.
    """

    def __init__(
        self,
        pages: Sequence[Page],
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
    ):
        self._pages = pages
        self._queries = queries
        self._k = k
        self._excluded_ids = excluded_ids
        self._points = queries.astype(float)
        root = pages[-1]
        max_squared_norm = (
            np.square(root.vectors[0], dtype=float).sum() + root.lifts[0] ** 2
        )
        self._squares = np.square(self._points).sum(axis=1) + max_squared_norm
        self._frontier = np.full((len(queries), len(pages)), np.inf)
        self._frontier[:, -1] = 0
        self._to_parent = np.zeros_like(self._frontier)
        self._reach = np.full(len(queries), np.finfo(float).max)
        self.scores = np.full((len(queries), k), _LOWEST)
        self.ids = np.full((len(queries), k), _HIGHEST)
        self.is_found = np.zeros((len(queries), k), bool)
        self.products_computed = 0

    def run(self) -> "BestFirstSearch":
        pages_per_round = 1.0
        while True:
            best_pages = np.argsort(self._frontier, axis=1)[:, : int(pages_per_round)]
            queries, ranks = np.nonzero(
                np.take_along_axis(self._frontier, best_pages, axis=1)
                <= self._reach[:, None]
            )
            if not len(queries):
                return self
            page_ids = best_pages[queries, ranks]
            self._frontier[queries, page_ids] = np.inf
            order = np.argsort(page_ids, kind="stable")
            for page_group in np.split(
                order, np.flatnonzero(np.diff(page_ids[order])) + 1
            ):
                self._visit(page_ids[page_group[0]], queries[page_group])
            pages_per_round = min(1.6 * pages_per_round, len(self._pages))

    def _visit(self, page_id: int, queries: np.ndarray) -> None:
        page = self._pages[page_id]
        # Prune entries using stored distances and the triangle inequality, without computing inner products.
        lower_bounds = (
            np.abs(self._to_parent[queries, page_id, None] - page.parent_distances)
            - page.radii
        )
        is_candidate = lower_bounds <= self._reach[queries, None]
        queries = queries[is_candidate.any(axis=1)]
        entry_mask = is_candidate.any(axis=0)
        vectors = page.vectors[entry_mask]
        targets = page.targets[entry_mask]
        products = self._points[queries] @ vectors.T.astype(float)
        self.products_computed += products.size
        if not page.is_leaf:
            distances = np.sqrt(
                np.maximum(self._squares[queries, None] - 2 * products, 0)
            )
            self._to_parent[queries[:, None], targets] = distances
            self._frontier[queries[:, None], targets] = (
                distances - page.radii[entry_mask]
            )
        elif self._squares[queries].max(initial=0) < _MAX_EXACT_DOUBLE:
            self._offer(queries, targets, products.astype(np.int64))
        else:
            exact_products = self._queries[queries].astype(object) @ vectors.T.astype(
                object
            )
            self._offer(
                queries,
                targets,
                exact_products.clip(_LOWEST, _HIGHEST).astype(np.int64),
            )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge a leaf's scores into the top-k results of the given queries, and shrink their search radii."""
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids <= kth_id)
        if self._excluded_ids is not None:
            is_better &= ids != self._excluded_ids[queries, None]
        needs_update = is_better.any(axis=1)
        queries = queries[needs_update]
        scores = scores[needs_update]
        is_better = is_better[needs_update]
        ids = np.hstack([self.ids[queries], np.where(is_better, ids, _HIGHEST)])
        scores = np.hstack([self.scores[queries], np.where(is_better, scores, _LOWEST)])
        is_found = np.hstack([self.is_found[queries], is_better])
        top_k = np.lexsort((ids, ~scores, ~is_found))[:, : self._k]
        for results, candidates in (
            (self.ids, ids),
            (self.scores, scores),
            (self.is_found, is_found),
        ):
            results[queries] = np.take_along_axis(candidates, top_k, axis=1)

        filled_queries = queries[self.scores[queries, -1] > _LOWEST]
        kth_distance = np.sqrt(
            np.maximum(
                self._squares[filled_queries] - 2.0 * self.scores[filled_queries, -1], 0
            )
        )
        self._reach[filled_queries] = kth_distance + _ROUNDING_TOLERANCE * np.sqrt(
            self._squares[filled_queries]
        )
