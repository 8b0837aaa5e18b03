"""Exact top-k search by inner product, with best-first search in M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so vectors are augmented with an extra coordinate that gives all rows of a
tree the same norm and is zero for queries. Maximising the inner product then minimises the Euclidean distance.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import count_chunks, get_shuffle_partitions
from starmart.llm.vectors import select_valid_vectors, search_all

# Sentinel below any real score, since the vectors' squared norms stay below 2 ** 62.
_NO_SCORE = -(2**63) + 1


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rows_per_tree: int = 8_192,
    values_per_tree: int = 2**22,
    page_size: int = 64,
) -> DataFrame:
    """Find each query's top ``k`` rows by integer inner product, after quantising x to floor(scale * x).

    Rows are partitioned into trees with at most ``page_size`` entries per node. Each tree has about
    ``rows_per_tree`` rows, up to one tree per shuffle partition. Every query is sent to every tree,
    so beyond that point the trees grow instead, capped at about ``values_per_tree`` vector components.

    Returns query_id, rank (1-based), vec_id and score. Ties go to the smaller id, and the row with
    the query's own id is excluded. A query gets fewer than ``k`` results only if too few rows qualify.

    A vector is skipped if it or its id is null, if it is empty or contains a null or non-finite
    value, or if it could overflow 64-bit scores. Only vectors of the same dimension are compared.
    Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1 or page_size < 2:
        raise ValueError("need k >= 1 and page_size >= 2")

    def quantise(df: DataFrame) -> DataFrame:
        fits_int64 = f"aggregate(vector, 0D, (total, x) -> total + pow(abs({scale} * x) + 1, 2)) < pow(2, 62)"
        valid_df = select_valid_vectors(df, id_col, vector_col).filter(fits_int64)
        return valid_df.selectExpr(
            "id", f"transform(vector, x -> floor({scale} * x)) AS vector"
        )

    num_vectors, num_values = rows.agg(
        F.count(vector_col), F.sum(F.array_size(vector_col))
    ).first()
    num_trees = max(
        min(count_chunks(num_vectors, rows_per_tree), get_shuffle_partitions(rows)),
        count_chunks(num_values or 0, values_per_tree),
    )
    return search_all(
        quantise(rows),
        quantise(queries),
        partial(MTree, k=k, page_size=page_size),
        k,
        "long",
        num_trees,
    )


class _Node(NamedTuple):
    """An M-tree node. Each entry has a row, its distance to the parent pivot and, in internal nodes, a subtree."""

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: list


class MTree:
    """A bulk-loaded M-tree over integer vectors. ``comparisons`` counts the inner products computed during search."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, page_size: int
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.page_size = page_size
        self.comparisons = 0
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self.square = squared_norms.max()
        self.points = np.column_stack((vectors, np.sqrt(self.square - squared_norms)))
        self.root = self._load(np.arange(len(ids)), 0, np.random.default_rng(0))

    def search(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run best-first search for a batch of queries, ordering nodes by their smallest distance lower bound.

        A query visits a node only if its search radius (its current k-th distance) reaches the node's covering ball.
        """
        block = _QueryBlock(self, ids, vectors)
        tiebreaker = count()
        all_queries = np.arange(len(ids))
        root_distances = block.distances(
            all_queries, block.scores(all_queries, np.array([0]))
        )[:, 0]
        heap = [(0.0, next(tiebreaker), self.root, all_queries, root_distances)]
        while heap:
            *_, node, query_idx, pivot_distances = heapq.heappop(heap)
            # Prune entries with the triangle inequality, using only precomputed distances.
            lower_bounds = (
                np.abs(pivot_distances[:, None] - node.parent_distances)
                - node.covering_radii
            )
            is_candidate = lower_bounds <= block.reach[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            scores = block.scores(query_idx, node.rows[entries])
            self.comparisons += scores.size
            if not node.children:
                block.offer(query_idx, self.ids[node.rows[entries]], scores)
                continue
            for entry, distances in zip(entries, block.distances(query_idx, scores).T):
                min_distances = distances - node.covering_radii[entry]
                if (in_range := min_distances <= block.reach[query_idx]).any():
                    child_state = (
                        node.children[entry],
                        query_idx[in_range],
                        distances[in_range],
                    )
                    heapq.heappush(
                        heap, (min_distances.min(), next(tiebreaker), *child_state)
                    )
        query, rank = np.nonzero(block.best_scores != _NO_SCORE)
        return ids[query], block.best_ids[query, rank], block.best_scores[query, rank]

    def _distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - self.points[pivot], axis=1)

    def _load(self, rows: np.ndarray, parent: int, rng: np.random.Generator) -> _Node:
        """Build a subtree: sample pivots, assign each row to the nearest one, and recurse until the rows fit a leaf."""
        if len(rows) <= self.page_size:
            return _Node(rows, self._distances(rows, parent), np.zeros(len(rows)), [])
        pivots = rng.choice(
            rows, min(self.page_size, 2 * len(rows) // self.page_size), replace=False
        )
        assignments = (self.points[rows] @ self.points[pivots].T).argmax(axis=1)
        if (assignments == assignments[0]).all():
            assignments = np.arange(len(rows)) % len(pivots)
        subtrees = {pivots[i]: rows[assignments == i] for i in np.unique(assignments)}
        pivots = np.array(list(subtrees))
        radii = np.array(
            [
                self._distances(members, pivot).max()
                for pivot, members in subtrees.items()
            ]
        )
        children = [
            self._load(members, pivot, rng) for pivot, members in subtrees.items()
        ]
        return _Node(pivots, self._distances(pivots, parent), radii, children)


class _QueryBlock:
    """Search state for a batch of queries: each query's current top-k results and search radius (``reach``)."""

    def __init__(self, tree: MTree, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.tree, self.ids = tree, ids
        self.squares = np.square(vectors, dtype=float).sum(axis=1) + tree.square
        # Multiplying doubles is much faster, and is exact as long as every sum stays below 2 ** 53.
        self.vectors = vectors.astype(float) if self.squares.max() < 2**53 else vectors
        self.best_scores = np.full((len(ids), tree.k), _NO_SCORE)
        self.best_ids = np.zeros_like(self.best_scores)
        self.reach = np.full(len(ids), np.inf)

    def scores(self, query_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (
            self.vectors[query_idx]
            @ self.tree.vectors[rows].astype(self.vectors.dtype).T
        ).astype(np.int64)

    def distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[query_idx, None] - 2.0 * scores, 0))

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.ids[query_idx, None] == ids] = _NO_SCORE
        improved = (scores >= self.best_scores[query_idx, -1:]).any(axis=1)
        if not improved.any():
            return
        query_idx, scores = query_idx[improved], scores[improved]
        ids = np.hstack((self.best_ids[query_idx], np.broadcast_to(ids, scores.shape)))
        scores = np.hstack((self.best_scores[query_idx], scores))
        top_k = np.lexsort((ids, -scores))[:, : self.tree.k]
        self.best_ids[query_idx], self.best_scores[query_idx] = (
            np.take_along_axis(arr, top_k, 1) for arr in (ids, scores)
        )
        # The margin far exceeds any rounding error in the distances, so ties are never pruned.
        margin = 1e-6 * np.sqrt(self.squares[query_idx])
        self.reach[query_idx] = (
            self.distances(query_idx, self.best_scores[query_idx, -1:])[:, 0] + margin
        )
