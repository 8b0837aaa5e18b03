"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a sample, and every row is then assigned to a leaf. A query probes leaves in
best-bin-first order: a priority queue holds the unexplored branches, nearest centroid first.
The number of probes is calibrated against the exact neighbours of a sample of the queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import lengths_to_offsets, ranges
from starmart.llm.frames import (
    collect_sample,
    deterministic_uniform,
    count_chunks,
    stored,
    downsample,
)
from starmart.llm.vectors import (
    select_valid_vectors,
    top_k_per_group,
    to_matrix,
    search_all,
    search_cells,
)

_LLOYD_STEPS = 10
_QUERIES_PER_BATCH = 64


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Preserves cosine similarity exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class KMeansTree:
    """A tree of k-means centroids over unit vectors. The root is node 0; leaves have no entry in ``branches``."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int) -> None:
        self.branches: dict[int, tuple[int, np.ndarray]] = {}
        self.size = 1
        rng = np.random.default_rng(0)
        stack = [(0, np.unique(sample, axis=0))]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            centroids, labels = _k_means(
                points, min(branching, count_chunks(len(points), leaf_size)), rng
            )
            if len(centroids) > 1:
                self.branches[node] = self.size, centroids
                stack += [
                    (self.size + i, points[labels == i]) for i in range(len(centroids))
                ]
                self.size += len(centroids)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self.branches:
                first_child, centroids = self.branches[node]
                leaves[indices] = children = first_child + (
                    points[indices] @ centroids.T
                ).argmax(axis=1)
                stack += [
                    (child, indices[children == child]) for child in np.unique(children)
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting with the point's own leaf."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while node in self.branches:
                first_child, centroids = self.branches[node]
                distances = (1 - centroids @ point).tolist()
                (_, node), *siblings = sorted(
                    (distance, child)
                    for child, distance in enumerate(distances, first_child)
                )
                for branch in siblings:
                    heapq.heappush(heap, branch)
            yield node


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit centroids of up to ``num_clusters`` non-empty clusters, and each point's cluster label."""
    centroids = rng.choice(points, num_clusters, replace=False)
    for _ in range(_LLOYD_STEPS):
        non_empty_clusters, labels = np.unique(
            (points @ centroids.T).argmax(axis=1), return_inverse=True
        )
        cluster_sums = (labels == np.arange(len(non_empty_clusters))[:, None]) @ points
        centroids = cluster_sums / np.maximum(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True), 1e-12
        )
    return centroids, labels


class _CosineScan:
    """Brute-force cosine similarity search over the rows of one cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids = ids
        self.vectors = _rescale_vectors(vectors)
        self.units = l2_normalize(vectors)
        self.k = k

    def search(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        approx_scores = l2_normalize(vectors) @ self.units.T
        approx_scores[ids[:, None] == self.ids] = -np.inf
        kth = -min(self.k, len(self.ids))
        query_idx, row_idx = np.nonzero(
            approx_scores > np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
        )
        # Matrix product rounding depends on position. Rescore pairwise so equal vectors score equally in every cell.
        query_vecs = _rescale_vectors(vectors)[query_idx]
        row_vecs = self.vectors[row_idx]
        scores = (query_vecs * row_vecs).sum(axis=1) / (
            np.linalg.norm(query_vecs, axis=1) * np.linalg.norm(row_vecs, axis=1)
        )
        top_k = top_k_per_group(query_idx, (-scores, self.ids[row_idx]), self.k)
        return ids[query_idx[top_k]], self.ids[row_idx[top_k]], scores[top_k]


@dataclass(frozen=True)
class TreeIndex:
    """An index of all valid rows as (id, vector, leaf), with the number of bounded-size cells per leaf."""

    tree: KMeansTree
    rows: DataFrame
    cells: np.ndarray
    length: int
    rows_per_cell: int

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int
    ) -> int:
        """Return the minimum number of leaf probes needed to reach ``recall`` on a sample of the queries."""
        sample_df = stored(
            queries.orderBy(deterministic_uniform("id")).limit(sample_queries)
        )
        num_shards = count_chunks(self.rows.count(), self.rows_per_cell)
        ground_truth_df = search_all(
            self.rows, sample_df, partial(_CosineScan, k=k), k, "double", num_shards
        )
        neighbours_df = ground_truth_df.join(
            self.rows.selectExpr("id AS vec_id", "leaf"), "vec_id"
        )
        target_leaves_df = neighbours_df.groupBy(F.col("query_id").alias("id")).agg(
            F.collect_list("leaf").alias("leaves")
        )
        query_rows = sample_df.join(target_leaves_df, "id").collect()
        traversals = [
            (
                self.tree.best_bins(l2_normalize(np.array([row["vector"]]))[0]),
                row["leaves"],
            )
            for row in query_rows
        ]

        num_probes = 0
        hits_needed = recall * sum(len(leaves) for _, leaves in traversals)
        while hits_needed > 0:
            num_probes += 1
            hits_needed -= sum(
                leaves.count(next(traversal)) for traversal, leaves in traversals
            )
        return num_probes

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return the top ``k`` rows from each query's first ``num_probes`` non-empty leaves.

        Every query probes at least ``k + 1`` non-empty leaves, if available, so that it gets ``k`` results.
        """
        tree = self.tree
        cell_counts = self.cells
        cell_offsets = lengths_to_offsets(self.cells)

        def route_query(point: np.ndarray) -> np.ndarray:
            leaves = list(
                islice(
                    (leaf for leaf in tree.best_bins(point) if cell_counts[leaf]),
                    max(num_probes, k + 1),
                )
            )
            return ranges(cell_offsets[leaves], cell_counts[leaves])

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_BATCH):
                    chunk = batch.slice(start, _QUERIES_PER_BATCH)
                    yield chunk.append_column(
                        "cells",
                        pa.array(
                            map(route_query, l2_normalize(to_matrix(chunk["vector"])))
                        ),
                    )

        @F.arrow_udf("long")
        def assign_cell(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                cell_offsets[leaves.to_numpy()]
                + hashes.to_numpy() % cell_counts[leaves.to_numpy()]
            )

        routed_df = queries.mapInArrow(
            route_batches, "id long, vector array<double>, cells array<long>"
        )
        indexed_df = self.rows.withColumn("cell", assign_cell("leaf", F.xxhash64("id")))
        return search_cells(
            indexed_df,
            routed_df.withColumn("cell", F.explode("cells")),
            partial(_CosineScan, k=k),
            k,
            "double",
        )


def build_index(
    rows: DataFrame,
    branching: int = 16,
    leaf_size: int = 32,
    sample_rows: int = 20_000,
    rows_per_cell: int = 4_096,
) -> TreeIndex:
    """Index the (id, vector) rows that have the most common vector dimension.

    The tree is fitted on at most ``sample_rows`` rows. Nodes are split up to ``branching`` ways until they hold at
    most ``leaf_size`` sampled rows. A leaf with more than ``rows_per_cell`` rows is hash-partitioned into cells.
    """
    most_common = (
        rows.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimension = most_common["length"] if most_common else 1
    rows = rows.filter(F.size("vector") == dimension)
    sample = collect_sample(downsample(rows, sample_rows), F.col("vector"), sample_rows)
    tree = KMeansTree(
        l2_normalize(sample.flatten().to_numpy().reshape(-1, dimension)),
        branching,
        leaf_size,
    )

    assign_leaf = F.arrow_udf(
        lambda vectors: pa.array(tree.leaves_of(l2_normalize(to_matrix(vectors)))),
        "long",
    )
    indexed_df = stored(rows.withColumn("leaf", assign_leaf("vector")))
    cell_counts = np.zeros(tree.size, np.int64)
    for leaf, count in indexed_df.groupBy("leaf").count().collect():
        cell_counts[leaf] = count_chunks(count, rows_per_cell)
    return TreeIndex(tree, indexed_df, cell_counts, dimension, rows_per_cell)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    recall: float = 0.96,
    sample_queries: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    **index_options: int,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query by cosine similarity.

    The number of leaf probes is increased until a sample of at most ``sample_queries`` queries reaches
    ``recall`` against an exact search of all rows. ``index_options`` are passed to ``build_index``.

    Returns query_id, rank (1-based), vec_id and score, the cosine similarity of the original vectors
    in double precision. Ties are broken by the smaller id. A query never matches the row with its own
    id, and gets fewer than ``k`` results only if there are not enough rows.

    A vector is excluded if it or its id is null, if it is zero or empty or contains a null or
    non-finite value, or if its dimension is not the most common one in ``rows``. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("need k >= 1 and a recall above 0 and up to 1")
    rows, queries = (
        select_valid_vectors(df, id_col, vector_col).filter(
            "exists(vector, x -> x != 0)"
        )
        for df in (rows, queries)
    )
    index = build_index(rows, **index_options)
    queries = queries.filter(F.size("vector") == index.length)
    return index.search(queries, k, index.calibrate(queries, k, recall, sample_queries))
