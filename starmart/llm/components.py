"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import coalesce_batches, mix64
from starmart.llm.frames import count_chunks, stored
from starmart.operators.joins import prepare_for_skew_join

# Twice the size of an edge, so that each partition is merged in a single batch.
_EDGE_BYTES = 32


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return (id, component) for each node in the undirected ``edges`` (a, b). A component's label is its minimum id.

    Each iteration finds the local components within each partition. Nodes that appear in several
    partitions link those components, and the links become the next iteration's edges. Merged nodes
    take the label with the lowest hash, so even a chain converges in a logarithmic number of
    iterations. Iteration stops once the edges fit in a single partition.
    """
    label_mappings = []
    edges = stored(edges.select("a", "b"))
    while edge_count := edges.count():
        partitioned = edges.coalesce(count_chunks(edge_count, edges_per_task))
        roots = stored(
            partitioned.mapInArrow(
                lambda batches: _merge_local_components(batches, edges_per_task),
                "id long, root long",
            )
        )
        if edge_count <= edges_per_task:
            label_mappings.append(roots.withColumnRenamed("root", "name"))
            break
        label_mappings.append(
            roots.groupBy("id").agg(F.min_by("root", F.xxhash64("root")).alias("name"))
        )
        links = roots.join(label_mappings[-1], "id").filter("root != name")
        edges = stored(links.selectExpr("root AS a", "name AS b").distinct())

    labels = (
        label_mappings.pop()
        if label_mappings
        else edges.selectExpr("a AS id", "b AS name")
    )
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("id AS name", "name AS final")
        labels = stored(
            mapping.join(final_labels, "name", "left").selectExpr(
                "id", "coalesce(final, name) AS name"
            )
        )
    min_ids = prepare_for_skew_join(
        labels.groupBy("name").agg(F.min("id").alias("component")), "name"
    )
    return labels.join(min_ids, "name").select("id", "component")


def _merge_local_components(
    batches: Iterable[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, edges_per_task * _EDGE_BYTES):
        endpoints = np.concatenate((edges["a"].to_numpy(), edges["b"].to_numpy()))
        _, first_indices, node_indices = np.unique(
            mix64(endpoints), return_index=True, return_inverse=True
        )
        nodes, root, (left, right) = (
            endpoints[first_indices],
            np.arange(len(first_indices)),
            node_indices.reshape(2, -1),
        )
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
        yield pa.record_batch({"id": nodes, "root": nodes[root]})
