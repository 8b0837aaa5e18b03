"""Shared vector search utilities: input validation and top-k search over rows partitioned into cells."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import group_sorted_batches, ranges, run_offsets
from starmart.llm.frames import deduplicate_by_id, get_shuffle_partitions

_QUERIES_PER_BLOCK = 512


class Index(Protocol):
    def search(
        self, ids: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, row ids and scores for each query's top matches, excluding self-matches."""


def select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (id, vector of doubles) rows deduplicated by id.

    Vectors that are null, empty or contain null, NaN or infinity are dropped.
    """
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return deduplicate_by_id(vectors, "id", "vector").filter(
        "size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def top_k_per_group(
    group_ids: np.ndarray, order_by: tuple[np.ndarray, ...], k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` elements of each group, sorted by group and then by ``order_by``."""
    order = np.lexsort((*order_by[::-1], group_ids))
    return order[ranges(0, np.diff(run_offsets(group_ids[order]))) < k]


def search_cells(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Index],
    k: int,
    score_type: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Search each cell with its assigned queries and return the top ``k`` results per query.

    Both inputs have columns (cell, id, vector). A task indexes one cell's rows at a time and
    streams its queries in blocks, so only the rows must fit in memory. The result has columns
    query_id, rank, vec_id and score, with ties broken by the smaller id.

    Cells are hash-partitioned by default. If ``num_partitions`` is set, they are assigned
    round-robin instead, which balances the load when there are few cells of equal size.
    """

    def build_cell_index(cell: pa.RecordBatch) -> Index:
        ids = cell["id"].to_numpy()
        vectors = to_matrix(cell["vector"])
        # Among identical vectors, only those with the k + 1 smallest ids can appear in a result.
        candidates = top_k_per_group(
            np.unique(vectors, axis=0, return_inverse=True)[1], (ids,), k + 1
        )
        return build(ids[candidates], vectors[candidates])

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in group_sorted_batches(batches, "cell"):
            for dimension_group in group_sorted_batches(cell, "length"):
                row_batches, index = [], None
                for batch in dimension_group:
                    query_offset = batch["is_query"].false_count
                    row_batches += [batch[:query_offset]] if query_offset else []
                    for start in (
                        range(query_offset, len(batch), _QUERIES_PER_BLOCK)
                        if row_batches
                        else ()
                    ):
                        index = index or build_cell_index(
                            pa.concat_batches(row_batches)
                        )
                        query_block = batch.slice(start, _QUERIES_PER_BLOCK)
                        block_matches = index.search(
                            query_block["id"].to_numpy(),
                            to_matrix(query_block["vector"]),
                        )
                        yield pa.record_batch(
                            list(block_matches), ["query_id", "vec_id", "score"]
                        )

    def tag_input(df: DataFrame, is_query: bool) -> DataFrame:
        return df.selectExpr(
            "cell", "size(vector) AS length", f"{is_query} AS is_query", "id", "vector"
        )

    combined = tag_input(rows, False).union(tag_input(queries, True))
    partitioned = (
        combined.repartitionById(num_partitions, F.col("cell").cast("int"))
        if num_partitions
        else combined.repartition("cell")
    )
    sorted_cells = partitioned.sortWithinPartitions("cell", "length", "is_query")
    matches = sorted_cells.mapInArrow(
        search_partition, f"query_id long, vec_id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def search_all(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Index],
    k: int,
    score_type: str,
    shards: int,
) -> DataFrame:
    """Search all rows, sharding them by id hash to avoid skew and replicating each query to every shard."""
    sharded_rows = rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(shards)))
    replicated_queries = queries.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    return search_cells(
        sharded_rows,
        replicated_queries,
        build,
        k,
        score_type,
        min(shards, get_shuffle_partitions(rows)),
    )
