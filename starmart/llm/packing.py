"""Pack document pieces into as few training sequences as possible, without splitting any piece."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import group_sorted_batches, lengths_to_offsets, run_offsets
from starmart.llm.frames import (
    count_chunks,
    temp_column_name,
    stored,
    with_struct_fields,
    with_lookup,
)
from starmart.llm.linear_grouping import assign_bins
from starmart.operators.ranking import add_sequential_key

_SEQUENCE_BITS = 32


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    *,
    length_col: str = "length",
    order_col: str | None = None,
    size_groups: int = 200,
    pieces_per_shard: int = 50_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so that each sequence's pieces are contiguous and fit in ``capacity``.

    Only the lengths are partitioned into shards of about ``pieces_per_shard`` rows, and each shard
    is packed by linear grouping with ``size_groups`` groups. Sharding is by hash, which gives the
    shards similar length distributions, or by ranges of ``order_col``. Sequence ids increase across
    shards, so that order is preserved between shards but not within them. The two columns overwrite
    input columns of the same names, and all others pass through.

    Each row is a separate piece, including duplicates, and equal lengths are packed in input order.
    Pieces whose length is null, negative or above ``capacity`` get nulls. Empty input gives an
    empty result.
    """

    def pack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            pa.concat_batches(list(parts))
            for parts in group_sorted_batches(batches, "shard")
        ):
            lengths = shard["length"].to_numpy()
            is_full = lengths == capacity
            bins = np.cumsum(is_full) - 1
            bins[~is_full] = np.count_nonzero(is_full) + assign_bins(
                lengths[~is_full], capacity, size_groups
            )

            order = np.argsort(bins, kind="stable")
            shard_offsets = lengths_to_offsets(lengths[order])
            bin_bounds = run_offsets(bins[order])
            offsets = shard_offsets[:-1] - np.repeat(
                shard_offsets[bin_bounds[:-1]], np.diff(bin_bounds)
            )
            sequence_ids = shard["shard"].to_numpy() << _SEQUENCE_BITS | bins[order]
            yield pa.record_batch(
                {
                    "id": shard["id"].take(order),
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    row_id_col = temp_column_name()
    assignment_col = temp_column_name()
    pieces = stored(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    sort_key = F.col(order_col) if order_col else F.xxhash64(row_id_col)
    lengths = pieces.select(row_id_col, F.col(length_col).cast("long"), sort_key).toDF(
        "id", "length", "order"
    )
    num_pieces = max(pieces.count(), 1)
    num_shards = count_chunks(num_pieces, pieces_per_shard)
    numbered = add_sequential_key(
        lengths.filter(f"length BETWEEN 0 AND {capacity}"), ["order", "id"], "no"
    )
    sharded = numbered.selectExpr(
        "id", "length", f"(no - 1) * {num_shards} DIV {num_pieces} AS shard"
    )
    partitioned = sharded.repartitionById(
        num_shards, F.col("shard").cast("int")
    ).sortWithinPartitions("id")
    assignments = partitioned.mapInArrow(
        pack_shards, "id long, sequence_id long, offset long"
    )
    packed = with_lookup(pieces, row_id_col, assignments, assignment_col)
    return with_struct_fields(
        packed, F.col(assignment_col), ("sequence_id", "offset")
    ).drop(row_id_col, assignment_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` output into one row per sequence: token ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids_expr = "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids"
    return sequences.selectExpr("sequence_id", ids_expr, "pieces.offset AS offsets")
