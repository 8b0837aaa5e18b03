"""Candidate pairs from an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels every document with a sequence of MinHash values, and is represented as the
documents sorted by label. Similar documents share long label prefixes, so they sort close together.
The required prefix length is adaptive: denser regions are split at a greater depth.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import coalesce_batches, sliding_reduce
from starmart.llm.shingles import HASHES_PER_LONG

# Labels in tree t consist of this many consecutive longs of the signature, starting at index t.
LABEL_LONGS = 3

_LABEL_COLUMNS = [f"label_{part}" for part in range(LABEL_LONGS)]
_ROOT_DEPTH = HASHES_PER_LONG
_SCAN_BYTES = 8 * 2**20


def find_candidate_pairs(
    signatures: DataFrame, trees: int, leaf_size: int
) -> DataFrame:
    """Return candidate pairs (a, b, depth) with a < b from (id, signature) rows, once per matching tree.

    A *region* is the set of documents that share the first four values of a label. It is split at
    the smallest depth that gives leaves of at most ``leaf_size`` documents. All pairs within a leaf
    are candidates, as are adjacent documents within the region.

    A row with a null ``b`` flags a document that may not be paired with its entire region, because
    the region exceeds ``leaf_size`` or may continue in another task. The id is the last sort key,
    so range partitioning can split even a skewed region that holds most documents.
    """
    labels = (
        f"signature[(tree + {part}) % {trees}] AS {name}"
        for part, name in enumerate(_LABEL_COLUMNS)
    )
    entries = signatures.selectExpr(
        "*", f"explode(sequence(0, {trees - 1})) AS tree"
    ).selectExpr("tree", *labels, "id")
    return entries.orderBy(*entries.columns).mapInArrow(
        lambda batches: (
            _scan(batch, leaf_size) for batch in coalesce_batches(batches, _SCAN_BYTES)
        ),
        "a long, b long, depth long",
    )


def _adjacent_prefix_lengths(entries: pa.RecordBatch) -> np.ndarray:
    """Return the length of the common label prefix between each entry and the next."""
    prefix_matches = np.diff(entries["tree"].to_numpy()) == 0
    depths = np.zeros(len(prefix_matches), np.int64)
    for name in _LABEL_COLUMNS:
        label = entries[name].to_numpy().view(np.uint64)
        difference = label[1:] ^ label[:-1]
        for shift in (48, 32, 16, 0):
            prefix_matches &= difference >> np.uint64(shift) == 0
            depths += prefix_matches
    return depths


def _scan(entries: pa.RecordBatch, leaf_size: int) -> pa.RecordBatch:
    ids = entries["id"].to_numpy()
    prefix_lengths = _adjacent_prefix_lengths(entries)
    # Length of each entry's longest prefix that is shared by more than leaf_size entries.
    overflow_depth = sliding_reduce(
        np.maximum,
        sliding_reduce(np.minimum, np.pad(prefix_lengths, leaf_size), leaf_size),
        leaf_size + 1,
    )

    pair_batches = []
    for distance in range(1, leaf_size):
        depths = sliding_reduce(np.minimum, prefix_lengths, distance)
        left_idx = np.flatnonzero(
            (depths >= _ROOT_DEPTH)
            & ((depths > overflow_depth[: len(depths)]) | (distance == 1))
        )
        a, b = np.sort((ids[left_idx], ids[left_idx + distance]), axis=0)
        pair_batches.append(
            pa.record_batch({"a": a, "b": b, "depth": depths[left_idx]})
        )

    region = np.append(0, np.cumsum(prefix_lengths < _ROOT_DEPTH))
    unresolved_ids = np.unique(
        ids[(overflow_depth >= _ROOT_DEPTH) | (region == 0) | (region == region[-1])]
    )
    nulls = pa.nulls(len(unresolved_ids), pa.int64())
    return pa.concat_batches(
        [
            *pair_batches,
            pa.record_batch({"a": unresolved_ids, "b": nulls, "depth": nulls}),
        ]
    )
