"""Word shingling: shingle hashes, MinHash signatures and exact Jaccard similarity.

Only ASCII letters are lowercased. A text shorter than the shingle size produces a single shingle
of all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
)
from starmart.llm.words import Words, ngram_hashes, text_chunk_slices

# Signatures store 16 bits per MinHash value and pack this many values into each long.
HASHES_PER_LONG = 4

_SKETCH_BITS = 512


def compute_signatures(
    texts: DataFrame, shingle_size: int, num_longs: int
) -> DataFrame:
    """Compute (id, n_shingles, digest, signature, sketch) for each (id, text) row.

    Identical shingle sets have the same 128-bit digest. Each shingle flips one bit of the sketch.
    """
    multipliers = mix64(np.arange(1, num_longs * HASHES_PER_LONG + 1)).astype(
        np.uint32
    ) | np.uint32(1)

    def compute_batch_signatures(docs: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _hash_shingle_sets(docs["text"], shingle_size)
        counts = np.array([len(hashes) for hashes in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        minhashes = np.zeros((len(shingle_sets), len(multipliers)), np.uint32)
        minhashes[counts > 0] = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        flip_counts = np.bincount(
            lengths_to_segment_ids(counts) * _SKETCH_BITS + values % _SKETCH_BITS,
            minlength=len(shingle_sets) * _SKETCH_BITS,
        )
        return pa.record_batch(
            {
                "id": docs["id"],
                "n_shingles": counts,
                "digest": [
                    blake2b(hashes, digest_size=16).digest() for hashes in shingle_sets
                ],
                "signature": _as_longs(
                    mix64(minhashes).astype(np.uint16), len(shingle_sets)
                ),
                "sketch": _as_longs(np.packbits(flip_counts & 1), len(shingle_sets)),
            }
        )

    return texts.mapInArrow(
        lambda batches: (
            compute_batch_signatures(docs[rows])
            for docs in batches
            for rows in text_chunk_slices(docs["text"])
        ),
        "id long, n_shingles long, digest binary, signature array<long>, sketch array<long>",
    )


def may_be_similar(threshold_pct: int) -> Column:
    """Build a similarity prefilter on (n_a, sketch_a, n_b, sketch_b) with no false negatives.

    The Hamming distance between two sketches is a lower bound on the size of their sets' symmetric difference.
    """
    hamming_sql = " + ".join(
        f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(_SKETCH_BITS // 64)
    )
    return F.expr(
        f"{100 + threshold_pct} * greatest({hamming_sql}, abs(n_a - n_b)) <= {100 - threshold_pct} * (n_a + n_b)"
    )


def explode_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Explode each (id, component, text) row into one (id, component, n_shingles, shingle) per distinct shingle."""

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in text_chunk_slices(batch["text"])
        ):
            shingle_sets = _hash_shingle_sets(docs["text"], shingle_size)
            counts = np.array([len(hashes) for hashes in shingle_sets])
            doc_metadata = docs.select(["id", "component"]).append_column(
                "n_shingles", pa.array(counts)
            )
            yield doc_metadata.take(lengths_to_segment_ids(counts)).append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    return texts.mapInArrow(
        explode_batches, "id long, component long, n_shingles long, shingle long"
    )


def are_similar(
    left_col: str, right_col: str, shingle_size: int, threshold_pct: int
) -> Column:
    """Check whether the Jaccard similarity of two text columns is at least ``threshold_pct`` percent.

    Shingles are compared by their actual words rather than by hash.
    """

    @F.arrow_udf("boolean")
    def compare_shingles(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(words[offset:] for offset in range(min(shingle_size, len(words))))
                )
            )

        results = []
        for pair in zip(left_texts.cast(pa.binary()), right_texts.cast(pa.binary())):
            left_shingles, right_shingles = (
                get_shingles(text.as_py() or b"") for text in pair
            )
            overlap = len(left_shingles & right_shingles)
            results.append(
                overlap > 0
                and 100 * overlap
                >= threshold_pct * (len(left_shingles) + len(right_shingles) - overlap)
            )
        return pa.array(results, pa.bool_())

    return compare_shingles(left_col, right_col)


def _as_longs(values: np.ndarray, num_rows: int) -> pa.Array:
    longs = values.ravel().view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(0, len(longs) + 1, len(longs) // num_rows, dtype=np.int32), longs
    )


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text in ascending order."""
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_size:
            doc_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(doc_hashes[run_start_mask(doc_hashes)])
        else:
            shingle_sets.append(
                ngram_hashes(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets
