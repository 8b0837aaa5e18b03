"""Word splitting and hashing.

A word is a maximal run of bytes other than ASCII whitespace (space, and tab through carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_buffer,
    sliding_uint64,
    lengths_to_offsets,
    chunk_slices,
    ranges,
    mix64,
    find_true_runs,
)

SPACE = ord(" ")

# Process texts in chunks of this size so that intermediate arrays stay in the CPU cache.
_CHUNK_BYTES = 256 * 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about ``chunk_bytes``."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


class Words:
    """The words in a batch of texts, stored as spans of the concatenated byte buffer.

    Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive). A null text has no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = to_byte_buffer(texts)
        self.starts, self.ends = find_true_runs(
            ~is_whitespace(self.data), self.byte_offsets
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(self.data)
        word_hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        block_offsets = 8 * ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        np.add.at(
            word_hashes,
            word_indices,
            mix64(tail_blocks + block_offsets.view(np.uint64) * HASH_MULTIPLIER),
        )
        return mix64(word_hashes + lengths.view(np.uint64) * HASH_MULTIPLIER)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        data = np.full(offsets[-1], SPACE, np.uint8)
        data[is_word_byte] = self.data[~is_whitespace(self.data)]
        return data, offsets


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive hashes. The caller must drop n-grams that cross texts."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngrams *= HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def word_count(text: Column) -> Column:
    """Count the words in a text column, returning 0 for null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [Words(texts[rows]).counts for rows in text_chunk_slices(texts)]
            )
        )

    return count_words(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the text. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
