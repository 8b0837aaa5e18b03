"""Minimiser-based partitioning that co-locates identical text windows without shuffling every window.

A window's minimiser is its n-gram with the lowest hash. Identical windows have the same minimiser,
as do many consecutive windows of one text. Each such run is shuffled as a single fragment to the
bucket of its minimiser, so buckets can be processed independently.

Frequent n-grams would skew the buckets, so those detected in a sample are ranked after all others.
Any fixed ranking gives the same result; sampling only balances the bucket sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    run_start_mask,
    coalesce_batches,
    group_sorted_batches,
    lengths_to_offsets,
    chunk_slices,
    run_offsets,
    mix64,
    sliding_reduce,
    sort_with_indices,
)
from starmart.llm.frames import (
    deterministic_uniform,
    count_chunks,
    get_shuffle_partitions,
    stored,
)
from starmart.llm.words import text_chunk_slices

Batches = Iterable[pa.RecordBatch]

SPAN_SCHEMA = "id long, start int, end int"

# Location of a fragment in its document, in words or bytes. ``note`` holds operator-specific metadata.
LOCATION_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("note", "<i4"),
        ("bytes", "<i4"),
    ]
)

# Each task buffers this many bytes of fragments and deduplicates them map-side before the shuffle.
SHUFFLE_BATCH_BYTES = 12 * 2**20

_BUCKETS_PER_TASK = 4
# An n-gram counts as frequent at about 4,000 occurrences or more. The collected list is at most 8 MB.
_SAMPLE_SHARE = 0.002
_FREQUENT_IN_SAMPLE = 8
_MAX_FREQUENT = 2**20
_POSITION_BITS = np.uint64(32)
_LAST_RANK = np.uint64(1 << 63)


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser. Positions are offsets into the concatenated texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimiser: np.ndarray
    bucket: np.ndarray


class Fragments(NamedTuple):
    places: np.ndarray
    texts: pa.Array

    def take(self, rows: np.ndarray) -> Fragments:
        return Fragments(self.places.take(rows), self.texts.take(rows))


@dataclass(frozen=True)
class BucketPartitioner:
    """Assigns windows to buckets. ``frequent`` flags frequent n-grams, indexed by hash modulo its length."""

    buckets: int
    frequent: np.ndarray

    def runs(
        self, gram_hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int
    ) -> MinimiserRuns:
        """Split each text's windows into minimiser runs, given the n-gram hash at each position."""
        ranks = gram_hashes >> (_POSITION_BITS + np.uint64(1))
        ranks <<= _POSITION_BITS
        ranks |= np.arange(len(gram_hashes), dtype=np.uint64)
        ranks[
            self.frequent[gram_hashes.view(np.int64) & (len(self.frequent) - 1)]
        ] |= _LAST_RANK
        min_ranks = sliding_reduce(np.minimum, ranks, window - gram + 1)

        windows_end = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[: len(min_ranks)] = run_start_mask(min_ranks)
        is_boundary[offsets] = is_boundary[windows_end] = True
        bounds = np.flatnonzero(is_boundary)
        row = np.searchsorted(offsets, bounds[:-1], "right") - 1
        within_text = bounds[:-1] < windows_end[row]
        start = bounds[:-1][within_text]
        end = bounds[1:][within_text] + window - 1
        minimiser = min_ranks[start].astype(np.uint32).astype(np.int64)
        return MinimiserRuns(
            row[within_text],
            start,
            end,
            minimiser,
            self.bucket_of(gram_hashes[minimiser]),
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % np.uint64(self.buckets)).view(np.int64)

    def parcels(
        self, rows: pa.RecordBatch, metadata: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Serialise fragments (id, start, length, bucket, text) into one compressed row per bucket.

        Fragments flagged in ``is_duplicate`` are already marked for removal. They are shuffled without
        their text and bucketed by document id, so a passage found in every document does not cause skew.
        """
        ids = rows["id"].to_numpy()
        buckets, order = sort_with_indices(
            np.where(is_duplicate, self.bucket_of(ids), rows["bucket"].to_numpy())
        )
        data, offsets = to_byte_buffer(
            rows["text"].take(pa.array(order, mask=is_duplicate[order]))
        )
        locations = np.empty(len(order), LOCATION_DTYPE)
        locations["note"], locations["bytes"] = metadata[order], np.diff(offsets)
        for name in ("id", "start", "length"):
            locations[name] = rows[name].to_numpy()[order]
        # Transpose into byte planes, since bytes of equal significance compress much better together.
        byte_planes = locations.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
        bounds = run_offsets(buckets)
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch(
            {
                "bucket": buckets[bounds[:-1]],
                "places": [
                    compress(byte_planes[:, start:end].tobytes())
                    for start, end in pairwise(bounds)
                ],
                "texts": [
                    compress(data[start:end])
                    for start, end in pairwise(offsets[bounds])
                ],
            }
        )


def build_partitioner(
    texts: DataFrame, hash_grams: Callable[[pa.Array], np.ndarray], bucket_bytes: int
) -> BucketPartitioner:
    """Build a partitioner for (id, text) rows with one bucket per ``bucket_bytes`` of text."""

    def count_grams(batches: Batches) -> Batches:
        for batch in batches:
            for rows in text_chunk_slices(batch["text"]):
                gram_hashes, counts = np.unique(
                    hash_grams(batch["text"][rows]), return_counts=True
                )
                yield pa.record_batch(
                    {"gram": gram_hashes.view(np.int64), "seen": counts}
                )

    sample = texts.filter(deterministic_uniform("id") < _SAMPLE_SHARE).mapInArrow(
        count_grams, "gram long, seen long"
    )
    counts = (
        sample.groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") >= _FREQUENT_IN_SAMPLE)
    )
    gram_hashes = (
        counts.orderBy(F.desc("seen"), "gram")
        .limit(_MAX_FREQUENT)
        .toArrow()["gram"]
        .to_numpy()
    )
    frequent = np.zeros(16 << len(gram_hashes).bit_length(), bool)
    frequent[gram_hashes & (len(frequent) - 1)] = True

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return BucketPartitioner(
        max(
            count_chunks(total_bytes, bucket_bytes),
            _BUCKETS_PER_TASK * get_shuffle_partitions(texts),
        ),
        frequent,
    )


def map_reduce_buckets(
    texts: DataFrame,
    partitioner: BucketPartitioner,
    map_fn: Callable[[Batches], Batches],
    reduce_fn: Callable[[Iterable[Batches]], Batches],
    schema: str = SPAN_SCHEMA,
) -> DataFrame:
    """Shuffle the output of ``map_fn`` by bucket, run ``reduce_fn`` on each task's buckets and materialise the result."""
    mapped = texts.mapInArrow(map_fn, "bucket long, places binary, texts binary")
    shuffled = mapped.repartition(
        count_chunks(partitioner.buckets, _BUCKETS_PER_TASK), "bucket"
    ).sortWithinPartitions("bucket")
    return stored(
        shuffled.mapInArrow(
            lambda batches: reduce_fn(group_sorted_batches(batches, "bucket")), schema
        )
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return (id, starts, ends) for each document that has spans. Spans may overlap."""
    grouped = (
        spans.repartition("id")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return grouped.selectExpr("id", "spans.start AS starts", "spans.end AS ends")


def iter_bucket_chunks(
    bucket: Batches, memory_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Fragments, bool]]:
    """Read a bucket in chunks of about ``memory_bytes`` of compressed data. Most buckets fit in one chunk.

    Yields (spans of known duplicates, fragments still to check, whether the chunk is the whole bucket).
    """
    parts = (
        batch[rows]
        for batch in bucket
        for rows in chunk_slices(
            pc.binary_length(batch["texts"]).to_numpy(), memory_bytes
        )
    )
    chunks = coalesce_batches(parts, memory_bytes)
    lookahead = list(islice(chunks, 2))
    for fragments in map(_deserialize_fragments, chain(lookahead, chunks)):
        is_duplicate = fragments.places["bytes"] == 0
        locations = fragments.places[is_duplicate]
        yield to_document_spans(locations, 0, locations["length"]), fragments.take(
            np.flatnonzero(~is_duplicate)
        ), len(lookahead) == 1


def to_document_spans(
    places: np.ndarray, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert fragment-relative spans to document-relative spans."""
    starts, ends = (
        (places["start"] + bound).astype(np.int32) for bound in (starts, ends)
    )
    return pa.record_batch(
        {"id": np.ascontiguousarray(places["id"]), "start": starts, "end": ends}
    )


def to_absolute_positions(positions: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flatten per-text position lists into offsets into the concatenated texts."""
    return positions.flatten().to_numpy() + np.repeat(
        offsets[:-1], positions.value_lengths().fill_null(0).to_numpy()
    )


def _deserialize_fragments(parcels: pa.RecordBatch) -> Fragments:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(part), np.uint8)
        for part in parcels["places"].to_pylist()
    ]
    locations = (
        np.hstack([part.reshape(LOCATION_DTYPE.itemsize, -1) for part in byte_planes])
        .T.copy()
        .view(LOCATION_DTYPE)
        .ravel()
    )
    data = b"".join(map(decompress, parcels["texts"].to_pylist()))
    return Fragments(
        locations, from_byte_buffer(data, lengths_to_offsets(locations["bytes"]))
    )
