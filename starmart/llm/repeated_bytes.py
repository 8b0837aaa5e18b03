"""Suffix-array deduplication: remove byte substrings that already occur in an earlier document.

Texts are split into overlapping fragments and partitioned into shards by minimiser, so all
occurrences of a substring land in the same shard and no cross-shard comparison is needed. Each
task writes its shard to disk and builds a suffix array by external induced sorting. Adjacent
suffixes with a long enough common prefix are occurrences of the same substring, which is kept
only in the document with the smallest id.

Two optimisations keep shards small without losing matches: identical fragments are deduplicated
before sorting, and fragments that cannot share a substring with another document are filtered out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    HASH_MULTIPLIER,
    from_byte_buffer,
    to_byte_buffer,
    spans_to_mask,
    sliding_uint64,
    coalesce_batches,
    lengths_to_offsets,
    chunk_slices,
    ranges,
    run_offsets,
    sort_with_indices,
    build_span_lists,
    substrings,
    find_true_runs,
)
from starmart.llm.frames import (
    deduplicate_by_id,
    temp_column_name,
    with_struct_fields,
    with_lookup,
)
from starmart.llm.induced_sort import SENTINEL, sort_suffixes
from starmart.llm.minimisers import (
    LOCATION_DTYPE,
    SHUFFLE_BATCH_BYTES,
    Batches,
    Fragments,
    BucketPartitioner,
    to_absolute_positions,
    map_reduce_buckets,
    build_partitioner,
    to_document_spans,
    group_spans_by_document,
    iter_bucket_chunks,
)
from starmart.llm.spill import ScratchSpace, SpillBuffer
from starmart.llm.words import text_chunk_slices
from starmart.session import shared_folder

_MINIMISER_BYTES = 12
_NO_DOCUMENT = np.iinfo(np.int64).max
_REMOVAL_SCHEMA = (
    "kept_bytes binary, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 2**20,
    memory_bytes: int = 2**24,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte in a ``length``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input, may overlap and never cross documents. A
    shard consists of a few buckets, each covering about ``bucket_bytes`` of text. Each of its
    arrays and queues holds up to ``memory_bytes`` in memory before spilling to ``spill_dir``,
    which executors must be able to open as a local path. It defaults to the session's shared folder.

    Returns the input rows plus ``kept_bytes`` (binary, since a removal can split a character) and
    ``removed_spans`` (maximal half-open byte ranges). These replace input columns with the same
    names; other columns pass through.

    Null texts are treated as empty, short texts are unchanged, and long texts are read in full.
    Among identical texts, the one with the smallest id is kept. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the greatest text. Empty input gives an empty result.
    """
    if not 1 <= length < 2**16:
        raise ValueError("length must be from 1 to 65,535")
    gram = min(_MINIMISER_BYTES, length)
    open_scratch = partial(
        ScratchSpace,
        spill_dir or _get_shared_mount_path(docs.sparkSession),
        memory_bytes,
    )
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    router = build_partitioner(
        texts,
        lambda sample: _gram_hashes(to_byte_buffer(sample)[0], gram),
        bucket_bytes,
    )
    mapper = partial(_map_fragments, router, length, gram)
    reducer = partial(_reduce_buckets, length, gram, open_scratch)
    spans = group_spans_by_document(map_reduce_buckets(texts, router, mapper, reducer))

    spans_col = temp_column_name()
    removal_result = F.arrow_udf(_remove_byte_spans, _REMOVAL_SCHEMA)(
        text_col, f"{spans_col}.starts", f"{spans_col}.ends"
    )
    return with_struct_fields(
        with_lookup(docs, id_col, spans, spans_col),
        removal_result,
        ("kept_bytes", "removed_spans"),
    ).drop(spans_col)


def _get_shared_mount_path(spark: SparkSession) -> str:
    folder_uri = urlparse(shared_folder(spark))
    if folder_uri.scheme not in ("", "file"):
        raise ValueError(
            f"pass spill_dir: tasks cannot open the shared folder {folder_uri.geturl()} as a plain path"
        )
    return folder_uri.path


def _hash_parts(parts: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Hash substrings of ``size`` bytes, given the eight-byte block at each of their ``_part_offsets``."""
    hashes = np.uint64(0)
    for part in parts:
        hashes = hashes + (part if size >= 8 else part << np.uint64(64 - 8 * size))
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _part_offsets(size: int) -> list[int]:
    return [*range(0, size - 8, 8), max(size - 8, 0)]


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    blocks = sliding_uint64(data)
    count = max(len(data) - size + 1, 0)
    return _hash_parts(
        (blocks[offset : offset + count] for offset in _part_offsets(size)), size
    )


def _min_id_per_group(kind: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(kind.max(initial=-1) + 1, _NO_DOCUMENT)
    np.minimum.at(min_ids, kind, np.ascontiguousarray(ids))
    return min_ids


def _extract_fragments(
    router: BucketPartitioner, length: int, gram: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(docs["text"])
    runs = router.runs(_gram_hashes(data, gram), offsets, length, gram)
    return pa.record_batch(
        {
            "id": docs["id"].take(runs.row),
            "start": runs.start - offsets[runs.row],
            "length": runs.end - runs.start,
            "minimiser": runs.minimiser - runs.start,
            "bucket": runs.bucket,
            "text": substrings(data, runs.start, runs.end),
        }
    )


def _map_fragments(
    router: BucketPartitioner, length: int, gram: int, batches: Batches
) -> Batches:
    """Extract fragments and deduplicate them map-side, forwarding only the smallest id's copies for matching.

    The ``note`` field holds the minimiser's offset within the fragment.
    """
    fragment_batches = (
        _extract_fragments(router, length, gram, docs[rows])
        for docs in batches
        for rows in text_chunk_slices(docs["text"])
    )
    for fragments in coalesce_batches(fragment_batches, SHUFFLE_BATCH_BYTES):
        group_ids = fragments["text"].dictionary_encode().indices.to_numpy()
        doc_ids = fragments["id"].to_numpy()
        yield router.parcels(
            fragments,
            fragments["minimiser"].to_numpy(),
            doc_ids > _min_id_per_group(group_ids, doc_ids)[group_ids],
        )


def _find_candidate_fragments(
    fragments: Fragments, length: int, gram: int
) -> np.ndarray:
    """Return the indices of fragments that could share a substring with another document.

    All occurrences of a substring have the minimiser at the same offset, with at least half of the
    remaining bytes on one side. Their fragments must therefore match on the minimiser plus that flank.
    """
    locations, (data, offsets) = fragments.places, to_byte_buffer(fragments.texts)
    flank_length = (length - gram + 1) // 2
    starts = np.stack((locations["note"] - flank_length, locations["note"]))
    sides, rows = np.nonzero(
        (starts >= 0) & (starts + gram + flank_length <= locations["length"])
    )
    blocks = sliding_uint64(data)
    positions = offsets[rows] + starts[sides, rows]
    hashes = _hash_parts(
        (blocks[positions + offset] for offset in _part_offsets(gram + flank_length)),
        gram + flank_length,
    )

    hashes, order = sort_with_indices(hashes + sides.astype(np.uint64))
    rows, bounds = rows[order], run_offsets(hashes)
    doc_ids = locations["id"][rows]
    in_multiple_docs = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return np.flatnonzero(
        np.bincount(rows[np.repeat(in_multiple_docs, np.diff(bounds))])
    )


def _reduce_buckets(
    length: int,
    gram: int,
    open_scratch: Callable[[], ScratchSpace],
    buckets: Iterable[Batches],
) -> Batches:
    """Build a shard from the buckets and yield the spans to remove.

    Only buckets that fit in memory can be prefiltered. Larger ones are added to the shard unfiltered.
    """
    with open_scratch() as scratch:
        shard = _Shard(scratch, length)
        for bucket in buckets:
            for confirmed_spans, fragments, is_whole_bucket in iter_bucket_chunks(
                bucket, scratch.memory_bytes // 2
            ):
                yield confirmed_spans
                shard.add(
                    fragments.take(_find_candidate_fragments(fragments, length, gram))
                    if is_whole_bucket
                    else fragments
                )
        yield from shard.repeated_spans()


class _Shard:
    """A task's distinct fragments concatenated into one text, with the source locations of each fragment.

    A *substring* starts at every position with at least ``length`` bytes left in its fragment.
    Substring ids are assigned from 1 in text order; all other positions map to 0.
    """

    def __init__(self, scratch: ScratchSpace, length: int) -> None:
        self.scratch, self.length = scratch, length
        self.text = SpillBuffer(scratch, np.uint16)
        self.places = SpillBuffer(scratch, LOCATION_DTYPE)
        self.first_string, self.position, self.smallest_id = (
            SpillBuffer(scratch, np.int64) for _ in range(3)
        )
        self.smallest_id.append(np.array([_NO_DOCUMENT]))

    def add(self, fragments: Fragments) -> None:
        encoded = fragments.texts.dictionary_encode()
        group_ids, (data, offsets) = encoded.indices.to_numpy(), to_byte_buffer(
            encoded.dictionary
        )
        substring_counts = np.diff(offsets) - self.length + 1
        self.places.append(fragments.places)
        self.first_string.append(
            self.smallest_id.size + lengths_to_offsets(substring_counts)[group_ids]
        )
        self.position.append(
            ranges(
                self.text.size + offsets[:-1] + np.arange(len(substring_counts)),
                substring_counts,
            )
        )
        self.smallest_id.append(
            np.repeat(
                _min_id_per_group(group_ids, fragments.places["id"]), substring_counts
            )
        )
        self.text.append(np.insert(data.astype(np.uint16) + 1, offsets[1:], SENTINEL))

    def repeated_spans(self) -> Batches:
        group_by_substring, min_doc_ids = self._equal_strings()
        all_locations = self.places.finish()
        first_substring_ids = self.first_string.finish()
        for chunk in self.scratch.steps(len(all_locations)):
            for subchunk in chunk_slices(
                all_locations["length"][chunk], 4 * self.scratch.step
            ):
                locations = all_locations[chunk][subchunk]
                substring_counts = locations["length"] - self.length + 1
                is_duplicate = min_doc_ids[
                    group_by_substring[
                        ranges(first_substring_ids[chunk][subchunk], substring_counts)
                    ]
                ] < np.repeat(locations["id"], substring_counts)
                offsets = lengths_to_offsets(substring_counts)
                starts, ends = find_true_runs(is_duplicate, offsets)
                rows = np.searchsorted(offsets, starts, "right") - 1
                yield to_document_spans(
                    locations[rows],
                    starts - offsets[rows],
                    ends - offsets[rows] + self.length - 1,
                )

    def _equal_strings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each substring's group id and each group's smallest document id.

        A group is a run of suffix-array entries that share a ``length``-byte prefix.
        """
        text = self.text.finish()
        substring_positions = self.position.finish()
        substring_min_doc_ids = self.smallest_id.finish()
        index_dtype = np.min_scalar_type(len(substring_min_doc_ids))
        substring_by_position, group_by_substring = (
            self.scratch.zeros(len(array), index_dtype)
            for array in (text, substring_min_doc_ids)
        )
        for chunk in self.scratch.steps(len(substring_positions)):
            substring_by_position[substring_positions[chunk]] = (
                np.arange(chunk.start, chunk.stop) + 1
            )
        min_doc_ids = self.scratch.zeros(len(substring_min_doc_ids), np.int64)
        min_doc_ids[:] = _NO_DOCUMENT

        num_groups = 0
        for positions, lcp in sort_suffixes(text, self.length, self.scratch):
            substring_ids = substring_by_position[positions]
            substring_ids, is_group_start = (
                substring_ids[substring_ids > 0],
                lcp[substring_ids > 0] < self.length,
            )
            group_by_substring[substring_ids] = group_ids = num_groups + np.cumsum(
                is_group_start
            )
            np.minimum.at(min_doc_ids, group_ids, substring_min_doc_ids[substring_ids])
            num_groups += np.count_nonzero(is_group_start)
        return group_by_substring, min_doc_ids


def _remove_byte_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_chunk_spans(texts[rows], starts[rows], ends[rows])
            for rows in text_chunk_slices(texts)
        ]
    )


def _remove_chunk_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    removal_mask = spans_to_mask(
        len(data),
        to_absolute_positions(starts, offsets),
        to_absolute_positions(ends, offsets),
    )
    span_starts, span_ends = find_true_runs(removal_mask, offsets)
    kept_bytes = from_byte_buffer(
        data[~removal_mask],
        offsets
        - lengths_to_offsets(span_ends - span_starts)[
            np.searchsorted(span_starts, offsets)
        ],
    )
    fields = {
        "kept_bytes": kept_bytes.cast(pa.binary()),
        "removed_spans": build_span_lists(span_starts, span_ends, offsets),
    }
    return pa.record_batch(fields).to_struct_array()
