"""Substring deduplication by super-k-mer partitioning.

A k-mer is a window of k words. Consecutive windows that share a minimiser form a super-k-mer,
which is shuffled to the minimiser's bucket as a single packed string. All occurrences of a window
land in the same bucket, where they are counted by sorting. Hashes are used only for partitioning
and candidate selection: duplicates are confirmed by comparing the actual words.

If a bucket exceeds a task's memory, it is exploded into individual windows for Spark to aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    from_byte_buffer,
    spans_to_mask,
    coalesce_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_slices,
    ranges,
    run_offsets,
    sort_with_indices,
    build_span_lists,
    substrings,
    segment_sums,
    find_true_runs,
)
from starmart.llm.frames import (
    deduplicate_by_id,
    temp_column_name,
    with_struct_fields,
    with_lookup,
)
from starmart.llm.minimisers import (
    SHUFFLE_BATCH_BYTES,
    SPAN_SCHEMA,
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
from starmart.llm.words import Words, ngram_hashes, text_chunk_slices
from starmart.operators.joins import prepare_for_skew_join

_MINIMISER_WORDS = 4
_WINDOWS_PER_SORT = 50_000
# A bucket is counted in memory as long as its shuffled data is within this multiple of bucket_bytes.
_LARGEST_BUCKET = 6
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 2**21,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first and repeats within a document. Windows are
    matched against the original input by exact word comparison, ignoring whitespace differences.
    Each bucket covers about ``bucket_bytes`` of text, and a task holds one bucket at a time.

    Returns the input rows with those words and their trailing whitespace removed from the text,
    plus ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (half-open word
    ranges). These replace input columns with the same names; other columns pass through.

    Null, empty and short texts are unchanged, and long texts are read in full. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest text. Identical texts with
    different ids count as duplicates of each other. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    gram = min(_MINIMISER_WORDS, window)
    docs = deduplicate_by_id(docs, id_col, text_col)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    router = build_partitioner(
        texts, lambda sample: ngram_hashes(Words(sample).hashes(), gram), bucket_bytes
    )
    mapper = partial(_map_super_kmers, router, window, gram)
    reducer = partial(_reduce_buckets, window, _LARGEST_BUCKET * bucket_bytes)
    candidate_spans = map_reduce_buckets(
        texts, router, mapper, reducer, f"{SPAN_SCHEMA}, words binary, copies int"
    )
    window_totals = (
        candidate_spans.filter("words IS NOT NULL")
        .groupBy("words")
        .agg(F.sum("copies").alias("copies"))
    )
    repeated_windows = candidate_spans.join(
        prepare_for_skew_join(window_totals.filter("copies > 1"), "words"),
        "words",
        "left_semi",
    )
    spans = group_spans_by_document(
        candidate_spans.filter("words IS NULL").unionByName(repeated_windows)
    )

    temp_col = temp_column_name()
    removal_result = F.arrow_udf(_remove_word_spans, _REMOVAL_SCHEMA)(
        text_col, f"{temp_col}.starts", f"{temp_col}.ends"
    )
    cleaned_docs = (
        with_lookup(docs, id_col, spans, temp_col)
        .withColumn(temp_col, removal_result)
        .withColumn(text_col, F.col(temp_col)["text"])
    )
    return with_struct_fields(
        cleaned_docs, F.col(temp_col), ("n_words", "n_removed", "removed_spans")
    ).drop(temp_col)


def _extract_super_kmers(
    router: BucketPartitioner, window: int, gram: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    words = Words(docs["text"])
    runs = router.runs(ngram_hashes(words.hashes(), gram), words.offsets, window, gram)
    data, word_offsets = words.spaced()
    return pa.record_batch(
        {
            "id": docs["id"].take(runs.row),
            "start": runs.start - words.offsets[runs.row],
            "length": runs.end - runs.start,
            "bucket": runs.bucket,
            "text": substrings(data, word_offsets[runs.start], word_offsets[runs.end]),
        }
    )


def _map_super_kmers(
    router: BucketPartitioner, window: int, gram: int, batches: Batches
) -> Batches:
    """Extract super-k-mers and combine duplicates map-side, forwarding one copy with its count in ``note``."""
    kmer_batches = (
        _extract_super_kmers(router, window, gram, docs[rows])
        for docs in batches
        for rows in text_chunk_slices(docs["text"])
    )
    for kmers in coalesce_batches(kmer_batches, SHUFFLE_BATCH_BYTES):
        group_ids = kmers["text"].dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(group_ids), bool)
        is_duplicate[np.unique(group_ids, return_index=True)[1]] = False
        yield router.parcels(kmers, np.bincount(group_ids)[group_ids], is_duplicate)


def _reduce_buckets(
    window: int, memory_bytes: int, buckets: Iterable[Batches]
) -> Batches:
    """Yield the spans to remove. Spans with non-null ``words`` are candidates that still need to be counted."""
    for bucket in buckets:
        for confirmed_spans, kmers, is_whole_bucket in iter_bucket_chunks(
            bucket, memory_bytes
        ):
            yield _mark_confirmed(confirmed_spans)
            yield from (
                [_mark_confirmed(_find_repeated_spans(kmers, window))]
                if is_whole_bucket
                else _explode_windows(kmers, window)
            )


def _mark_confirmed(spans: pa.RecordBatch) -> pa.RecordBatch:
    words = pa.nulls(len(spans), pa.binary())
    copies = pa.nulls(len(spans), pa.int32())
    return spans.append_column("words", words).append_column("copies", copies)


def _explode_windows(kmers: Fragments, window: int) -> Batches:
    for chunk in chunk_slices(kmers.places["length"] - window + 1, _WINDOWS_PER_SORT):
        words = Words(kmers.texts[chunk])
        num_windows = words.counts - window + 1
        locations = kmers.places[chunk][lengths_to_segment_ids(num_windows)]
        window_starts = ranges(words.offsets[:-1], num_windows)
        texts = substrings(
            words.data,
            words.starts[window_starts],
            words.ends[window_starts + window - 1],
        )
        spans = to_document_spans(
            locations, ranges(0, num_windows), ranges(window, num_windows)
        )
        yield spans.append_column("words", texts.cast(pa.binary())).append_column(
            "copies", pa.array(locations["note"])
        )


def _find_repeated_spans(kmers: Fragments, window: int) -> pa.RecordBatch:
    locations = kmers.places
    encoded = kmers.texts.dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    counts, window_offsets = _count_windows(
        encoded.dictionary, np.bincount(group_ids, locations["note"]), window
    )

    num_windows = locations["length"] - window + 1
    offsets = lengths_to_offsets(num_windows)
    starts, ends = find_true_runs(
        counts[ranges(window_offsets[group_ids], num_windows)] > 1, offsets
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    return to_document_spans(
        locations[rows], starts - offsets[rows], ends - offsets[rows] + window - 1
    )


def _count_windows(
    kmers: pa.Array, kmer_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's occurrence count, and each distinct super-k-mer's offset into those counts.

    Windows are sorted by fingerprint, and those with matching fingerprints are then sorted by text.
    """
    words = Words(kmers)
    num_windows = words.counts - window + 1
    window_starts = ranges(words.offsets[:-1], num_windows)
    counts = kmer_counts[lengths_to_segment_ids(num_windows)]

    gram = min(2, window)
    prefix_sums = lengths_to_offsets(ngram_hashes(words.hashes(), gram).view(np.int64))
    fingerprints, order = sort_with_indices(
        prefix_sums[window_starts + window - gram + 1] - prefix_sums[window_starts]
    )
    bounds = run_offsets(fingerprints)
    is_repeated = np.diff(bounds) > 1
    group_starts = bounds[:-1][is_repeated]
    group_sizes = np.diff(bounds)[is_repeated]
    for chunk in chunk_slices(group_sizes, _WINDOWS_PER_SORT):
        candidates = order[ranges(group_starts[chunk], group_sizes[chunk])]
        texts = substrings(
            words.data,
            words.starts[window_starts[candidates]],
            words.ends[window_starts[candidates] + window - 1],
        )
        ranks = pc.rank(texts, tiebreaker="dense").to_numpy().view(np.int64)
        counts[candidates] = np.bincount(ranks, counts[candidates])[ranks]
    return counts, lengths_to_offsets(num_windows)


def _remove_word_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_chunk_spans(texts[rows], starts[rows], ends[rows])
            for rows in text_chunk_slices(texts)
        ]
    )


def _remove_chunk_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = Words(texts)
    removal_mask = spans_to_mask(
        len(words.starts),
        to_absolute_positions(starts, words.offsets),
        to_absolute_positions(ends, words.offsets),
    )
    span_starts, span_ends = find_true_runs(removal_mask, words.offsets)
    span_offsets = np.searchsorted(span_starts, words.offsets)

    text_ends = np.repeat(words.byte_offsets[1:], np.diff(span_offsets))
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends
    )
    kept_bytes = from_byte_buffer(
        words.data[~spans_to_mask(len(words.data), byte_starts, byte_ends)],
        words.byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), kept_bytes.cast(pa.string()), None),
        "n_words": words.counts,
        "n_removed": segment_sums(span_ends - span_starts, span_offsets),
        "removed_spans": build_span_lists(span_starts, span_ends, words.offsets),
    }
    return pa.record_batch(fields).to_struct_array()
