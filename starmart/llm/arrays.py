"""NumPy and Arrow helpers for the ragged data that tasks handle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between each offset and the next."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which elements start a run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start, followed by the number of values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of set flags. No run crosses an offset."""
    can_start = np.append(True, ~flags)
    can_end = np.append(~flags, True)
    can_start[offsets] = can_end[offsets] = True
    return (
        np.flatnonzero(flags & can_start[:-1]),
        np.flatnonzero(flags & can_end[1:]) + 1,
    )


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the half-open spans."""
    flags = np.zeros(size, bool)
    order = np.argsort(starts)
    reach = np.maximum.accumulate(ends[order])
    fresh = np.maximum(starts[order], np.append(0, reach)[:-1])
    flags[ranges(fresh, reach - fresh)] = True
    return flags


def sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values, in log(width) passes."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach = reach + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the SplitMix64 finaliser."""
    hashed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashed ^= hashed >> np.uint64(shift)
        hashed *= np.uint64(multiplier)
    hashed ^= hashed >> np.uint64(31)
    return hashed


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and their stable order, several times faster than ``argsort``.

    Each key is sorted with its index in its low bits, so a key as wide as a hash loses its top bits.
    """
    bits = np.uint64(len(keys).bit_length())
    packed = keys.astype(np.uint64) << bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed >> bits).view(np.int64), (
        packed & ((np.uint64(1) << bits) - np.uint64(1))
    ).view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, with zeros beyond the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts end to end, and their offsets. A null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copies of ``data[start:end]``. The spans may overlap."""
    # Every second item of this array is a span. Those between may run backwards, and are never read.
    bounds = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    return from_byte_buffer(data, bounds).take(np.arange(1, len(bounds) - 1, 2))


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Ascending spans over items laid end to end, as one list per item, counted from that item's start."""
    first_span = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(first_span))
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return pa.ListArray.from_arrays(first_span.astype(np.int32), spans)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of items that each total about ``limit``. No item is split."""
    for start, end in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(end))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size_in_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches of about this size."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= size_in_bytes:
            whole, held, size = pa.concat_batches(held), [], 0
            yield whole
    if any(map(len, held)):
        yield pa.concat_batches(held)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a stream that is sorted by an integer column into one stream of batches per value."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(runs(), itemgetter(0)):
        yield map(itemgetter(1), group)
