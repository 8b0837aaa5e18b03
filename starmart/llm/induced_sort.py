"""External-memory induced sorting of one shard's suffixes, with longest common prefix (LCP) lengths.

This is a batched version of Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in
external memory" (2013). A suffix is *S-type* if it is smaller than the next suffix in the text, and
*L-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
Once the LMS suffixes are sorted, an ascending pass through a priority queue induces the order of the
L-type suffixes, and a descending pass that of the S-type ones. The LMS suffixes are sorted by naming
the LMS substrings between them and recursing on the reduced string, which is at most half as long.

The queue holds (key, position, LCP with the previous suffix) and spills to disk. Arrays as long as
the text are memory-mapped and accessed in batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from starmart.llm.arrays import run_start_mask, sort_with_indices
from starmart.llm.spill import ScratchSpace, SpillQueue, SpillBuffer

# Suffix positions in sorted order, and the LCP of each suffix with the previous one.
Batch = tuple[np.ndarray, np.ndarray]

SENTINEL = 0
_LANES, _SMALLEST_LANE = 12, 4096


def sort_suffixes(text: np.ndarray, cap: int, scratch: ScratchSpace) -> Iterator[Batch]:
    """Return batches of all suffixes in descending order, with LCP lengths capped at ``cap``.

    ``text`` holds concatenated strings of symbols from 1 to 256, each terminated by ``SENTINEL``.
    Common prefixes never cross a sentinel, and equal suffixes are ordered by position.
    """
    counts = sum(
        (np.bincount(text[chunk], minlength=257) for chunk in scratch.steps(len(text))),
        np.zeros(257, int),
    )
    lane_starts = np.arange(0, len(text), _lane_size(len(text), scratch))
    return _RecursionLevel(
        text, 256, np.searchsorted(np.cumsum(counts), lane_starts, "right"), scratch
    ).sort(cap)


def _lane_size(size: int, scratch: ScratchSpace) -> int:
    return min(scratch.step, max(size // _LANES, _SMALLEST_LANE))


class _RecursionLevel:
    """The string at one recursion level. The symbols between adjacent ``splitters`` fit in memory."""

    def __init__(
        self,
        text: np.ndarray,
        top_symbol: int,
        splitters: np.ndarray,
        scratch: ScratchSpace,
    ) -> None:
        self.text = text
        self.top_symbol = top_symbol
        self.scratch = scratch
        self.splitters = np.append(splitters, (SENTINEL, top_symbol))
        self.index_type = np.int32 if len(text) < 2**29 else np.int64
        # Symbols are negated at L-type positions, so one lookup gives both the symbol and the suffix type.
        self.signed = scratch.zeros(len(text), np.min_scalar_type(-top_symbol - 1))
        for chunk in reversed(scratch.steps(len(text))):
            self._classify(chunk)

    def sort(self, cap: int) -> Iterator[Batch]:
        return self._induce(self._sorted_valleys(cap), cap)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison, up to ``limit``."""
        lcp = np.zeros(len(left), np.int64)
        limit = np.broadcast_to(limit, len(left))
        active_pairs, num_compared = np.flatnonzero(limit > 0), 0
        while len(active_pairs):
            offsets = np.arange(
                num_compared,
                num_compared + min(16, 1 + _SMALLEST_LANE // len(active_pairs)),
            )[:, None]
            left_symbols, right_symbols = (
                self.text.take(side[active_pairs] + offsets, mode="clip")
                for side in (left, right)
            )
            matches = (left_symbols == right_symbols) & (left_symbols != SENTINEL)
            for row, prev_row in zip(matches[1:], matches):
                row &= prev_row
            lcp[active_pairs] = num_compared + matches.sum(axis=0)
            num_compared += len(offsets)
            active_pairs = active_pairs.compress(
                matches[-1] & (limit[active_pairs] > num_compared)
            )
        return np.minimum(lcp, limit)

    def _classify(self, chunk: slice) -> None:
        """Classify each suffix as S-type or L-type by its first change of symbol. Sentinels are S-type."""
        symbols = self.text[chunk]
        next_symbols = np.append(symbols[1:], self.text.take(chunk.stop, mode="clip"))
        is_s_type = np.append(
            (symbols < next_symbols) | (symbols == SENTINEL),
            self.signed.take(chunk.stop, mode="clip") >= 0,
        )
        run_ends = np.flatnonzero(
            np.append((symbols != next_symbols) | (symbols == SENTINEL), True)
        )
        self.signed[chunk] = (
            symbols
            * np.repeat(
                2 * is_s_type[run_ends].view(np.int8) - 1, np.diff(run_ends, prepend=-1)
            )[:-1]
        )

    def _induce(self, lms_batches: Iterable[Batch], cap: int) -> Iterator[Batch]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        ascending_pass = _InductionPass(self, cap, descending=False).run(lms_batches)
        l_type_batches = (
            (positions[is_induced], lcp[is_induced])
            for positions, lcp, is_induced in ascending_pass
        )
        for positions, lcp, _ in _InductionPass(self, cap, descending=True).run(
            self._reversed(l_type_batches)
        ):
            yield positions, lcp

    def _reversed(self, batches: Iterable[Batch]) -> Iterator[Batch]:
        position_buffer = SpillBuffer(self.scratch, self.index_type)
        lcp_buffer = SpillBuffer(self.scratch, np.uint16)
        for positions, lcp in batches:
            position_buffer.append(positions)
            lcp_buffer.append(lcp)
        lcp_buffer.append(np.zeros(1))
        positions = position_buffer.finish()
        lcp_with_next = lcp_buffer.finish()[1:]
        for chunk in reversed(self.scratch.steps(len(positions))):
            yield positions[chunk][::-1].astype(np.int64), lcp_with_next[chunk][
                ::-1
            ].astype(np.int64)

    def _sorted_valleys(self, cap: int) -> Iterator[Batch]:
        """Yield the sentinels, then the remaining LMS suffixes, sorted recursively in ascending order."""
        lms_buffer = SpillBuffer(self.scratch, self.index_type)
        num_inner_lms = 0
        lms_ordinals = self.scratch.zeros(len(self.text), self.index_type)
        for chunk in self.scratch.steps(len(self.text)):
            is_sentinel = self.text[chunk] == SENTINEL
            follows_l_type = (
                np.append(self.signed[chunk.start - 1], self.signed[chunk][:-1]) < 0
            )
            chunk_lms = chunk.start + np.flatnonzero(
                is_sentinel | ((self.signed[chunk] > 0) & follows_l_type)
            )
            lms_ordinals[chunk_lms] = lms_buffer.size + 1 + np.arange(len(chunk_lms))
            lms_buffer.append(chunk_lms)
            sentinel_positions = chunk.start + np.flatnonzero(is_sentinel)
            num_inner_lms += len(chunk_lms) - len(sentinel_positions)
            yield sentinel_positions, np.zeros_like(sentinel_positions)
        if not num_inner_lms:
            return

        lms_positions = lms_buffer.finish()
        prev_index = lms_buffer.size - 1
        for order, reduced_lcp in self._reversed(
            self._named(lms_positions, lms_ordinals, num_inner_lms).sort(cap)
        ):
            positions = lms_positions[order].astype(np.int64)
            left = lms_positions[order + reduced_lcp]
            right = lms_positions[np.append(prev_index, order[:-1]) + reduced_lcp]
            lcp = np.minimum(left - positions, cap)
            yield positions, lcp + self.common_prefix(left, right, cap - lcp)
            prev_index = order[-1]

    def _named(
        self, lms_positions: np.ndarray, lms_ordinals: np.ndarray, num_inner_lms: int
    ) -> _RecursionLevel:
        """Build the next recursion level by replacing each LMS substring with one order-preserving name.

        Inducing from unsorted LMS suffixes sorts the LMS substrings. ``lms_ordinals`` is 1-based.
        """
        reduced_text = self.scratch.zeros(len(lms_positions), self.index_type)
        splitters = []
        seeds = (
            (lms_positions[chunk], np.zeros_like(lms_positions[chunk]))
            for chunk in self.scratch.steps(len(lms_positions))
        )
        lane_size = _lane_size(num_inner_lms, self.scratch)
        num_named = 0
        last_position = 0
        last_length = 0
        last_name = num_inner_lms
        for positions, _ in self._induce(seeds, cap=0):
            ordinals = lms_ordinals.take(positions)
            positions = positions.compress(ordinals > 0)
            ordinals = ordinals.compress(ordinals > 0)
            if not len(ordinals):
                continue
            lengths = lms_positions[ordinals] - positions + 1
            limits = np.where(
                lengths == np.append(last_length, lengths[:-1]), lengths, 0
            )
            is_duplicate = (
                self.common_prefix(
                    positions, np.append(last_position, positions[:-1]), limits
                )
                == lengths
            )
            names = np.minimum.accumulate(
                np.where(
                    is_duplicate,
                    last_name,
                    num_inner_lms - num_named - np.arange(len(ordinals)),
                )
            )
            reduced_text[ordinals - 1] = names
            splitters.append(names[-num_named % lane_size :: lane_size].copy())
            num_named = num_named + len(ordinals)
            last_position = positions[-1]
            last_length = lengths[-1]
            last_name = names[-1]
        return _RecursionLevel(
            reduced_text, num_inner_lms, np.concatenate(splitters), self.scratch
        )


class _InductionPass:
    """One pass through the queue, in which each dequeued suffix induces its predecessor in the text.

    An ascending pass induces L-type suffixes, and a descending pass S-type ones. A key is twice the rank
    of the first symbol, plus one for a seed, so seeds are dequeued after the induced suffixes of their symbol.
    """

    def __init__(self, level: _RecursionLevel, cap: int, descending: bool) -> None:
        self.level = level
        self.cap = cap
        self.descending = descending
        # A logical clock numbers dequeued suffixes from 1. The arrays record when each LCP length
        # was last dequeued, and when a suffix starting with each symbol was last induced.
        self.clock = 1
        self.length_left_at = np.zeros(cap + 1, np.int64)
        self.symbol_queued_at = level.scratch.zeros(
            level.top_symbol + 1 if cap else 0, level.index_type
        )

    def run(
        self, seeds: Iterable[Batch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield positions and LCP lengths in scan order, with a mask of the induced suffixes."""
        boundaries = np.unique(self._keys(self.level.splitters)[:, None] + np.arange(3))
        queue = SpillQueue(self.level.scratch, boundaries, self.level.index_type)
        for positions, lcp in seeds:
            keys, order = sort_with_indices(self._keys(self.level.text[positions]) + 1)
            queue.push(keys, positions[order], lcp[order])

        last_key = -2
        last_position = len(self.level.text) - 1
        for (keys, positions, lcp), bound in queue.drain():
            if keys[0] < bound:
                keys, positions, lcp = self._complete_lane(keys, positions, lcp, bound)
            is_induced = keys & 1 == 0
            if self.cap:
                # Compute missing LCPs, including those where seeds follow the induced suffixes of their symbol.
                missing = np.flatnonzero(
                    (lcp < 0)
                    | (~is_induced & (np.append(last_key, keys[:-1]) == keys - 1))
                )
                prev_positions = np.where(
                    missing > 0, positions[missing - 1], last_position
                )
                lcp[missing] = self.level.common_prefix(
                    positions[missing], prev_positions, self.cap
                )
                last_key, last_position = keys[-1], positions[-1]

            parents, child_keys = self._children(positions)
            child_keys, order = sort_with_indices(child_keys)
            first_pending = np.searchsorted(child_keys, bound)
            parents = parents[order[first_pending:]]
            child_keys = child_keys[first_pending:]
            child_lcp = (
                self._inherit(child_keys, parents, lcp)
                if self.cap
                else np.zeros_like(parents)
            )
            queue.push(child_keys, positions[parents] - 1, child_lcp)
            yield positions, lcp, is_induced

    def _keys(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.int64)
        return 2 * (self.level.top_symbol - symbols if self.descending else symbols)

    def _children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce their predecessors, and those predecessors' keys."""
        prev_symbols = self.level.signed.take(positions - 1)
        parents = np.flatnonzero(
            prev_symbols > 0 if self.descending else prev_symbols < 0
        )
        return parents, self._keys(np.abs(prev_symbols.take(parents)))

    def _complete_lane(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray, bound: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort a multi-symbol lane (key range) together with the suffixes it induces within that range.

        Induced suffixes with equal keys follow the order of their parents, resolved by pointer doubling.
        Their LCP lengths are set to -1 to mark them as not yet computed.
        """
        num_queued = len(keys)
        generations = [(keys, positions, np.arange(num_queued))]
        offset = 0
        while len(frontier := generations[-1][1]):
            parents, child_keys = self._children(frontier)
            in_lane = child_keys < bound
            generations.append(
                (
                    child_keys[in_lane],
                    frontier[parents[in_lane]] - 1,
                    offset + parents[in_lane],
                )
            )
            offset += len(frontier)
        keys, positions, ancestor = map(np.concatenate, zip(*generations))

        keys, order = sort_with_indices(keys)
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        slots = np.flatnonzero(order >= num_queued)
        sort_keys = keys[slots]
        while not (is_run_start := run_start_mask(sort_keys)).all():
            induced = order[slots]
            rank[induced] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
            sort_keys = rank[induced] * len(keys) + rank[ancestor[induced]]
            ancestor_order = np.argsort(sort_keys)
            order[slots], sort_keys = induced[ancestor_order], sort_keys[ancestor_order]
            ancestor[induced] = ancestor[ancestor[induced]]
        return keys, positions[order], np.append(lcp, np.full(len(slots), -1))[order]

    def _inherit(
        self, child_keys: np.ndarray, parents: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of consecutive induced suffixes with the same first symbol as their parents' LCP plus one.

        The parents' LCP is the minimum over the range dequeued between them, which may span earlier batches.
        """
        is_run_start = run_start_mask(child_keys)
        symbols = child_keys[is_run_start] >> 1
        min_lcp = _range_minima(
            lcp.astype(np.uint16),
            np.where(is_run_start, 0, np.roll(parents, 1) + 1),
            parents + 1,
        )
        queued_at = self.symbol_queued_at[symbols]
        prev_min_lcp = np.searchsorted(
            np.maximum.accumulate(self.length_left_at), queued_at, "right"
        )
        min_lcp[is_run_start] = np.where(
            queued_at > 0, np.minimum(min_lcp[is_run_start], prev_min_lcp), -1
        )

        self.symbol_queued_at[symbols] = self.clock + parents[np.roll(is_run_start, -1)]
        np.maximum.at(
            self.length_left_at, lcp, np.arange(self.clock, self.clock + len(lcp))
        )
        self.clock += len(lcp)
        return np.minimum(min_lcp + 1, self.cap)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return ``min(values[start:end])`` for each range using a sparse table. Ranges must be non-empty."""
    powers = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << (power - 1)
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    ).astype(np.int64)
