"""A run-length Burrows-Wheeler (BWT) index of one text shard, with suffix samples at run ends.

Based on the r-index (Gagie, Navarro and Prezza, 2020). Matching statistics are computed in a
backward streaming pass, comparing the text directly where a match breaks (Boucher et al., 2021).
"""

import numpy as np

from shelflife.llm.batches import (
    uint64_windows,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)

# The text is split into lanes of this length, which are processed together by vectorized steps.
LANE_LENGTH = 64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The empty suffix is included and sorts first."""
    prefix_length, slots = 7, np.arange(len(text) + 1)
    key_lengths = np.minimum(slots[::-1], prefix_length).view(np.uint64)
    keys = (uint64_windows(text) << 8).byteswap() << 8 | key_lengths
    suffixes = np.empty_like(slots)
    rank = np.empty_like(slots)
    tied = slots
    while len(tied):
        key_order = np.argsort(keys)
        tied = tied[key_order]
        is_first = run_start_mask(keys[key_order])
        suffixes[slots] = tied
        rank[tied] = np.maximum.accumulate(slots * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied, slots = tied[is_tied], slots[is_tied]
        keys = rank[tied] << 32 | rank[tied + prefix_length]
        prefix_length *= 2
    return suffixes


class RunLengthIndex:
    """Stores each BWT run's first row, that row's LF mapping, and its last row's suffix sample."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._chunks = uint64_windows(text)
        suffixes = suffix_array(text)
        bwt = np.append(np.int16(-1), text)[suffixes]
        self.run_rows = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(self.run_rows, append=len(bwt))
        self._end_samples = suffixes[self.run_rows + run_lengths - 1]

        symbol_order = np.argsort(bwt[self.run_rows], kind="stable")
        self._targets = np.empty_like(symbol_order)
        self._previous_run = np.empty_like(symbol_order)
        self._targets[symbol_order] = sizes_to_offsets(run_lengths[symbol_order])[:-1]
        self._previous_run[symbol_order] = np.roll(symbol_order, 1)

        lane_rows = np.flatnonzero(suffixes % LANE_LENGTH == self._size % LANE_LENGTH)
        self._lanes = lane_rows, suffixes[lane_rows], suffixes[lane_rows - 1]

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the longest common prefix length of each suffix pair, up to ``max_length``."""
        limits = np.minimum(self._size - np.maximum(left, right), max_length)
        lengths = np.zeros_like(limits)
        active = np.arange(len(limits))
        offset = 0
        while len(active):
            diff_bits = (
                self._chunks[left[active] + offset]
                ^ self._chunks[right[active] + offset]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lengths, limits)

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among smaller suffixes.

        Within a run, a backward step extends the match. At a run's first row the match breaks and
        restarts from the sample at the end of the same symbol's previous run. Lengths are capped
        at ``max_length``.
        """
        rows, positions, sources = self._lanes
        lengths = self._common_length(positions, sources, max_length)
        all_sources, all_lengths = np.empty((2, self._size + 1), np.int64)
        for _ in range(LANE_LENGTH):
            all_sources[positions], all_lengths[positions] = sources, lengths
            runs = np.searchsorted(self.run_rows, rows, "right") - 1
            offset_in_run = rows - self.run_rows[runs]
            restarts = np.flatnonzero(offset_in_run == 0)
            rows = self._targets[runs] + offset_in_run
            positions = positions - 1
            sources = sources - 1
            sources[restarts] = (
                self._end_samples[self._previous_run[runs[restarts]]] - 1
            )
            positions[positions < 0] = sources[sources < 0] = self._size
            lengths = np.minimum(lengths + 1, max_length)
            lengths[restarts] = self._common_length(
                positions[restarts], sources[restarts], max_length
            )
        return all_sources[:-1], all_lengths[:-1]


def mark_repeats(text: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions of ``width``-byte windows that also occur earlier.

    Neither occurrence may cross a boundary in ``offsets``.
    """
    sources, lengths = RunLengthIndex(text).matching_statistics(width)
    # Identical windows form a chain of full-width matches, whose root serves as their group id.
    roots = np.where(lengths == width, sources, np.arange(len(text)))
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    group_ids = roots[starts]
    first_starts = np.full(len(text), len(text))
    np.minimum.at(first_starts, group_ids, starts)
    is_repeat = np.zeros(len(text), bool)
    is_repeat[starts] = first_starts[group_ids] < starts
    return is_repeat
