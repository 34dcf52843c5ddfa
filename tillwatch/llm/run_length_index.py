"""A run-length Burrows-Wheeler (BWT) index sampled at run boundaries (Gagie, Navarro and Prezza, 2020).

Its size is proportional to the number of runs, which for repetitive strings is far smaller than their length.
Matching statistics are computed from right to left using longest common extension queries at run boundaries, as in
Boucher et al. (2021).
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, run_offsets, stable_argsort
from tillwatch.llm.texts import TextArray


class RunLengthIndex:
    """An index over one or more strings, each with a unique terminator so that matches cannot cross strings."""

    def __init__(self, strings: TextArray):
        num_strings = len(strings)
        symbols = np.insert(
            strings.data.astype(np.int32) + num_strings,
            strings.offsets[1:],
            np.arange(num_strings),
        )
        self._lengths = strings.lengths
        self._ends = strings.offsets[1:] + np.arange(num_strings)

        suffix_array = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._run_offsets = run_offsets(bwt)
        starts = self._run_offsets[:-1]
        stops = self._run_offsets[1:]
        first_samples = suffix_array[starts]
        last_samples = suffix_array[stops - 1]

        # LF-mapping sends the runs, sorted by symbol, to consecutive rows. At the boundary between two mapped runs,
        # their suffix array samples identify the suffixes that become adjacent.
        order = stable_argsort(bwt[starts])
        boundary_lcp = _common_prefix_lengths(
            symbols, last_samples[order[:-1]] - 1, first_samples[order[1:]] - 1
        )
        self._shift, self._above, self._below = np.zeros((3, len(starts)), np.int32)
        self._shift[order] = (
            lengths_to_offsets((stops - starts)[order])[:-1] - starts[order]
        )
        self._above[order[1:]] = self._below[order[:-1]] = boundary_lcp

        is_start = np.zeros(-(-len(symbols) // 64) * 64, bool)
        is_start[starts] = True
        self._start_bits = np.packbits(is_start, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits)) - 1

    @property
    def runs(self) -> int:
        return len(self._shift)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest substring starting there that occurs elsewhere.

        All strings are processed in lockstep. A suffix has its longest common prefix (LCP) with the row above or
        below it. Within a run, both LCPs grow by one per step; at a run boundary, the precomputed LCP is used.
        """
        order = np.argsort(-self._lengths, kind="stable")
        active_counts = np.searchsorted(
            -self._lengths[order], -np.arange(self._lengths.max())
        )
        row, position = order, self._ends[order]
        lcp_above = lcp_below = np.zeros(len(order), np.int32)
        match_lengths = np.zeros(self._ends[-1] + 1, np.int32)
        for num_active in active_counts:
            row = row[:num_active]
            position = position[:num_active] - 1
            run = self._run_of(row)
            lcp_above = np.where(
                row == self._run_offsets[run],
                self._above[run],
                lcp_above[:num_active] + 1,
            )
            lcp_below = np.where(
                row + 1 == self._run_offsets[run + 1],
                self._below[run],
                lcp_below[:num_active] + 1,
            )
            row = row + self._shift[run]
            match_lengths[position] = np.maximum(lcp_above, lcp_below)
        return np.delete(match_lengths, self._ends)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return self._runs_before[word_idx] + np.bitwise_count(
            self._start_bits[word_idx] << (~rows & 63).view(np.uint64)
        )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting each pass by as many ranks as fit in 64 bits with an index."""
    ranks = symbols.astype(np.int64)
    prefix_len = 1
    size = len(symbols)
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        ranks_per_key = max((63 - size.bit_length()) // rank_bits, 2)
        for offset in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        prefix_len *= ranks_per_key
        order = stable_argsort(keys)
        keys = keys[order]
        ranks[order] = lengths_to_offsets(keys[1:] != keys[:-1])
        if ranks[order[-1]] == size - 1:
            return order


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        match_idx = np.flatnonzero(symbols[left] == symbols[right])
        active_pairs = active_pairs[match_idx]
        left = left[match_idx] + 1
        right = right[match_idx] + 1
        lengths[active_pairs] += 1
    return lengths
