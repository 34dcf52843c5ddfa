"""Minimizers: the anchor of a text window is the minimum hash over its substrings of half the window length.

Identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillwatch.llm.arrays import GOLDEN_RATIO_64, coverage_mask, mix64
from tillwatch.llm.texts import TextArray

MIN_WINDOW = 16
# Small enough for the intermediate hashes to fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows. All windows that start in ``[start, stop)`` share the same ``anchor``.

    A span ends when an occurrence of its anchor leaves the window. Identical windows therefore always fall in
    different spans, even in periodic text, and a span with a unique anchor contains no duplicated window.
    """

    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchor_spans(texts: TextArray, window_size: int) -> AnchorSpans:
    """Return the anchor spans of all windows that do not cross a text boundary."""
    is_long_enough = texts.lengths >= window_size
    starts = texts.offsets[:-1][is_long_enough]
    stops = texts.offsets[1:][is_long_enough] - window_size + 1
    is_valid_window = coverage_mask(starts, stops, len(texts.data) + 1)
    is_boundary = np.zeros(len(is_valid_window), bool)
    is_boundary[starts] = is_boundary[stops] = True
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(texts.data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            texts.data[offset : offset + _WINDOWS_PER_BATCH + window_size],
            window_size // 2,
        )
        min_hashes = _reduce_sliding_windows(
            hashes, 1, window_size - window_size // 2 + 1, np.minimum
        )
        is_boundary[offset + 1 : offset + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        ) | (hashes[: len(min_hashes) - 1] == min_hashes[:-1])
        batch_slice = slice(offset, offset + min(len(min_hashes), _WINDOWS_PER_BATCH))
        anchors.append(
            min_hashes[:_WINDOWS_PER_BATCH][
                is_boundary[batch_slice] & is_valid_window[batch_slice]
            ]
        )
    boundaries = np.flatnonzero(is_boundary)
    is_valid_span = is_valid_window[boundaries[:-1]]
    return AnchorSpans(
        boundaries[:-1][is_valid_span],
        boundaries[1:][is_valid_span],
        mix64(np.concatenate(anchors)),
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return _reduce_sliding_windows(
        mix64(uint64_view),
        8,
        length,
        lambda left, right: (left ^ left >> 32) * GOLDEN_RATIO_64 + right,
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
