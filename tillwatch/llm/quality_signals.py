"""Feature extraction for the quality classifier: metrics for the labeling functions, hashed features for the model."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    count_pairs,
    mix64,
    offsets_to_row_indices,
    row_sums,
    stable_argsort,
)
from tillwatch.llm.texts import STOP_WORDS, TextArray, EncodedWords

# Bit flags for byte classes. Every non-ASCII byte is treated as part of a letter of unknown case.
_LOWER, _UPPER, _WIDE, _DIGIT, _PAUSE, _SYMBOL, _OTHER = (1 << bit for bit in range(7))
_LETTER = _LOWER | _UPPER | _WIDE
_BYTE_CLASS_TABLE = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS_TABLE[128:] = _WIDE
_BYTE_CLASS_TABLE[list(string.ascii_lowercase.encode())] = _LOWER
_BYTE_CLASS_TABLE[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASS_TABLE[list(string.digits.encode())] = _DIGIT
_BYTE_CLASS_TABLE[list(b".,;:'\"()-")] = _PAUSE
_BYTE_CLASS_TABLE[list(b"#$%&*<>\\^{|}~")] = _SYMBOL


class SparseRows(NamedTuple):
    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def measure(words: EncodedWords) -> dict[str, np.ndarray]:
    """Compute the metrics available to labeling functions, keyed by name, with one value per text."""
    classes, punctuation = _compute_shape_features(words.vocabulary)
    stop_words = pa.array(STOP_WORDS, pa.binary())
    vocab_features = {
        "stop_word_share": pc.is_in(
            words.vocabulary.lower().to_arrow(), stop_words
        ).to_numpy(zero_copy_only=False),
        "plain_word_share": (classes & _LETTER > 0)
        & (classes & _SYMBOL == 0)
        & (punctuation <= 1),
        "symbol_word_share": classes & _SYMBOL > 0,
        "shouted_word_share": (classes & (_UPPER | _LOWER) == _UPPER)
        & (words.vocabulary.lengths > 2),
        "letterless_word_share": classes & _LETTER == 0,
        "punctuation_per_word": punctuation,
    }
    repeats_previous, word_seen, trigram_seen = _compute_repetition_flags(words)
    word_features = {
        name: values[words.codes] for name, values in vocab_features.items()
    }
    word_features |= {
        "stutter_share": repeats_previous,
        "repeated_phrase_share": trigram_seen,
    }
    counts = np.maximum(words.counts, 1)
    ratios = {
        name: row_sums(values, words.offsets) / counts
        for name, values in word_features.items()
    }
    return ratios | {
        "vocabulary_growth": np.log1p(row_sums(~word_seen, words.offsets))
        / np.log1p(counts)
    }


def extract_hashed_features(words: EncodedWords, num_features: int) -> SparseRows:
    """Hash three features per word: its lowercase form, its shape and its repetition flags.

    Values are square roots of relative frequencies, so a text's score does not scale with its length.
    """
    classes, punctuation = _compute_shape_features(words.vocabulary)
    repeats_previous, word_seen, trigram_seen = _compute_repetition_flags(words)
    shapes = classes + 128 * np.minimum(punctuation, 3)

    def to_feature_index(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(num_features)).astype(np.int32)

    columns = [
        to_feature_index(words.vocabulary.lower().hashes())[words.codes],
        to_feature_index(mix64(shapes + 8))[words.codes],
        to_feature_index(mix64(np.arange(8)))[
            repeats_previous + 2 * word_seen + 4 * trigram_seen
        ],
    ]
    row_idx, feature_idx, counts = count_pairs(
        np.tile(offsets_to_row_indices(words.offsets), len(columns)),
        np.concatenate(columns),
    )
    values = np.sqrt(counts / words.counts[row_idx]).astype(np.float32)
    return SparseRows(
        feature_idx.astype(np.int32),
        values,
        np.searchsorted(row_idx, np.arange(len(words.offsets))),
    )


def _compute_shape_features(vocabulary: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's byte class bitmask and its number of non-alphanumeric bytes."""
    classes = _BYTE_CLASS_TABLE[vocabulary.data]
    punctuation = row_sums(classes & (_LETTER | _DIGIT) == 0, vocabulary.offsets)
    return np.bitwise_or.reduceat(classes, vocabulary.offsets[:-1]), punctuation


def _compute_repetition_flags(
    words: EncodedWords,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag whether each word equals the previous word, occurred earlier in its text, or ends a trigram seen earlier."""
    keys = mix64((offsets_to_row_indices(words.offsets) + 1) << 32 | words.codes)
    padded = np.concatenate([np.zeros(2, np.uint64), keys])
    trigram_hashes = (
        padded[:-2] * GOLDEN_RATIO_64 + padded[1:-1]
    ) * GOLDEN_RATIO_64 + keys
    return (
        keys == padded[1:-1],
        _flag_duplicates(keys),
        _flag_duplicates(trigram_hashes),
    )


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    order = stable_argsort(values)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[1:]] = np.diff(values[order]) == 0
    return is_duplicate
