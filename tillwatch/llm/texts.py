"""Flat byte-array representation of a batch of texts, and word tokenization."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Common function words of English, German, French and Spanish.
STOP_WORDS = tuple(dict.fromkeys("""
        a and are as at be by for from have in is it not of on or that the this to was with
        als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
        au avec ce dans de des du en est et il la le les par pas pour que qui sur un une
        al con del el es las lo los no para por se su una y
        """.split()))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class TextArray:
    """Byte strings stored in one contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> TextArray:
        """Create a view of an Arrow string or binary array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def distinct(self) -> tuple[TextArray, np.ndarray]:
        """Return the distinct strings in order of first appearance, and each input string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextArray.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        strings = self.to_arrow().to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(self))

    def lower(self) -> TextArray:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return TextArray(
            self.data | (is_upper.view(np.uint8) * np.uint8(0x20)), self.offsets
        )

    def split_before(self, mask: np.ndarray) -> tuple[TextArray, np.ndarray]:
        """Split the strings before every byte where ``mask`` is true. Return the non-empty parts and their per-string offsets."""
        is_boundary = np.append(mask, True)
        is_boundary[self.offsets] = True
        parts = TextArray(self.data, np.flatnonzero(is_boundary))
        return parts, np.searchsorted(parts.offsets, self.offsets)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts: ``codes`` index into ``vocabulary``, and ``offsets`` delimit the texts."""

    vocabulary: TextArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> EncodedWords:
        space_delimited = np.insert(texts.data, texts.offsets[1:], 0x20)
        in_word = ~is_space(space_delimited)
        starts, stops = find_true_runs(in_word)
        vocabulary, codes = TextArray(
            space_delimited[in_word], lengths_to_offsets(stops - starts)
        ).distinct()
        return cls(
            vocabulary,
            codes,
            np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.vocabulary.hashes()[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every window of ``width`` consecutive words, and the per-text offsets.

        A text with fewer than ``width`` words yields a single shingle of all its words; a text with no words yields none.
        """
        counts, num_words = self.counts, len(self.codes)
        hashes = np.append(self.hashes(), np.zeros(width, np.uint64))
        words_remaining = np.repeat(self.offsets[1:], counts) - np.arange(num_words)
        shingles = np.zeros(num_words, np.uint64)
        for shift in range(width):
            shingles = shingles * GOLDEN_RATIO_64 + hashes[
                shift : shift + num_words
            ] * (words_remaining > shift)
        is_shingle_start = words_remaining >= width
        is_shingle_start[self.offsets[:-1][counts > 0]] = True
        return mix64(shingles[is_shingle_start]), lengths_to_offsets(
            np.maximum(counts - width + 1, counts > 0)
        )
