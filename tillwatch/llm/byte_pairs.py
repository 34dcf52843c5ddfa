"""Batched byte-level BPE encoding that tokenizes each distinct word only once."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.arrays import slice_by_size, to_list_array, lengths_to_offsets
from tillwatch.llm.texts import TextArray

# Lead bytes of every UTF-8 whitespace character, plus the remaining control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_STRING = 64
_BYTES_PER_CALL = 2**18
_MAX_CACHE_BYTES = 8 * 2**20


class BytePairEncoder:
    """Batch encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer always starts a new token at a space or newline that precedes a visible character,
    and at punctuation that follows a letter. Text can therefore be split there and each word encoded independently.
    The encoder caches the first words it sees, which include the frequent ones.
    """

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE that neither normalizes nor adds or strips spaces"
            )
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES
            + [token["content"].encode()[0] for token in added_tokens]
        ] = False
        self._known = pa.array([], pa.binary())
        self._spellings = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(len(self._token_bytes) - 1)

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Texts must be valid UTF-8."""
        cached_words = self._known
        word_token_ids = self._spellings
        words, codes, word_offsets = self._code_words(texts, cached_words)
        new_words = TextArray.of(words[len(cached_words) :])
        ids = self._encode_distinct(new_words)
        new_token_ids = to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), new_words.offsets
            ),
        )
        word_token_ids = pa.concat_arrays([word_token_ids, new_token_ids])
        if words.nbytes <= _MAX_CACHE_BYTES:
            self._known, self._spellings = words, word_token_ids
        encoded = word_token_ids.take(codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def _code_words(
        self, texts: TextArray, cached_words: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Split texts into words and dictionary-encode them.

        Returns the dictionary (``cached_words`` first), each word's index into it, and the per-text offsets.
        Splitting uses several bytes of memory per byte of text, so texts are processed in small batches.
        """
        chunks = [cached_words]
        word_counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_size(texts.lengths, _BYTES_PER_CALL):
            offsets = texts.offsets[batch_slice.start : batch_slice.stop + 1]
            batch = TextArray(
                texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            split_mask = self._word_starts(batch)
            data = batch.data
            after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
            split_mask[1:] |= after_letter & (
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
            words, word_offsets = batch.split_before(split_mask)
            chunks.append(words.to_arrow())
            word_counts[batch_slice] = np.diff(word_offsets)
        # Arrow gives every chunk the same dictionary and drops empty chunks.
        encoded_chunks = pa.chunked_array(chunks).dictionary_encode().chunks or [
            cached_words.dictionary_encode()
        ]
        codes = pa.concat_arrays([chunk.indices for chunk in encoded_chunks])
        return (
            encoded_chunks[-1].dictionary,
            codes[len(cached_words) :],
            lengths_to_offsets(word_counts),
        )

    def _word_starts(self, texts: TextArray) -> np.ndarray:
        is_start = (texts.data == ord(" ")) | (texts.data == ord("\n"))
        is_start[texts.offsets[1:][texts.lengths > 0] - 1] = False
        space_indices = np.flatnonzero(is_start)
        is_start[space_indices] = self._starts_word[texts.data[space_indices + 1]]
        return is_start

    def _encode_distinct(self, words: TextArray) -> np.ndarray:
        """Tokenize distinct words, concatenating them where that changes no token, as per-string overhead is high."""
        is_boundary = np.append(~self._word_starts(words)[words.offsets[:-1]], True)
        is_boundary[::_WORDS_PER_STRING] = True
        concatenated = TextArray(words.data, words.offsets[is_boundary])
        strings = concatenated.to_arrow().cast("string")
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[batch_slice].to_pylist(), add_special_tokens=False
            )
            for batch_slice in slice_by_size(concatenated.lengths, _BYTES_PER_CALL)
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> BytePairEncoder:
    """Return the encoder for a tokenizer file's contents, cached per process and single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BytePairEncoder(definition)
