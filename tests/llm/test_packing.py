import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_row_counts,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.byte_pairs import BytePairEncoder, encoder_for
from tillwatch.llm.packing import SequencePacker, best_fit_decreasing
from tillwatch.llm.queries import get_tokenizer_path
from tillwatch.llm.texts import TextArray

FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2003\u3000\x1c",
    *"aé😀.,<'",
    "  ",
    "\n\n",
    "Word",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def packer():
    return SequencePacker(
        get_tokenizer_path("byte_bpe_50k.json"),
        window=128,
        pad_id=50256,
        pool_bytes=150_000,
    )


@pytest.fixture(scope="module")
def tokenizer(packer):
    return Tokenizer.from_file(packer.tokenizer_path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [
        (doc_id, prose(rng, rng.randint(1, 90))) for doc_id in range(900)
    ] + make_edge_case_rows()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(packer, tokenizer, texts):
    token_ids, offsets = encoder_for(Path(packer.tokenizer_path).read_bytes()).encode(
        TextArray.of(pa.array(texts))
    )
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_chunked_batch_encoding_matches_reference_tokenizer(packer, tokenizer):
    rng = random.Random(1)
    encoder = BytePairEncoder(Path(packer.tokenizer_path).read_bytes())
    for texts in (
        ["", ""],
        ["", prose(rng, 70_000), "", *(prose(rng, 900) for _ in range(150)), ""],
        ["a b"],
    ):
        token_ids, offsets = encoder.encode(TextArray.of(pa.array(texts)))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, database=None)
@given(
    st.sampled_from([1, 7, 15, 16, 17]).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_picks_fullest_window_that_fits(case):
    capacity, sizes = case
    windows, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    fill_levels = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fill = max(
            (used for used in fill_levels if used + sizes[item] <= capacity), default=0
        )
        fill_levels += [0] * (best_fill == 0)
        assert offsets[item] == fill_levels[windows[item]] == best_fill
        fill_levels[windows[item]] += sizes[item]


def assert_contiguous_packing(chunks, window_size):
    fill_levels = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == fill_levels[chunk.sequence_id]
        fill_levels[chunk.sequence_id] += chunk.length
    assert max(fill_levels.values()) <= window_size
    return sum(fill_levels.values()) / (window_size * len(fill_levels))


def test_packs_each_token_exactly_once_with_low_padding(spark, packer, tokenizer, rows):
    chunks = packer.pieces(
        with_conflicting_columns(create_corpus_df(spark, rows), "pool", "start")
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, len(token_ids), *token_ids[start : start + 128])
            for start in range(0, len(token_ids), 128)
        )
    actual = Counter(
        (row.doc_id, row.start, row.doc_tokens, *np.frombuffer(row.ids, "<u4").tolist())
        for row in chunks
    )
    assert actual == expected and all(len(row.ids) == 4 * row.length for row in chunks)
    assert assert_contiguous_packing(chunks, 128) > 0.97


def test_sequences_match_chunks_regardless_of_partitioning(spark, packer, rows):
    docs = create_corpus_df(spark, rows)
    unpacked = Counter()
    for row in packer.sequences(docs.repartition(3)).collect():
        assert row.input_ids[row.n_tokens :] == [50256] * (128 - sum(row.lengths))
        for doc_id, start, length, stop in zip(
            row.doc_ids, row.starts, row.lengths, np.cumsum(row.lengths)
        ):
            token_ids = np.array(row.input_ids[stop - length : stop], "<u4")
            unpacked[row.sequence_id, doc_id, start, token_ids.tobytes()] += 1
    assert unpacked == collect_row_counts(
        packer.pieces(docs).select("sequence_id", "doc_id", "start", "ids")
    )


def test_packs_duplicate_rows_exceeding_pool_size(spark, packer):
    chunks = (
        replace(packer, pool_bytes=20_000)
        .pieces(create_corpus_df(spark, [(1, "again and again")] * 4000))
        .collect()
    )
    assert len(chunks) == 4000 and assert_contiguous_packing(chunks, 128) > 0.95


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, packer):
    assert (
        packer.pieces(create_corpus_df(spark, [])).count()
        == packer.sequences(create_corpus_df(spark, [])).count()
        == 0
    )
    with pytest.raises(ValueError, match="byte-level"):
        SequencePacker(get_tokenizer_path("word_bpe_49k.json")).pieces(
            create_corpus_df(spark, [])
        )
