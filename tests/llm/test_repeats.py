import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_row_counts,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.anchors import find_anchor_spans
from tillwatch.llm.repeats import RepeatFinder
from tillwatch.llm.run_length_index import RunLengthIndex
from tillwatch.llm.texts import TextArray

FRAGMENTS = ["a" * 9, "ab" * 5, "abcdefghijk", "x"]


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                mask[offset : offset + window] = b"x" * window
        remainder = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), remainder


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_match_brute_force(strings):
    suffixes = [string[offset:] for string in strings for offset in range(len(string))]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex(TextArray.of(pa.array(strings))).matching_statistics().tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = prose(random.Random(0), 300)
    single_runs, duplicated_runs = (
        RunLengthIndex(TextArray.of(pa.array([text] * copies))).runs
        for copies in (1, 50)
    )
    assert duplicated_runs <= single_runs + 50


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), min_size=1)
)
def test_identical_windows_share_an_anchor_in_distinct_spans(strings):
    texts = TextArray.of(pa.array(strings))
    spans_by_window = {}
    for start, stop, anchor in zip(*find_anchor_spans(texts, 17)):
        for offset in range(start, stop):
            spans_by_window.setdefault(
                texts.data[offset : offset + 17].tobytes(), []
            ).append((start, anchor))
    assert sum(map(len, spans_by_window.values())) == sum(
        max(len(string) - 16, 0) for string in strings
    )
    assert all(
        len(set(spans)) == len(spans) and len(set(dict(spans).values())) == 1
        for spans in spans_by_window.values()
    )


@pytest.fixture(scope="module")
def rows():
    """Build a corpus of duplicates, near-duplicates, periodic texts and repeats close to the window length.

    About a third of the texts also share one passage.
    """
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(10, 400)) for _ in range(60)]
    texts += [apply_random_edits(rng, text, rng.randrange(5)) for text in texts[:30]]
    passage = prose(rng, 50)
    texts += [
        f"{prose(rng, rng.randrange(40))} {passage} {prose(rng, rng.randrange(40))}"
        for _ in range(60)
    ]
    texts += ["a" * 200, "b" * 201, "cd" * 100 + "c", "ef" * 101, prose(rng, 12) * 9]
    for length in (199, 200, 201):
        shared = "".join(rng.choices("ghijkl", k=length))
        texts += [f"1{shared}2", f"3{shared}4"]
    full_text = "".join(rng.choices("mnopq", k=300))
    return [
        *enumerate([*texts, full_text[:150], full_text[150:], full_text]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "finder",
    [
        RepeatFinder(),
        RepeatFinder(home_bytes=300, crowd=3, block_bytes=9000),
        RepeatFinder(window=17, crowd=20),
    ],
    ids=["defaults", "crowded homes and tiny blocks", "short windows"],
)
def test_spans_match_brute_force(spark, rows, finder, many_partitions):
    actual = finder.find(create_corpus_df(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.remainder) for row in actual
    )
    assert actual == Counter(brute_force_repeats(rows, finder.window))


def test_remove_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared = "0123456789abcdefghij"
    rows = [
        (1, f"xé{shared}éy"),
        (2, f"x©{shared}èy"),
        (3, None),
        (4, "untouched"),
        (5, shared),
    ]
    deduplicated_df = RepeatFinder(window=20).remove(
        with_conflicting_columns(create_corpus_df(spark, rows), "spans", "home")
    )
    expected = [(1, "xy"), (2, "xy"), (3, None), (4, "untouched"), (5, "")]
    assert collect_row_counts(
        deduplicated_df.select("doc_id", "text", "home")
    ) == Counter((*row, "mine") for row in expected)


def test_remove_handles_empty_input(spark):
    assert RepeatFinder().remove(create_corpus_df(spark, [])).count() == 0
