import os
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import tillwatch
from tests.llm.corpora import (
    collect_row_counts,
    compute_component_ids,
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.arrays import stable_argsort
from tillwatch.llm.blocks import BlockStore
from tillwatch.llm.components import find_component_roots, summarize_edges
from tillwatch.llm.parcels import MESSAGE_SCHEMA, ShuffleChannel
from tillwatch.llm.tasks import ROW_OVERHEAD_BYTES, rebatch_by_size, ship_package
from tillwatch.llm.texts import TextArray, EncodedWords


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 5)
    )
)
def test_stable_argsort_matches_numpy(values):
    values = np.array(values, np.uint64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZé \t\n\x0b\x00\u00a0", max_size=12), min_size=1))
def test_word_splitting_matches_reference_regex(texts):
    words = EncodedWords.of(
        TextArray.of(pa.array(["skipped", *texts], pa.string())[1:]).lower()
    )
    decoded_words = (
        words.vocabulary.to_arrow().take(words.codes).cast(pa.string()).to_pylist()
    )
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [split_words(text, lower=True) for text in texts]


def test_rebatch_respects_size_limit_and_preserves_rows():
    values = [b"x" * size for size in [0, 10, 5000, 3, 900, 900, 0, 0, 70]] * 20
    batches = list(
        rebatch_by_size(pa.table({"text": values}).to_batches(7), "text", 2000)
    )
    assert [value for batch in batches for value in batch["text"].to_pylist()] == values
    assert all(
        len(batch) == 1
        or (TextArray.of(batch["text"]).lengths + ROW_OVERHEAD_BYTES).sum() <= 2000
        for batch in batches
    )


@pytest.mark.parametrize(
    "max_fan_out", [2048, 8, 4], ids=["one hop", "two hops", "three hops"]
)
def test_shuffle_routes_records_to_target_bins(spark, max_fan_out):
    ship_package(spark)
    channel = ShuffleChannel(50, {"hash": np.uint64, "number": np.int64}, max_fan_out)

    def encode_messages(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            messages = channel.send(ids % 50, hash=~ids.astype(np.uint64), number=-ids)
            assert len(messages) <= max_fan_out
            yield messages

    def decode_messages(key, messages):
        records = channel.open(messages)
        assert (~records.hash == -records.number).all()
        return pa.table(
            {
                "bin": np.full(len(records.number), key[0].as_py()),
                "number": -records.number,
            }
        )

    shuffled_df = channel.deliver(
        spark.range(0, 3000, numPartitions=5).mapInArrow(
            encode_messages, MESSAGE_SCHEMA
        )
    )
    decoded_df = shuffled_df.groupBy("bin").applyInArrow(
        decode_messages, "bin long, number long"
    )
    assert collect_row_counts(decoded_df) == Counter((i % 50, i) for i in range(3000))


def test_block_store_round_trips_rows(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    blocks = BlockStore.of(docs, block_bytes=1000)
    restored_df = blocks.without(spark.createDataFrame([], "bin long, place long"))
    assert restored_df.dtypes == docs.dtypes
    assert Counter(map(repr, restored_df.collect())) == Counter(
        map(repr, docs.collect())
    )
    block_ids = [row.bin for row in blocks.table.select("bin").collect()]
    assert len(set(block_ids)) == len(block_ids) and max(block_ids) < blocks.limit


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [rng.sample(range(300, 500), 2) for _ in range(130)]
    expected = compute_component_ids(list(range(500)), edges)

    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert collect_row_counts(find_component_roots(edges_df)) == Counter(
        pair for pair in enumerate(expected) if pair[0] != pair[1]
    )

    summary = summarize_edges(
        np.arange(500), np.ones(500), *np.array(edges).T
    ).to_pylist()
    degrees = Counter(node for edge in edges for node in edge)
    assert summary == [
        {"node": node, "links": degrees[node], "root": expected[node]}
        for node in sorted(degrees)
    ]


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tillwatch.__file__).parents[1])!r})
from tillwatch.llm.pseudonyms import pseudonymize
from tillwatch.session import build_session
docs = build_session("local[1]").sql("SELECT 1 AS doc_id, 'at 192.0.2.1' AS text")
assert len(pseudonymize(docs, "made up").first().pseudonyms) == 1
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
