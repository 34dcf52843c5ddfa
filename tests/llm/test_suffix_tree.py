import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from tillwatch.llm.arrays import lookup_hash_indices, sort_by_key
from tillwatch.llm.contexts import TokenizedTexts, iter_levels
from tillwatch.llm.parcels import ShuffleChannel
from tillwatch.llm.suffix_tree import SuffixTreeModel

END = None
SETTINGS = dict(
    max_depth=3, min_count=10, min_divergence=0.02, min_evidence=7, discount=0.8
)


def generate_markov_text(rng):
    """Generate random words where "b" is usually followed by "c" and "a b" is always followed by "d"."""
    words = []
    for _ in range(rng.randrange(60)):
        if words[-2:] == ["a", "b"]:
            words.append("d")
        else:
            words.append(
                "c"
                if words[-1:] == ["b"] and rng.random() < 0.8
                else rng.choice("aabbcdeFf")
            )
    return " ".join(words)


def get_token_contexts(text):
    """Yield each token with its preceding contexts, shortest first."""
    tokens = [END, *split_words(text, lower=True), END]
    for position in range(1, len(tokens)):
        depths = range(min(position, SETTINGS["max_depth"]) + 1)
        yield tokens[position], [
            tuple(tokens[position - depth : position]) for depth in depths
        ]


class ReferenceSuffixTree:
    """Brute-force reference for ``SuffixTreeModel`` that stores every context in dictionaries."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        self.discount = SETTINGS["discount"]
        for token, contexts in (
            pair for text in texts for pair in get_token_contexts(text)
        ):
            for context in contexts:
                self.after[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = SETTINGS["min_count"]
        frequent = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        min_divergence = SETTINGS["min_divergence"]
        min_evidence = SETTINGS["min_evidence"]
        informative = [
            context
            for context in frequent
            if self.divergence(context)
            >= max(min_divergence, min_evidence / self.totals[context])
        ]
        self.states = {
            context[start:] for context in informative for start in range(len(context))
        }

    def divergence(self, context):
        counts = self.after[context]
        parent_counts = self.after[context[1:]]
        gain = 0
        for token, count in counts.items():
            ratio = self.discount * (len(counts) - (count == 1))
            if count > 1:
                ratio += (
                    (count - 1 - self.discount)
                    * (self.totals[context[1:]] - 1)
                    / (parent_counts[token] - 1)
                )
            gain += count * math.log(ratio / (self.totals[context] - 1))
        return gain / self.totals[context]

    def score(self, text):
        root_counts, token_scores = self.after[()], []
        for token, contexts in get_token_contexts(text):
            prob = base_prob = (root_counts[token] + 1) / (
                self.totals[()] + len(root_counts) + 1
            )
            for context in filter(self.states.__contains__, contexts):
                counts = self.after[context]
                prob = (
                    max(counts[token] - self.discount, 0)
                    + self.discount * len(counts) * prob
                ) / self.totals[context]
            token_scores.append(
                (1, root_counts[token] > 0, math.log10(base_prob), math.log10(prob))
            )
        return tuple(map(sum, zip(*token_scores)))


@pytest.fixture(scope="module")
def chain_rows():
    rng = random.Random(0)
    return [(doc_id, generate_markov_text(rng)) for doc_id in range(700)]


@pytest.fixture(scope="module")
def model(spark, chain_rows):
    return SuffixTreeModel.fit(create_corpus_df(spark, chain_rows[:500]), **SETTINGS)


def test_scores_match_brute_force(spark, chain_rows, many_partitions):
    train_rows = chain_rows[:500] + make_edge_case_rows()[::2]
    test_rows = chain_rows[400:] + make_edge_case_rows()
    reference = ReferenceSuffixTree(text for _, text in train_rows)
    fitted = SuffixTreeModel.fit(
        create_corpus_df(spark, train_rows).repartition(5), **SETTINGS
    )
    assert fitted.training_tokens == reference.totals[()]
    assert fitted.contexts.where("retained").count() == len(reference.states) + 1
    scored_df = fitted.score(
        with_conflicting_columns(create_corpus_df(spark, test_rows), "score"),
        block_bytes=3000,
    )
    scored_df = scored_df.select(
        "doc_id", "row", "n_tokens", "n_known", "base_score", "score"
    )
    assert_same_rows(
        scored_df,
        [(doc_id, "mine", *reference.score(text)) for doc_id, text in test_rows],
    )


def test_only_informative_contexts_become_states(spark, model):
    """In this Markov chain, two-word contexts are informative only if they end in "b", longer ones only by chance."""
    scored = (
        model.score(create_corpus_df(spark, enumerate(["e e e", "a b e"])))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.mean_context for row in scored] == [4 / 4, 5 / 4]
    nodes = model.contexts.toPandas()
    depth2_retained, depth3_retained = (
        nodes.retained[nodes.depth == depth] for depth in (2, 3)
    )
    assert depth2_retained.sum() == 7 and len(depth2_retained) > 40
    assert depth3_retained.mean() < 0.01 and len(depth3_retained) > 100


def test_rare_context_is_retained_in_large_corpus(spark):
    """In a 600,000-token corpus, "rare" just meets the minimum count and "rarer" falls one short."""
    texts = ["rare bird"] * 20 + ["rarer fish"] * 19 + ["x y z " * 1000] * 200
    fitted = SuffixTreeModel.fit(create_corpus_df(spark, enumerate(texts)))
    scored_df = fitted.score(
        create_corpus_df(
            spark, enumerate(["new rare new", "new rarer new", "x y z " * 50])
        )
    )
    rare, rarer, common = scored_df.orderBy("doc_id").collect()
    assert (rare.mean_context, rarer.mean_context) == (2 / 4, 1 / 4)
    assert common.score == pytest.approx(
        math.log10(200 / 239 * 0.999**49 * 0.001), abs=0.01
    )


def test_held_out_likelihood_beats_unigram_baseline(spark, model, chain_rows):
    scored = model.score(create_corpus_df(spark, chain_rows[500:])).collect()
    assert sum(row.score for row in scored) > 0.92 * sum(
        row.base_score for row in scored
    )


def test_fit_and_score_handle_empty_input(spark, model):
    assert model.score(create_corpus_df(spark, [])).count() == 0
    row = (
        SuffixTreeModel.fit(create_corpus_df(spark, []))
        .score(create_corpus_df(spark, [(1, "never seen")]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


def test_fit_leaves_no_texts_or_links_in_checkpoint_dir(spark, chain_rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    fitted = SuffixTreeModel.fit(create_corpus_df(spark, chain_rows[:50]), max_depth=1)
    new_files = set(checkpoint_dir.rglob("part-*")) - existing_files
    assert {path.suffix for path in new_files} == {".parquet"}
    binary_columns = [
        column
        for path in new_files
        for column in pq.ParquetFile(path).read().columns
        if column.type == pa.binary()
    ]
    assert all(column.null_count == len(column) for column in binary_columns)
    assert (
        fitted.counts.where("depth = 0").groupBy().sum("count").first()[0]
        == fitted.training_tokens
    )


def test_score_uses_single_shuffle_and_optionally_keeps_text(spark, model, chain_rows):
    docs_df = create_corpus_df(spark, chain_rows[500:520]).repartition(4)
    with_text_df = model.score(docs_df)
    without_text_df = model.score(docs_df, keep_text=False)
    assert (
        without_text_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange ")
        == 1
    )
    assert_same_rows(with_text_df.select("doc_id", "text"), chain_rows[500:520])
    assert_same_rows(without_text_df, with_text_df.drop("text"))


def test_delta_encoded_slots_round_trip_and_reduce_payload_size():
    slots = np.arange(20_000)
    destinations = np.random.default_rng(0).integers(4, size=len(slots))
    plain_channel = ShuffleChannel(4, {"slot": np.int32})
    delta_channel = ShuffleChannel(4, {"slot": np.int32}, rising=["slot"])
    encoded = pa.table(delta_channel.send(destinations, slot=slots))
    decoded = delta_channel.open(encoded)
    assert sorted(zip(decoded.slot, decoded.to)) == list(zip(slots, destinations))
    assert encoded.nbytes < 0.7 * plain_channel.send(destinations, slot=slots).nbytes


def test_salted_hot_contexts_are_stored_compactly_and_match_brute_force(
    spark, chain_rows
):
    """With 700,000 tokens, the root and the most frequent words each span multiple salt buckets (``lanes``)."""
    rng = random.Random(1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    texts = [f"{generate_markov_text(rng)} a word{i}" for i in range(22_000)]
    existing_files = set(checkpoint_dir.rglob("part-*"))
    fitted = SuffixTreeModel.fit(create_corpus_df(spark, enumerate(texts)), **SETTINGS)
    reference = ReferenceSuffixTree(texts)
    stored_row_count = sum(
        pq.read_metadata(path).num_rows
        for path in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert stored_row_count < fitted.counts.count() / 20
    assert (
        fitted.lanes.where("depth = 1").count()
        > fitted.contexts.where("depth = 1").count()
    )
    test_rows = [*chain_rows[:50], (-1, "b a word7"), (-2, "b a unseen")]
    scored_df = fitted.score(create_corpus_df(spark, test_rows)).select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert_same_rows(
        scored_df, [(doc_id, *reference.score(text)) for doc_id, text in test_rows]
    )


def test_shuffle_channel_decodes_batches_with_mixed_integer_widths():
    channel = ShuffleChannel(1, {"value": np.int64})
    value_lists = [[0], [255, 256], [2**40], [-1, 2**63 - 1]]
    batches = [
        channel.send(np.zeros(len(values), np.int32), value=np.array(values))
        for values in value_lists
    ]
    assert channel.open(pa.Table.from_batches(batches)).value.tolist() == sum(
        value_lists, []
    )


def test_level_groups_positions_by_transition():
    """Token 2 has no context node, and the sequence wraps around so that the last token precedes the first."""
    tokens = TokenizedTexts(
        np.arange(4, dtype=np.uint64),
        np.array([0, 1, 2, 0, 1, 0, 3], np.int32),
        np.array([0, 7]),
    )
    links = SimpleNamespace(
        depth=np.zeros(4),
        slot=np.arange(4),
        target=np.arange(5, 9),
        lanes=np.array([1, 1, 0, 1]),
    )
    _, level = iter_levels(tokens, links, 1)
    position_groups = map(list, np.split(level.positions, level.runs[1:-1]))
    expected = {(5, 1): [1, 4], (5, 3): [6], (6, 0): [5], (6, 2): [2], (8, 0): [0]}
    assert dict(zip(zip(level.nodes(links), level.code), position_groups)) == expected
    assert dict(zip(links.target[level.reached], level.node_sizes)) == {
        5: 3,
        6: 2,
        8: 1,
    }


@pytest.mark.parametrize("key_bits", [3, 53, 54, 62])
def test_sort_by_key_sorts_pairs_for_any_key_width(key_bits):
    keys = np.random.default_rng(0).integers(2**key_bits, size=1000)
    values = np.arange(1000)
    assert list(zip(*sort_by_key(keys, values))) == sorted(zip(keys, values))


@pytest.mark.parametrize("size", [0, 1, 4000])
def test_hash_lookup_handles_bucket_collisions(size):
    hashes = np.random.default_rng(0).integers(2**64, size=6000, dtype=np.uint64)
    assert lookup_hash_indices(hashes, hashes[:size]).tolist() == [
        *range(size),
        *[-1] * (6000 - size),
    ]
    assert lookup_hash_indices(hashes[:0], hashes[:size]).tolist() == []
