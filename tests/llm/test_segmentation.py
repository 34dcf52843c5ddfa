import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.lattice import vocabulary_for
from tillwatch.llm.queries import get_tokenizer_path
from tillwatch.llm.segmentation import Segmenter


@pytest.fixture(scope="module")
def segmenter():
    return Segmenter(get_tokenizer_path("piece_bpe_32k.model"), samples=3, alpha=0.15)


@pytest.fixture(scope="module")
def processor(segmenter):
    return SentencePieceProcessor(model_file=segmenter.model_path)


def enumerate_segmentations(segmenter, processor, text):
    """Map every possible segmentation of an ASCII text to its probability."""

    def enumerate_paths(suffix):
        heads = [
            (processor.piece_to_id(suffix[:length]), suffix[length:])
            for length in range(1, len(suffix) + 1)
        ]
        return (
            [
                (head, *tail)
                for head, rest in heads
                if head
                for tail in enumerate_paths(rest)
            ]
            if suffix
            else [()]
        )

    log_probs = vocabulary_for(Path(segmenter.model_path).read_bytes()).log_probs
    paths = enumerate_paths(processor.normalize(text))
    weights = {
        ids: math.exp(segmenter.alpha * log_probs[list(ids)].sum()) for ids in paths
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_size_returns_every_segmentation(spark, segmenter, processor):
    expected = enumerate_segmentations(segmenter, processor, "the cat")
    samples = (
        replace(segmenter, samples=len(expected) + 5)
        .encode(create_corpus_df(spark, [(1, "the cat")]))
        .collect()
    )
    assert [row.sample for row in samples] == list(range(1, len(expected) + 1))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert all(row.log_inclusion == 0 for row in samples)


def test_samples_without_replacement_with_unbiased_inclusion_weights(
    spark, segmenter, processor
):
    probs = enumerate_segmentations(segmenter, processor, "to be")
    num_docs = 12_000
    first_freqs = Counter()
    second_freqs = Counter()
    estimates = Counter()
    for row in segmenter.encode(
        create_corpus_df(spark, [(doc_id, "to be") for doc_id in range(num_docs)])
    ).collect():
        first_freqs[tuple(row.ids)] += (row.sample == 1) / num_docs
        second_freqs[tuple(row.ids)] += (row.sample == 2) / num_docs
        estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_docs
        )
    for ids, prob in probs.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        tolerance = 5 * math.sqrt(max(prob, second_prob) / num_docs)
        assert (first_freqs[ids], second_freqs[ids], estimates[ids]) == pytest.approx(
            (prob, second_prob, prob), abs=tolerance
        )


def test_every_sample_decodes_to_original_text(spark, segmenter, processor):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(40)] + [
        "  lead",
        "trail  ",
        "<s> <0x41>",
        " " * 40,
    ]
    rows = [*enumerate([*texts, "ré" * 100_000]), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows), "ids").selectExpr(
        "*", "coalesce(text, '') AS original"
    )
    samples_by_doc = defaultdict(set)
    for row in (
        segmenter.encode(docs_df, verify=True)
        .withColumn("decoded", segmenter.decode(spark, "ids"))
        .collect()
    ):
        assert (
            row.decoded == processor.decode(row.ids) == row.original
            and row.seed == "mine"
        )
        assert row.decodes_to_text and row.log_prob <= 0 and row.log_inclusion <= 0
        samples_by_doc[row.doc_id, row.original].add(tuple(row.ids))
    assert set(samples_by_doc) == {(doc_id, text or "") for doc_id, text in rows}
    assert all(
        len(samples) == 3
        for (_, text), samples in samples_by_doc.items()
        if len(text) > 8
    )
    assert all(
        samples == {()} for (_, text), samples in samples_by_doc.items() if not text
    )


def test_long_text_without_whitespace_samples_from_full_lattice(
    spark, segmenter, processor
):
    text = "there" * 3000
    normalized = processor.normalize(text)
    log_probs = vocabulary_for(Path(segmenter.model_path).read_bytes()).log_probs
    forward_scores = [0.0]
    for stop in range(1, len(normalized) + 1):
        pieces = [
            (start, processor.piece_to_id(normalized[start:stop]))
            for start in range(max(stop - 20, 0), stop)
        ]
        scores = [
            forward_scores[start] + segmenter.alpha * log_probs[piece]
            for start, piece in pieces
            if piece
        ]
        forward_scores.append(
            scores[0] + math.log(sum(math.exp(score - scores[0]) for score in scores))
        )
    samples = segmenter.encode(
        create_corpus_df(spark, [(1, text)]), verify=True
    ).collect()
    assert len(samples) == 3 and all(row.decodes_to_text for row in samples)
    for row in samples:
        assert row.log_prob == pytest.approx(
            segmenter.alpha * log_probs[row.ids].sum() - forward_scores[-1], abs=1e-6
        )


def test_samples_depend_on_row_key_and_seed_but_not_partitioning(spark, segmenter):
    text = prose(random.Random(1), 40)
    docs_df = create_corpus_df(
        spark, [(doc_id, text[: 100 + doc_id % 2]) for doc_id in range(30)]
    )

    def collect_samples(segmenter, df):
        return {
            (row.doc_id, row.sample): (*row.ids, row.log_inclusion)
            for row in segmenter.encode(df).collect()
        }

    baseline = collect_samples(segmenter, docs_df.coalesce(1))
    assert (
        baseline == collect_samples(segmenter, docs_df.repartition(7))
        and len(set(baseline.values())) == 90
    )
    assert not set(baseline.values()) & set(
        collect_samples(replace(segmenter, seed=1), docs_df).values()
    )


def test_handles_external_token_ids_and_empty_input(spark, segmenter, processor):
    id_lists = [
        processor.encode("Hello  wörld 😀", add_bos=True, add_eos=True),
        None,
        [],
        [None, -1, 10**6],
        [258],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [
        row[0] for row in ids_df.select(segmenter.decode(spark, "ids")).collect()
    ]
    assert decoded == ["Hello  wörld 😀", None, "", "", "\ufffd"]
    assert segmenter.encode(create_corpus_df(spark, [])).count() == 0
