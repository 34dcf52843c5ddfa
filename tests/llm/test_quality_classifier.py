import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.quality_classifier import ABSTAIN, LabelModel, QualityClassifier


def make_mixed_quality_rows(seed, num_rows):
    """Generate rows in which every fifth document is low quality."""
    rng = random.Random(seed)
    return [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(40, 400)))
        for doc_id in range(num_rows)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return QualityClassifier.fit(
        create_corpus_df(spark, make_mixed_quality_rows(0, 400))
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.7, 0.6, 0.55])
    true_labels = (rng.random(40_000) < 0.7).astype(int)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies,
        true_labels[:, None],
        1 - true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.03


def test_classifies_held_out_documents_accurately(spark, classifier):
    scored_rows = classifier.transform(
        create_corpus_df(spark, make_mixed_quality_rows(1, 300))
    ).collect()
    assert np.mean([row.kept == bool(row.doc_id % 5) for row in scored_rows]) >= 0.99


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = create_corpus_df(
        spark, [row for row in make_mixed_quality_rows(2, 150) if row[0] % 5]
    )
    assert QualityClassifier.fit(docs).transform(docs).filter("NOT kept").count() == 0


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    docs = create_corpus_df(spark, make_mixed_quality_rows(3, 300))
    model_a, model_b = (
        QualityClassifier.fit(docs.repartition(num_partitions), max_training_docs=100)
        for num_partitions in (1, 7)
    )
    assert np.array_equal(model_a.weights, model_b.weights)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_rows()), "kept", "votes", "draw"
    )
    scored_rows = QualityClassifier.fit(docs).transform(docs).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    for row in scored_rows:
        assert (
            0 <= row.quality_score <= 1
            and row.kept == (row.quality_score >= 0.5)
            and row.votes == "mine"
        )
        assert (row.quality_score == 0) == (not split_words(row.text))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_or_blank_training_data(spark, rows):
    docs = create_corpus_df(spark, rows)
    assert [
        row.kept for row in QualityClassifier.fit(docs).transform(docs).collect()
    ] == [False] * len(rows)
