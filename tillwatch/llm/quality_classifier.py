"""A weakly supervised quality classifier that needs no manual labels.

Cheap heuristic labeling functions vote on every document. Expectation-maximization (Dawid and Skene, 1979) estimates
the accuracy of each from their agreement alone. The resulting soft labels train a logistic regression model on
hashed features, which also generalizes to documents where the labeling functions abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from tillwatch.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tillwatch.llm.quality_signals import SparseRows, extract_hashed_features, measure
from tillwatch.llm.tasks import Columns, annotate
from tillwatch.llm.texts import TextArray, EncodedWords

JUNK, GOOD, ABSTAIN = 0, 1, 2


class LabelingFunction(NamedTuple):
    """Votes junk at or beyond ``junk_at`` and good at or beyond ``good_at``.

    Abstains between the two thresholds and on documents with fewer than ``min_words`` words.
    """

    measure: str
    junk_at: float
    good_at: float
    min_words: int

    def votes(self, values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        normalized = (values - self.junk_at) / (self.good_at - self.junk_at)
        conditions = [word_counts < self.min_words, normalized <= 0, normalized >= 1]
        return np.select(conditions, [ABSTAIN, JUNK, GOOD], ABSTAIN).astype(np.int8)


LABELING_FUNCTIONS = (
    LabelingFunction("stop_word_share", junk_at=0.02, good_at=0.1, min_words=30),
    LabelingFunction("plain_word_share", junk_at=0.6, good_at=0.85, min_words=6),
    LabelingFunction("symbol_word_share", junk_at=0.2, good_at=0.02, min_words=1),
    LabelingFunction("shouted_word_share", junk_at=0.5, good_at=0.1, min_words=4),
    LabelingFunction("letterless_word_share", junk_at=0.35, good_at=0.1, min_words=12),
    LabelingFunction("punctuation_per_word", junk_at=0.55, good_at=0.35, min_words=15),
    LabelingFunction("stutter_share", junk_at=0.3, good_at=0.05, min_words=6),
    LabelingFunction("repeated_phrase_share", junk_at=0.6, good_at=0.2, min_words=10),
    LabelingFunction("vocabulary_growth", junk_at=0.7, good_at=0.85, min_words=10),
)

# Prior pseudo-counts (junk, good, abstain) for each labeling function on junk and on good documents. They break
# the symmetry between the classes and prevent a corpus without junk from being split into two classes anyway.
_PRIOR_VOTES = np.array([[4.0, 4.0, 2.0], [0.2, 7.8, 2.0]])
_MAX_EM_STEPS = 500
_GRADIENT_STEPS = 200
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """Class priors and conditional vote probabilities, indexed as ``vote_rates[labeling_function, class, vote]``."""

    class_shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM, given the distinct vote patterns and the document count for each."""
        one_hot_votes = np.eye(3)[patterns]
        soft_counts = np.zeros((len(patterns), 2))
        for _ in range(_MAX_EM_STEPS):
            class_counts = soft_counts.sum(axis=0) + 1
            vote_counts = (
                np.einsum("pc,plv->lcv", soft_counts, one_hot_votes) + _PRIOR_VOTES
            )
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good = model.posterior(patterns)
            prev_counts = soft_counts
            soft_counts = np.column_stack([1 - p_good, p_good]) * counts[:, None]
            if np.abs(soft_counts - prev_counts).sum() <= 1e-9 * counts.sum():
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.vote_rates[:, :, :ABSTAIN] * self.class_shares[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each vote pattern. Abstentions are ignored."""
        log_ratios = np.log(self.vote_rates[:, GOOD] / self.vote_rates[:, JUNK])
        log_ratios[:, ABSTAIN] = 0
        prior_log_odds = np.log(self.class_shares[GOOD] / self.class_shares[JUNK])
        return _sigmoid(
            prior_log_odds
            + log_ratios[np.arange(len(log_ratios)), patterns].sum(axis=1)
        )


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        num_features: int = 4096,
        max_training_docs: int = 10_000,
    ) -> QualityClassifier:
        """Fit the label model on the votes of all documents, and the logistic regression on a hash-based sample.

        The data collected to the driver is bounded: ``3 ** len(labeling_functions)`` vote patterns, and
        ``max_training_docs`` rows of at most ``num_features`` features. The result does not depend on partitioning.
        """

        def compute_votes(words: EncodedWords) -> Columns:
            metrics = measure(words)
            votes = np.column_stack(
                [
                    lf.votes(metrics[lf.measure], words.counts)
                    for lf in labeling_functions
                ]
            )
            return {
                "votes": to_list_array(
                    votes.ravel(), np.arange(len(votes) + 1) * len(labeling_functions)
                )
            }

        def featurize(texts: pa.Array) -> Columns:
            words = EncodedWords.of(TextArray.of(texts))
            columns, values, offsets = extract_hashed_features(words, num_features)
            return {
                **compute_votes(words),
                "columns": to_list_array(columns, offsets),
                "values": to_list_array(values, offsets),
            }

        def to_vote_matrix(table: pa.Table) -> np.ndarray:
            return _flatten_to_numpy(table["votes"]).reshape(
                -1, len(labeling_functions)
            )

        votes_df = annotate(
            docs.select("text"),
            lambda texts: compute_votes(EncodedWords.of(TextArray.of(texts))),
            "votes array<byte>",
        )
        pattern_counts = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
        counts = pattern_counts["count"].to_numpy()
        label_model = LabelModel.fit(to_vote_matrix(pattern_counts), counts)

        sampled_df = _sample_by_hash(docs, max_training_docs / max(counts.sum(), 1))
        features_df = annotate(
            sampled_df,
            featurize,
            "votes array<byte>, columns array<int>, values array<float>",
        )
        sample = (
            features_df.drop("text").orderBy("draw").limit(max_training_docs).toArrow()
        )
        offsets = lengths_to_offsets(
            sample["columns"].combine_chunks().value_lengths().to_numpy()
        )
        features = SparseRows(
            _flatten_to_numpy(sample["columns"]),
            _flatten_to_numpy(sample["values"]),
            offsets,
        )
        return cls(
            label_model,
            *_fit_logistic_regression(
                features, label_model.posterior(to_vote_matrix(sample)), num_features
            ),
        )

    def transform(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``kept`` columns. Null texts and texts without words score 0."""

        def score_batch(texts: pa.Array) -> Columns:
            words = EncodedWords.of(TextArray.of(texts))
            margins = _compute_margins(
                extract_hashed_features(words, len(self.weights)),
                self.weights,
                self.bias,
            )
            scores = np.where(words.counts > 0, _sigmoid(margins), 0.0)
            return {"quality_score": scores, "kept": scores >= min_score}

        return annotate(docs, score_batch, "quality_score double, kept boolean")


def _sample_by_hash(docs: DataFrame, fraction: float) -> DataFrame:
    """Deterministically sample about ``fraction`` of the distinct non-empty rows, with their hash in ``draw``."""
    hashed_df = docs.select("text", xxhash64("doc_id", "text").alias("draw")).filter(
        length("text") > 0
    )
    return hashed_df.filter(
        col("draw") / 2.0**64 + 0.5 <= float(fraction)
    ).dropDuplicates(["draw"])


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_margins(
    features: SparseRows, weights: np.ndarray, bias: float
) -> np.ndarray:
    return (
        row_sums(weights[features.columns] * features.values, features.offsets) + bias
    )


def _fit_logistic_regression(
    features: SparseRows, targets: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit on soft targets using Nesterov accelerated gradient descent, with a step size that cannot overshoot."""
    params = lookahead = np.zeros(num_features + 1)
    if not len(targets):
        return params[:-1], 0.0
    features = features._replace(
        columns=features.columns.astype(np.intp), values=features.values.astype(float)
    )
    row_indices = offsets_to_row_indices(features.offsets)
    step_size = 4 / (np.square(features.values).sum() / len(targets) + 1)
    for iteration in range(_GRADIENT_STEPS):
        errors = (
            _sigmoid(_compute_margins(features, lookahead[:-1], lookahead[-1]))
            - targets
        ) / len(targets)
        gradient = np.bincount(
            features.columns, errors[row_indices] * features.values, num_features
        )
        prev_params = params
        params = lookahead - step_size * np.append(
            gradient + _L2_PENALTY * lookahead[:-1], errors.sum()
        )
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return params[:-1], float(params[-1])
