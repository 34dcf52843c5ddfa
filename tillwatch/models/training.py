"""Labeled training sets for the classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillwatch.models.preparation import FeaturePreprocessor
from tillwatch.operators.sampling import (
    MAX_SAMPLE_ROWS_CONF,
    UndersamplingConfig,
    compute_balanced_weights,
)
from tillwatch.operators.splits import TimeSplit, mark_training_sample
from tillwatch.sources.scratch import checkpoint


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, their class counts, and a preprocessor fitted on these rows only."""

    rows: DataFrame
    class_counts: Mapping[int, int]
    preparation: FeaturePreprocessor

    @classmethod
    def sampled(
        cls,
        features_df: DataFrame,
        feature_names: Sequence[str],
        split: TimeSplit,
        sampling: UndersamplingConfig = UndersamplingConfig(),
    ) -> TrainingSet:
        """Build a training set from the training period, rebalanced by undersampling."""
        class_counts = split.sample(sampling).class_counts
        if split.train.other_count and class_counts[1] >= sampling.max_rows:
            raise MissingClassError(
                f"the training sample needs both classes, but {class_counts[1]} frauds fill its {sampling.max_rows} rows; "
                f"raise Undersampling.max_rows (--max-sample-rows, or {MAX_SAMPLE_ROWS_CONF} for the named queries)"
            )
        _require_both_classes(class_counts, "the training sample")
        sample_df = mark_training_sample(features_df, split, sampling).filter(
            "in_sample"
        )
        train_df = checkpoint(sample_df.select("row_id", "isfraud", *feature_names))
        return cls(
            train_df, class_counts, FeaturePreprocessor.fit(train_df, feature_names)
        )

    @classmethod
    def whole(
        cls, features_df: DataFrame, feature_names: Sequence[str], split: TimeSplit
    ) -> TrainingSet:
        """Build a training set from all labeled rows in the training period."""
        _require_both_classes(split.train.class_counts, "the training period")
        train_df = features_df.filter(split.in_train & col("isfraud").isin(0, 1))
        return cls(
            train_df,
            split.train.class_counts,
            FeaturePreprocessor.fit(train_df, feature_names),
        )

    @property
    def row_count(self) -> int:
        return sum(self.class_counts.values())

    @property
    def weight(self) -> Column:
        """Each row's balanced class weight."""
        weights = compute_balanced_weights(self.class_counts)
        return when(col("isfraud") == 1, weights[1]).otherwise(weights[0])

    def only(self, feature_names: Sequence[str]) -> TrainingSet:
        """Return a training set with the same rows and a subset of the features."""
        return replace(self, preparation=self.preparation.only(feature_names))


def _require_both_classes(class_counts: Mapping[int, int], dataset_name: str) -> None:
    if not (class_counts[0] and class_counts[1]):
        raise MissingClassError(
            f"{dataset_name} needs both classes, but has {class_counts[1]} fraud and {class_counts[0]} other rows"
        )
