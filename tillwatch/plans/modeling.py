"""Supervised fraud detection with out-of-time backtesting.

Models are fit on the training period and thresholds are tuned on the validation period. The test
period is held out from both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.arithmetic import indicator
from tillwatch.models.logistic import LogisticModel
from tillwatch.models.random_forest import RandomForest
from tillwatch.models.training import TrainingSet
from tillwatch.operators import evaluation
from tillwatch.operators.features import (
    POST_AUTHORIZATION_COLUMNS,
    resolve_model_inputs,
    infer_activity_windows,
)
from tillwatch.operators.reshape import union_all
from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.operators.splits import TimeSplit, summarize_splits
from tillwatch.session import run_concurrently
from tillwatch.sources.reports import write_reports
from tillwatch.sources.scratch import checkpoint, broadcast_if_small, settle

Classifier = LogisticModel | RandomForest
Learner = Callable[[TrainingSet], Classifier]

LEARNERS: Mapping[str, Learner] = {
    "logistic_regression": LogisticModel.fit,
    "random_forest": RandomForest.fit,
}
METRICS_REPORT = "model_metrics"


@dataclass(frozen=True)
class ModelBacktest:
    """Backtest result: a leaderboard of model ranks, test metrics and split sizes, and the three saved reports.

    ``models`` holds the evaluated classifiers, and ``windows`` the activity windows of their features.
    """

    leaderboard: DataFrame
    reports: dict[str, DataFrame]
    models: dict[str, Classifier]
    windows: list[int]


def predict_holdout(
    model: Classifier, features: DataFrame, split: TimeSplit
) -> DataFrame:
    """Return checkpointed ``(row_id, step, isfraud, score)`` predictions for all rows after the training period."""
    scored = model.transform(features.filter(~split.in_train))
    return checkpoint(
        scored.select(
            "row_id", "step", "isfraud", col("predicted_probability").alias("score")
        )
    )


def tune_threshold(predictions: DataFrame, split: TimeSplit) -> float:
    """Return the threshold that maximizes validation F1, or the default if there are no validation rows."""
    curve = evaluation.compute_threshold_curve(
        predictions.filter(split.in_validation), by=()
    )
    best_threshold = evaluation.find_best_f1_points(curve, by=()).first().threshold
    return evaluation.DEFAULT_THRESHOLD if best_threshold is None else best_threshold


def with_predicted_label(predictions: DataFrame) -> DataFrame:
    """Add ``predicted_label``: 1 where ``predicted_probability`` is at or above ``threshold``."""
    return predictions.withColumn(
        "predicted_label", indicator(col("predicted_probability") >= col("threshold"))
    )


def train_and_score(
    learner: Learner,
    features: DataFrame,
    input_cols: Sequence[str] | None = None,
    sampling: UndersamplingConfig = UndersamplingConfig(),
) -> DataFrame:
    """Train one model on the undersampled training period, and predict a probability and label for each later row."""
    split = TimeSplit.of(features)
    model = learner(
        TrainingSet.sampled(
            features, resolve_model_inputs(features, input_cols), split, sampling
        )
    )
    predictions = predict_holdout(model, features, split)
    return with_predicted_label(
        predictions.select(
            "row_id",
            "step",
            split.period.alias("split"),
            "isfraud",
            col("score").alias("predicted_probability"),
            lit(tune_threshold(predictions, split)).alias("threshold"),
        )
    )


def _train_and_predict(
    training_set: TrainingSet,
    features: DataFrame,
    split: TimeSplit,
    learners: Mapping[str, Learner],
) -> tuple[dict[str, Classifier], DataFrame]:
    def fit_and_predict(name: str) -> tuple[Classifier, DataFrame]:
        model = learners[name](training_set)
        return model, predict_holdout(model, features, split).withColumn(
            "model", lit(name)
        )

    models, predictions = zip(
        *run_concurrently(
            features.sparkSession, [partial(fit_and_predict, name) for name in learners]
        )
    )
    return dict(zip(learners, models)), union_all(predictions)


def _with_split_sizes(
    leaderboard: DataFrame, split: TimeSplit, training_set: TrainingSet
) -> DataFrame:
    sizes = {
        "train_rows": split.train.row_count,
        "sample_rows": training_set.row_count,
        "validation_rows": split.validation.row_count,
        "test_rows": split.test.row_count,
        "test_fraud": split.test.fraud_count,
    }
    size_cols = (lit(size).cast("bigint").alias(name) for name, size in sizes.items())
    return leaderboard.select("model", "place", *size_cols, *evaluation.MODEL_METRICS)


def run_model_backtest(
    features: DataFrame,
    output_dir: str,
    input_cols: Sequence[str] | None = None,
    label_col: str = "isfraud",
    sampling: UndersamplingConfig = UndersamplingConfig(),
    learners: Mapping[str, Learner] = LEARNERS,
) -> ModelBacktest:
    """Backtest the classifiers on a shared training sample, and write the split sizes, metrics and scored test rows.

    ``label_col`` is the binary (0/1) target column; it appears as ``isfraud`` in the outputs.
    """
    spark = features.sparkSession
    features = features.withColumn("isfraud", col(label_col))
    split = TimeSplit.of(features)
    training_set = TrainingSet.sampled(
        features, resolve_model_inputs(features, input_cols), split, sampling
    )
    models, predictions = _train_and_predict(training_set, features, split, learners)
    leaderboard = settle(evaluation.leaderboard(predictions, split))

    def build_scored_test_rows() -> DataFrame:
        test_df = predictions.filter(split.in_test).join(
            broadcast_if_small(leaderboard), "model"
        )
        labeled_df = with_predicted_label(
            test_df.withColumnRenamed("score", "predicted_probability")
        )
        return labeled_df.select(
            "row_id",
            "step",
            "isfraud",
            "model",
            "predicted_probability",
            "predicted_label",
        )

    split_summary = summarize_splits(spark, split, sampling).filter("split <> 'fit'")
    builders = {
        "model_split_summary": lambda: split_summary.drop("min_step", "max_step"),
        METRICS_REPORT: lambda: leaderboard.orderBy("place").select(
            "model", *evaluation.MODEL_METRICS
        ),
        "model_test_scored_rows": build_scored_test_rows,
    }
    reports = write_reports(spark, builders, output_dir)
    return ModelBacktest(
        _with_split_sizes(leaderboard, split, training_set),
        reports,
        models,
        infer_activity_windows(features),
    )


def compare_feature_sets(
    features: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    sampling: UndersamplingConfig = UndersamplingConfig(),
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Return the union of one leaderboard per named feature set, all using the same split, sample and settings."""
    split = TimeSplit.of(features)
    all_input_cols = list(
        dict.fromkeys(
            name for input_cols in feature_sets.values() for name in input_cols
        )
    )
    training_set = TrainingSet.sampled(
        features, resolve_model_inputs(features, all_input_cols), split, sampling
    )

    def backtest_feature_set(name: str) -> DataFrame:
        _, predictions = _train_and_predict(
            training_set.only(feature_sets[name]), features, split, learners
        )
        leaderboard = _with_split_sizes(
            evaluation.leaderboard(predictions, split), split, training_set
        )
        return leaderboard.select(
            lit(name).alias("feature_set"),
            lit(len(feature_sets[name])).alias("feature_count"),
            "*",
        )

    return union_all(
        run_concurrently(
            features.sparkSession,
            [partial(backtest_feature_set, name) for name in feature_sets],
        )
    )


def run_pre_authorization_backtest(
    features: DataFrame,
    learners: Mapping[str, Learner] = LEARNERS,
    sampling: UndersamplingConfig = UndersamplingConfig(),
) -> DataFrame:
    """Compare a backtest on all features with one on only the features available before authorization."""
    input_cols = resolve_model_inputs(features)
    pre_auth_cols = [
        name for name in input_cols if name not in POST_AUTHORIZATION_COLUMNS
    ]
    leaderboards = compare_feature_sets(
        features,
        {"all": input_cols, "pre_authorization": pre_auth_cols},
        sampling,
        learners,
    )
    return leaderboards.select(
        "feature_set",
        "model",
        "feature_count",
        "sample_rows",
        "test_rows",
        "test_fraud",
        "threshold",
        "roc_auc",
        "average_precision",
        "precision",
        "recall",
    )
