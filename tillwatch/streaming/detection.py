"""Streaming fraud detection: the alert queue and scoring with saved models."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, isnotnull, lit, struct
from pyspark.sql.types import StructType

from tillwatch.models.isolation_forest import ForestSettings, IsolationForest
from tillwatch.models.logistic import LogisticModel
from tillwatch.models.training import TrainingSet
from tillwatch.operators import alerts
from tillwatch.operators.features import (
    RECEIVER,
    SENDER,
    build_features,
    resolve_model_inputs,
    infer_activity_windows,
)
from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.operators.splits import TimeSplit
from tillwatch.plans.anomaly import fit_isolation_forest
from tillwatch.plans.modeling import (
    predict_holdout,
    tune_threshold,
    with_predicted_label,
)
from tillwatch.session import run_concurrently
from tillwatch.sources import files
from tillwatch.sources.batches import BatchLog
from tillwatch.sources.scratch import cached
from tillwatch.streaming.accounts import AccountStateStore
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.state import StateTable

_DETAIL_FIELDS_DDL = "step int, type string, amount double, nameorig string, namedest string, isfraud int"
_QUEUE_SCHEMA = (
    f"anomaly_rank bigint, row_id bigint, {_DETAIL_FIELDS_DDL}, anomaly_score double"
)
_PENDING_SCHEMA = (
    f"row_id bigint, details struct<{_DETAIL_FIELDS_DDL}>, anomaly_score double"
)
_SCORED_SCHEMA = (
    "row_id bigint, step int, isfraud int, orig_txn_count_prior bigint, dest_txn_count_prior bigint, "
    "anomaly_score double, predicted_probability double, threshold double, predicted_label int"
)


class AlertQueue(StreamJob):
    """Joins a transaction stream with its score stream and maintains a queue of the top anomalies.

    Either side may arrive first and the delay is unbounded, so there is no watermark. IDs are unique on both
    sides, so a row is evicted from state once matched, whereas a stream-stream join would retain it forever.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: int = alerts.QUEUE_LENGTH
    ):
        super().__init__(spark, folder)
        self.length = length
        self.waiting = StateTable(spark, f"{folder}/waiting", "row_id", _PENDING_SCHEMA)
        self._queue = BatchLog(spark, f"{folder}/queue", _QUEUE_SCHEMA)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        transactions_df, scores_df = streams
        details = struct(*alerts.QUEUE_COLUMNS[2:-1]).alias("details")
        non_null_scores_df = scores_df.filter("score IS NOT NULL").select(
            "row_id", col("score").alias("anomaly_score")
        )
        return transactions_df.select("row_id", details).unionByName(
            non_null_scores_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_df = self.waiting.recall(batch_df, batch_id).withColumn(
            "has_waited", lit(True)
        )
        combined_df = batch_df.unionByName(pending_df, allowMissingColumns=True)
        first_non_null_exprs = (
            first(name, ignorenulls=True).alias(name)
            for name in combined_df.columns[1:]
        )
        is_matched = isnotnull("details") & isnotnull("anomaly_score")
        with cached(
            combined_df.groupBy("row_id").agg(*first_non_null_exprs)
        ) as merged_df:

            def update_queue() -> None:
                matched_df = merged_df.filter(is_matched).select(
                    "row_id", "details.*", "anomaly_score"
                )
                candidates_df = (
                    self._queue.latest(before=batch_id)
                    .drop("anomaly_rank")
                    .unionByName(matched_df)
                )
                self._queue.append(
                    batch_id, alerts.get_top_alerts(candidates_df, self.length)
                )

            unmatched_df = merged_df.filter(~is_matched).drop("has_waited")
            evicted_df = merged_df.filter(is_matched).filter("has_waited")
            run_concurrently(
                self.spark,
                [
                    update_queue,
                    lambda: self.waiting.update(
                        batch_id, unmatched_df, forget=evicted_df
                    ),
                ],
            )

    def result(self) -> DataFrame:
        """Return the current alert queue."""
        return self._queue.latest()


@dataclass(frozen=True)
class RiskModels:
    """The artifacts needed for scoring: both models, the alert threshold and the features' activity windows."""

    forest: IsolationForest
    classifier: LogisticModel
    threshold: float
    windows: list[int]

    @staticmethod
    def learning_columns(features_df: DataFrame) -> DataFrame:
        """Select only the columns that :meth:`learn` reads, to avoid shuffling and storing the rest."""
        return features_df.select(
            "row_id", "isfraud", *resolve_model_inputs(features_df)
        )

    @classmethod
    def learn(
        cls,
        features_df: DataFrame,
        split: TimeSplit,
        settings: ForestSettings = ForestSettings(),
        sampling: UndersamplingConfig = UndersamplingConfig(),
    ) -> RiskModels:
        """Train both models as their backtests do. Test rows are unused and may be omitted from ``features_df``."""

        def train_classifier() -> tuple[LogisticModel, float]:
            model = LogisticModel.fit(
                TrainingSet.sampled(
                    features_df, resolve_model_inputs(features_df), split, sampling
                )
            )
            return model, tune_threshold(
                predict_holdout(model, features_df.filter(split.in_fit), split), split
            )

        forest, (classifier, threshold) = run_concurrently(
            features_df.sparkSession,
            [
                lambda: fit_isolation_forest(features_df, split, settings=settings),
                train_classifier,
            ],
        )
        return cls(forest, classifier, threshold, infer_activity_windows(features_df))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the anomaly score, fraud probability, threshold and predicted label."""
        scored_df = self.classifier.transform(self.forest.transform(features_df))
        return with_predicted_label(
            scored_df.withColumn("threshold", lit(self.threshold))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.forest.save(spark, f"{folder}/forest")
        self.classifier.save(spark, f"{folder}/classifier")
        settings = {"threshold": self.threshold, "windows": self.windows}
        files.write_text(spark, f"{folder}/scoring.json", json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModels:
        settings = json.loads(files.read_bytes(spark, f"{folder}/scoring.json"))
        forest = IsolationForest.load(spark, f"{folder}/forest")
        return cls(
            forest, LogisticModel.load(spark, f"{folder}/classifier"), **settings
        )


class RiskScoring(StreamJob):
    """Scores transactions that arrive in event order, using the same features as the batch pipeline."""

    def __init__(self, spark: SparkSession, folder: str, models: RiskModels):
        super().__init__(spark, folder)
        self.models = models
        # Retain one step more than the longest window, since a step can span consecutive micro-batches.
        self._senders = AccountStateStore(
            spark,
            f"{folder}/senders",
            SENDER.account,
            max(models.windows, default=0) + 1,
        )
        self._receivers = AccountStateStore(
            spark, f"{folder}/receivers", RECEIVER.account
        )
        self._scored = BatchLog(spark, f"{folder}/scored", _SCORED_SCHEMA)

    def start_history(self, historical_df: DataFrame) -> None:
        """Initialize sender and receiver state from transactions that precede the stream."""
        run_concurrently(
            self.spark,
            [
                lambda: self._senders.start(historical_df),
                lambda: self._receivers.start(historical_df),
            ],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            self._senders.opening_for(batch_df, batch_id) as sender_state_df,
            self._receivers.opening_for(batch_df, batch_id) as receiver_state_df,
        ):

            def score_batch() -> None:
                features_df = build_features(
                    batch_df,
                    self.models.windows,
                    sender_opening=sender_state_df,
                    receiver_opening=receiver_state_df,
                )
                self._scored.append(
                    batch_id,
                    self.models.score(features_df).to(
                        StructType.fromDDL(_SCORED_SCHEMA)
                    ),
                )

            run_concurrently(
                self.spark,
                [
                    score_batch,
                    lambda: self._senders.table.update(
                        batch_id, self._senders.extend(sender_state_df, batch_df)
                    ),
                    lambda: self._receivers.table.update(
                        batch_id, self._receivers.extend(receiver_state_df, batch_df)
                    ),
                ],
            )

    def result(self) -> DataFrame:
        """Return all scored rows."""
        return self._scored.read()
