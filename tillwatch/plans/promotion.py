"""Promote the best classifier from a backtest and use it to score newly delivered transactions."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.models.logistic import LogisticModel
from tillwatch.models.random_forest import RandomForest
from tillwatch.operators.corrections import get_latest_deliveries
from tillwatch.operators.evaluation import MODEL_METRICS
from tillwatch.operators.features import build_features
from tillwatch.plans.modeling import Classifier, ModelBacktest, with_predicted_label
from tillwatch.schema import FIELDS
from tillwatch.sources import files

_MODEL_CARD_FILE = "promotion.json"
_MODEL_CLASSES = {
    model_class.__name__: model_class for model_class in (LogisticModel, RandomForest)
}
# The only columns of a transaction that affect the history features of later transactions.
_HISTORY_FIELDS = ("row_id", "step", "amount", "nameorig", "namedest")
_SCORED_COLUMNS = (
    "row_id",
    "step",
    "isfraud",
    "orig_txn_count_prior",
    "dest_txn_count_prior",
    "model",
    "predicted_probability",
    "threshold",
    "predicted_label",
)


@dataclass(frozen=True)
class PromotedModel:
    """A classifier exactly as it was backtested. ``metrics`` holds its decision threshold and test metrics, and
    ``windows`` holds the activity windows used to build its features."""

    name: str
    classifier: Classifier
    metrics: dict[str, float | None]
    windows: list[int]

    @classmethod
    def winner_of(cls, backtest: ModelBacktest) -> PromotedModel:
        best_row = backtest.leaderboard.filter("place = 1").first()
        metrics = {name: best_row[name] for name in MODEL_METRICS}
        return cls(
            best_row.model, backtest.models[best_row.model], metrics, backtest.windows
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model card and the classifier, including its input columns, imputation values and scaling."""
        class_name = type(self.classifier).__name__
        self.classifier.save(spark, f"{model_dir}/{class_name}")
        model_card = {
            "kind": class_name,
            "name": self.name,
            "metrics": self.metrics,
            "windows": self.windows,
        }
        files.write_text(
            spark, f"{model_dir}/{_MODEL_CARD_FILE}", json.dumps(model_card, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> PromotedModel:
        files.require_input(spark, f"{model_dir}/{_MODEL_CARD_FILE}")
        model_card = json.loads(
            files.read_bytes(spark, f"{model_dir}/{_MODEL_CARD_FILE}")
        )
        class_name = model_card.pop("kind")
        return cls(
            classifier=_MODEL_CLASSES[class_name].load(
                spark, f"{model_dir}/{class_name}"
            ),
            **model_card,
        )

    def score_deliveries(
        self, transactions_df: DataFrame, feed_df: DataFrame, output_path: str
    ) -> DataFrame:
        """Score the latest version of each delivered transaction, using history from the full, updated ledger.

        The model is not retrained. Overwrites the table at ``output_path`` and returns the saved rows.
        """
        delivered_df = get_latest_deliveries(feed_df).select(
            "row_id", *FIELDS, lit(True).alias("is_delivered")
        )
        unchanged_df = transactions_df.join(feed_df, "row_id", "left_anti").select(
            *_HISTORY_FIELDS
        )
        current_df = delivered_df.unionByName(unchanged_df, allowMissingColumns=True)
        features_df = build_features(
            current_df, self.windows, keep=["is_delivered"]
        ).filter("is_delivered")
        model_columns = {
            "model": lit(self.name),
            "threshold": lit(self.metrics["threshold"]),
        }
        scored_df = with_predicted_label(
            self.classifier.transform(features_df).withColumns(model_columns)
        )
        return files.save_table(
            scored_df.select(*_SCORED_COLUMNS), output_path, "overwrite"
        )
