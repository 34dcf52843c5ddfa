"""Unsupervised anomaly detection: fit a baseline on earlier hours and score transactions against it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.models.isolation_forest import (
    CONTAMINATION,
    ForestSettings,
    IsolationForest,
    with_anomaly_flag,
)
from tillwatch.operators import alerts
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.features import resolve_model_inputs
from tillwatch.operators.splits import TimeSplit, summarize_splits
from tillwatch.sources.reports import write_reports
from tillwatch.sources.scratch import checkpoint, broadcast_if_small, materialize

TOPK_REPORT = "anomaly_topk_summary"


@dataclass(frozen=True)
class AnomalyBacktest:
    """Backtest result: the fitted forest, the ranked test transactions and the four saved reports."""

    forest: IsolationForest
    ranking: DataFrame
    reports: dict[str, DataFrame]


def fit_isolation_forest(
    features: DataFrame,
    split: TimeSplit,
    input_cols: Sequence[str] | None = None,
    settings: ForestSettings = ForestSettings(),
) -> IsolationForest:
    """Fit an isolation forest on all rows before the test period, using all known model inputs by default."""
    fit_df = features.filter(split.in_fit)
    return IsolationForest.fit(
        fit_df,
        resolve_model_inputs(features, input_cols),
        settings,
        split.fit.row_count,
    )


def run_anomaly_backtest(
    features: DataFrame,
    output_dir: str,
    input_cols: Sequence[str] | None = None,
    settings: ForestSettings = ForestSettings(),
    queue_length: int = alerts.QUEUE_LENGTH,
) -> AnomalyBacktest:
    """Rank test transactions by anomaly score, and write the alert queue and its evaluation reports.

    Labels are used only for evaluation.
    """
    spark = features.sparkSession
    split = TimeSplit.of(features)
    forest = fit_isolation_forest(features, split, input_cols, settings)
    scored = materialize(
        nullify_non_finite(forest.transform(features.filter(split.in_test)))
    )

    ranking = alerts.with_rank_and_band(
        scored.select("row_id", "step", "amount", "isfraud", "anomaly_score")
    )
    ranking = ranking.withColumn("is_top_alert", col("anomaly_rank") <= queue_length)

    def build_alert_queue() -> DataFrame:
        top_alerts = broadcast_if_small(
            ranking.filter("is_top_alert").select("row_id", "anomaly_rank")
        )
        with_features = scored.join(top_alerts, "row_id").select(
            *scored.columns, "anomaly_rank"
        )
        return with_features.orderBy("anomaly_rank").limit(queue_length)

    split_summary = summarize_splits(spark, split).filter("split IN ('fit', 'test')")
    builders = {
        "anomaly_decile_summary": lambda: alerts.summarize_score_bands(ranking),
        "anomaly_top_alerts": build_alert_queue,
        TOPK_REPORT: lambda: alerts.precision_at_k(ranking),
        "anomaly_split_summary": lambda: split_summary.drop("fraud_rate"),
    }
    return AnomalyBacktest(forest, ranking, write_reports(spark, builders, output_dir))


def flag_anomalies(
    features: DataFrame,
    split: TimeSplit,
    forest: IsolationForest,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score every transaction and flag those above the ``1 - contamination`` quantile of the fit-period scores."""
    split_col = split.fit_or_test.alias("split")
    scored = checkpoint(
        forest.transform(features).select(
            "row_id", "step", split_col, "isfraud", "anomaly_score"
        )
    )
    return with_anomaly_flag(scored, scored.filter(split.in_fit), contamination)
