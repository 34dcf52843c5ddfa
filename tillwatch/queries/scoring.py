"""Alert queue and model evaluation queries over precomputed detector scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import alerts, costs, evaluation, overlap
from tillwatch.operators.splits import TimeSplit
from tillwatch.queries import inputs
from tillwatch.sources.reports import write_report
from tillwatch.sources.scratch import checkpoint, create_scratch_folder


def _load_anomaly_scored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.join_anomaly_scores(
        inputs.transactions(spark, data_dir), inputs.outlier_scores(spark, data_dir)
    )


def _load_deduplicated_classifier_scores(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return evaluation.deduplicate_score_log(inputs.classifier_scores(spark, data_dir))


def anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored transactions by descending anomaly score."""
    return alerts.with_anomaly_rank(
        _load_anomaly_scored_transactions(spark, data_dir).select(
            "row_id", "step", "isfraud", "anomaly_score"
        )
    )


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 5,000 transactions by anomaly score, with account history features for context."""
    transactions_df = inputs.transactions(spark, data_dir)
    review_queue_df = alerts.build_review_queue(
        alerts.join_anomaly_scores(
            transactions_df, inputs.outlier_scores(spark, data_dir)
        ),
        transactions_df,
    )
    return write_report(
        review_queue_df.orderBy("anomaly_rank"),
        create_scratch_folder(spark, "alerts"),
        "top_alerts",
    )


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud count, precision and recall for the top 100, 500, 1,000 and 5,000 alerts."""
    return alerts.precision_at_k(_load_anomaly_scored_transactions(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud by anomaly score decile."""
    scored_df = _load_anomaly_scored_transactions(spark, data_dir).select(
        "row_id", "step", "amount", "isfraud", "anomaly_score"
    )
    return alerts.summarize_score_bands(alerts.with_score_band(scored_df))


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's precision and recall at every distinct score threshold."""
    return evaluation.compute_precision_recall_points(
        evaluation.compute_threshold_curve(
            _load_deduplicated_classifier_scores(spark, data_dir)
        )
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each classifier."""
    return evaluation.find_best_thresholds(
        _load_deduplicated_classifier_scores(spark, data_dir)
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's exact ROC AUC and average precision."""
    return evaluation.compute_ranking_metrics(
        evaluation.compute_threshold_curve(
            _load_deduplicated_classifier_scores(spark, data_dir)
        )
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifiers on the test period, using thresholds tuned on the validation period."""
    return evaluation.leaderboard(
        _load_deduplicated_classifier_scores(spark, data_dir),
        TimeSplit.of(inputs.transactions(spark, data_dir)),
    )


def daily_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's daily alert volume and performance metrics at its tuned threshold."""
    scores_df = checkpoint(
        _load_deduplicated_classifier_scores(spark, data_dir).drop("row_id")
    )
    return evaluation.compute_daily_metrics(
        scores_df, TimeSplit.of(inputs.transactions(spark, data_dir))
    )


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test-period alert overlap between the rule flag, the anomaly queue and each classifier."""
    transactions_df = inputs.transactions(spark, data_dir)
    outlier_scores_df = inputs.outlier_scores(spark, data_dir)
    classifier_scores_df = _load_deduplicated_classifier_scores(spark, data_dir)
    return overlap.compute_detector_overlap(
        transactions_df,
        outlier_scores_df,
        classifier_scores_df,
        TimeSplit.of(transactions_df),
    )


def alert_cost_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each classifier's minimum-cost threshold against the rule flag on out-of-time data, at three review costs."""
    transactions_df = inputs.transactions(spark, data_dir)
    return costs.backtest_costs(
        transactions_df,
        inputs.classifier_scores(spark, data_dir),
        TimeSplit.of(transactions_df),
    )
