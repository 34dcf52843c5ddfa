"""Approximate aggregations with documented error bounds, for when exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import sketches
from tillwatch.operators.evaluation import deduplicate_score_log
from tillwatch.queries import inputs


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven amount quantiles per transaction type and overall, with at most 0.1% rank error."""
    return sketches.approx_amount_quantiles(inputs.transactions(spark, data_dir))


def approx_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact means and approximate medians (0.1% rank error) of amount, balances and time per label."""
    return sketches.approx_fraud_profile(inputs.transactions(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct senders and receivers, with a standard error of 0.8%."""
    return sketches.approx_distinct_accounts(inputs.transactions(spark, data_dir))


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders and receivers with at least 1% of their side's transactions, counted to within 0.1% of that total."""
    return sketches.approx_busy_accounts(inputs.transactions(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.005 and average precision to within 0.01."""
    return sketches.approx_ranking_metrics(
        deduplicate_score_log(inputs.classifier_scores(spark, data_dir))
    )
