"""Overlap between the frauds detected by the rule flag, the anomaly queue and each classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    sort_array,
    when,
)

from tillwatch.functions.arithmetic import total
from tillwatch.operators.alerts import join_anomaly_scores, get_top_alerts
from tillwatch.operators.evaluation import tune_thresholds
from tillwatch.operators.splits import TimeSplit
from tillwatch.sources.scratch import broadcast_if_small

NUM_REVIEWED_ALERTS = 500


def compute_detector_overlap(
    transactions: DataFrame,
    outlier_scores: DataFrame,
    model_scores: DataFrame,
    split: TimeSplit,
    reviewed_alerts: int = NUM_REVIEWED_ALERTS,
) -> DataFrame:
    """Aggregate test-period transactions, frauds and losses by model and combination of the three alert flags.

    Transactions are pre-aggregated by the combination of detectors that flagged them, so only that
    small result is exploded per model.
    """
    test_df = transactions.filter(split.in_test)
    anomaly_queue = get_top_alerts(
        join_anomaly_scores(test_df, outlier_scores), reviewed_alerts
    ).select("row_id", "anomaly_rank")
    thresholds = tune_thresholds(model_scores, split)
    alerting_models = (
        model_scores.join(broadcast_if_small(thresholds), "model")
        .filter("score >= tuned")
        .groupBy("row_id")
        .agg(sort_array(collect_set("model")).alias("alerting"))
    )

    is_fraud = col("isfraud") == 1
    measures = {
        "txn_count": count("*"),
        "fraud_count": count_if(is_fraud),
        "fraud_amount": total(when(is_fraud, col("amount"))),
    }
    alert_combinations = (
        test_df.join(anomaly_queue, "row_id", "left")
        .join(alerting_models, "row_id", "left")
        .groupBy(
            (col("isflaggedfraud") == 1).alias("rule_alert"),
            isnotnull("anomaly_rank").alias("anomaly_alert"),
            "alerting",
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        alert_combinations.withColumn(
            "models", thresholds.agg(collect_list("model")).scalar()
        )
        .withColumn("model", explode("models"))
        .withColumn(
            "model_alert", expr("coalesce(array_contains(alerting, model), false)")
        )
        .groupBy("model", "rule_alert", "anomaly_alert", "model_alert")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
