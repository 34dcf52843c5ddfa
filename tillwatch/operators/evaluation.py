"""Exact evaluation of classifier scores.

All metrics are derived from the threshold curve, which holds the fraud and non-fraud counts at, and at or
above, each distinct score in a group. Scored rows must have a ``score`` column and the ``isfraud`` label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    row_number,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.arithmetic import safe_ratio, total
from tillwatch.functions.clock import day_index
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.splits import TimeSplit
from tillwatch.sources.scratch import broadcast_if_small, settle

DEFAULT_THRESHOLD = 0.5
MODEL_METRICS = (
    "threshold",
    "roc_auc",
    "average_precision",
    "precision",
    "recall",
    "f1",
    "alert_rate",
)


def deduplicate_score_log(score_log: DataFrame) -> DataFrame:
    """Select the evaluation columns from a score log and drop duplicate rows."""
    return score_log.select("model", "row_id", "step", "isfraud", "score").distinct()


def compute_threshold_curve(
    scores: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Return one row per group and distinct non-null score, with the score in ``threshold``.

    ``frauds`` and ``others`` count the fraud and non-fraud rows at that score, ``running_*`` those at or
    above it, and ``all_*`` those in the whole group.
    """
    counts = (
        scores.filter("score IS NOT NULL")
        .groupBy(*by, col("score").alias("threshold"))
        .agg(
            count_if(col("isfraud") == 1).alias("frauds"),
            count_if(col("isfraud") == 0).alias("others"),
        )
    )
    return with_running_totals(counts, by, [desc("threshold")], ["frauds", "others"])


def _alert_count() -> Column:
    return col("running_frauds") + col("running_others")


def compute_precision_recall_points(
    curve: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute precision and recall at every candidate threshold in each group."""
    return curve.select(
        *by,
        "threshold",
        col("running_frauds").alias("true_positives"),
        col("running_others").alias("false_positives"),
        safe_ratio("running_frauds", _alert_count()).alias("precision"),
        safe_ratio("running_frauds", "all_frauds").alias("recall"),
    )


def find_best_f1_points(curve: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Return the threshold that maximizes F1 in each group, with its metrics. Ties go to the lowest threshold."""
    true_positives = col("running_frauds")
    f1_denominator = _alert_count() + col("all_frauds")
    # Doubles cannot distinguish close ratios beyond about 10^8 rows; 25 decimal places are enough up to 10^12.
    half_f1 = when(
        col("frauds") > 0,
        true_positives.cast("decimal(38,25)") / f1_denominator.cast("decimal(19,0)"),
    ).otherwise(0)
    candidate = struct(
        (-half_f1).alias("loss"),
        "threshold",
        _alert_count().alias("alert_count"),
        safe_ratio(true_positives, _alert_count()).alias("precision"),
        safe_ratio(true_positives, "all_frauds").alias("recall"),
        safe_ratio(2 * true_positives, f1_denominator).alias("f1"),
    )
    # Skip scores with no fraud: they only add false positives. A group with no fraud at all uses its lowest score.
    eligible_points = curve.filter((col("frauds") > 0) | (col("all_frauds") == 0))
    return (
        eligible_points.groupBy(*by)
        .agg(F.min(candidate).alias("best"))
        .select(*by, "best.*")
        .drop("loss")
    )


def _fill_missing_models(scores: DataFrame, best_points: DataFrame) -> DataFrame:
    models = scores.select("model").distinct()
    return (
        models.join(best_points, "model", "left")
        .fillna(DEFAULT_THRESHOLD, ["threshold"])
        .fillna(0)
    )


def find_best_thresholds(scores: DataFrame) -> DataFrame:
    """Return each model's best F1 point. A model with only null scores gets the default threshold and zero metrics."""
    return _fill_missing_models(
        scores, find_best_f1_points(compute_threshold_curve(scores))
    )


def tune_thresholds(
    scores: DataFrame, split: TimeSplit, validation_curve: DataFrame | None = None
) -> DataFrame:
    """Return each model's best validation threshold as ``(model, tuned)``, materialized to avoid recomputation."""
    if validation_curve is None:
        validation_curve = compute_threshold_curve(scores.filter(split.in_validation))
    best_points = _fill_missing_models(scores, find_best_f1_points(validation_curve))
    return settle(best_points.select("model", col("threshold").alias("tuned")))


def _ranking_aggregates() -> list[Column]:
    positives = col("frauds")
    negatives = col("others")
    negatives_below = col("all_others") - col("running_others") + negatives / 2
    return [
        F.sum(positives + negatives).alias("scored_count"),
        F.sum(positives).alias("fraud_count"),
        try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("roc_auc"),
        safe_ratio(
            F.sum(positives * safe_ratio("running_frauds", _alert_count())),
            F.sum(positives),
        ).alias("average_precision"),
    ]


def compute_ranking_metrics(
    curve: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute ROC AUC and average precision per group.

    ROC AUC counts ties as half and is null if either class is absent. Average precision is
    non-interpolated and is 0 if the group has no fraud.
    """
    return curve.groupBy(*by).agg(*_ranking_aggregates())


def compute_metrics_at_threshold(
    curve: DataFrame, thresholds: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute each group's ranking metrics, plus its alert metrics at the model's ``tuned`` threshold."""
    positives = col("frauds")
    row_count = col("frauds") + col("others")
    is_alert = col("threshold") >= col("tuned")
    true_positives = total(when(is_alert, positives))
    alert_count = total(when(is_alert, row_count))
    return (
        curve.join(broadcast_if_small(thresholds), "model")
        .groupBy(*by, "tuned")
        .agg(
            *_ranking_aggregates(),
            alert_count.alias("alert_count"),
            safe_ratio(true_positives, alert_count).alias("precision"),
            safe_ratio(true_positives, F.sum(positives)).alias("recall"),
            safe_ratio(2 * true_positives, alert_count + F.sum(positives)).alias("f1"),
            safe_ratio(alert_count, F.sum(row_count)).alias("alert_rate"),
        )
        .withColumnRenamed("tuned", "threshold")
    )


def leaderboard(scores: DataFrame, split: TimeSplit) -> DataFrame:
    """Tune each model's threshold on the validation period, evaluate on the test period, and rank the models."""
    curve = compute_threshold_curve(
        scores.filter(~split.in_train).withColumn("is_test", split.in_test),
        ["model", "is_test"],
    )
    thresholds = tune_thresholds(scores, split, curve.filter("NOT is_test"))
    test_metrics = compute_metrics_at_threshold(
        curve.filter("is_test"), thresholds
    ).drop("threshold")
    # The unpartitioned window sees only one row per model. Round so that equal metrics tie despite floating-point error.
    sort_keys = (
        F.round(metric, 12).desc_nulls_last()
        for metric in ("average_precision", "roc_auc")
    )
    rank_window = Window.orderBy(*sort_keys, "model")
    return (
        thresholds.join(test_metrics, "model", "left")
        .fillna(0, [name for name in test_metrics.columns if name != "roc_auc"])
        .withColumnsRenamed({"tuned": "threshold", "scored_count": "test_rows"})
        .select(
            "model",
            row_number().over(rank_window).alias("place"),
            "test_rows",
            *MODEL_METRICS,
        )
    )


def compute_daily_metrics(scores: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute each model's daily ROC AUC, and its daily alert volume, precision and recall at the tuned threshold."""
    curve = compute_threshold_curve(
        scores.withColumn("day", day_index()), ["model", "day"]
    )
    return compute_metrics_at_threshold(
        curve, tune_thresholds(scores, split), ["model", "day"]
    ).select(
        "model",
        "day",
        "threshold",
        "scored_count",
        "fraud_count",
        "alert_count",
        "precision",
        "recall",
        "alert_rate",
        "roc_auc",
    )
