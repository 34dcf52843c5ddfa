"""Cost-sensitive alert thresholds that trade off review costs against losses from missed fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from tillwatch.functions.arithmetic import is_true, total
from tillwatch.operators.ordering import with_running_totals
from tillwatch.operators.splits import TimeSplit
from tillwatch.sources.scratch import broadcast_if_small, materialize, settle

REVIEW_COSTS = (1_000, 10_000, 100_000)
# Review capacity: investigators can handle one alert per this many transactions.
ROWS_PER_ALERT = 20


def backtest_costs(
    transactions: DataFrame,
    score_log: DataFrame,
    split: TimeSplit,
    review_costs: Sequence[int] = REVIEW_COSTS,
    rows_per_alert: int = ROWS_PER_ALERT,
) -> DataFrame:
    """Select the lowest-cost threshold per model and review cost on validation data, then evaluate it on test data.

    Total cost is the cost of reviews plus the amount of missed fraud, and is also reported for the rule baseline.
    A null threshold means that raising no alerts is cheapest. Ties go to the threshold with fewer alerts.
    """
    is_fraud = col("isfraud") == 1
    loss = when(is_fraud, greatest("amount", lit(0.0))).otherwise(0.0).alias("loss")
    holdout = transactions.filter(~split.in_train).select(
        "row_id", "step", "isfraud", "isflaggedfraud", loss
    )
    scores = (
        score_log.filter("score IS NOT NULL")
        .select("row_id", "model", "score")
        .repartition("row_id")
        .distinct()
    )
    scored = materialize(scores.join(holdout, "row_id").drop("row_id"))

    best_thresholds = settle(
        _candidates(
            scored.filter(split.in_validation),
            score_log.select("model").distinct(),
            rows_per_alert,
        )
        .withColumn("review_cost", explode(lit(list(review_costs))))
        .withColumn("cost", _total_cost(col("alerts"), col("missed")))
        .groupBy("model", "review_cost")
        # Round so that equal costs tie despite floating-point error from different summation orders.
        .agg(
            F.min(struct(F.round("cost", 3), "alerts", "threshold", "cost")).alias(
                "best"
            )
        )
        .select(
            "model",
            "review_cost",
            "best.threshold",
            col("best.cost").alias("validation_cost"),
        )
    )

    is_alerted = is_true(col("score") >= col("threshold"))
    is_flagged = col("isflaggedfraud") == 1
    missed_amount, rule_missed_amount = (
        total(when(~is_detected, col("loss")))
        for is_detected in (is_alerted, is_flagged)
    )
    # Union the threshold rows to retain models with no test rows; they do not affect the aggregates.
    test_df = (
        scored.filter(split.in_test)
        .join(broadcast_if_small(best_thresholds), "model")
        .unionByName(best_thresholds, allowMissingColumns=True)
    )
    return test_df.groupBy(*best_thresholds.columns).agg(
        count("score").alias("test_rows"),
        count_if(is_alerted).alias("alert_count"),
        count_if(is_fraud & ~is_alerted).alias("missed_fraud_count"),
        missed_amount.alias("missed_amount"),
        _total_cost(count_if(is_alerted), missed_amount).alias("test_cost"),
        _total_cost(count_if(is_flagged), rule_missed_amount).alias("rule_cost"),
    )


def _total_cost(alert_count: Column, missed_amount: Column) -> Column:
    return col("review_cost") * alert_count + missed_amount


def _candidates(
    validation_df: DataFrame, models: DataFrame, rows_per_alert: int
) -> DataFrame:
    """Return each model's candidate thresholds within review capacity, with alert counts and missed amounts.

    The candidates include a null threshold, which raises no alerts.
    """
    by_score = validation_df.groupBy("model", "score").agg(
        count("*").alias("rows"), F.sum("loss").alias("loss")
    )
    cumulative = with_running_totals(
        by_score, ["model"], [desc("score")], ["rows", "loss"]
    )
    within_capacity = cumulative.filter(
        col("running_rows") * rows_per_alert <= col("all_rows")
    ).selectExpr(
        "model",
        "score AS threshold",
        "running_rows AS alerts",
        "all_loss - running_loss AS missed",
    )
    losses = validation_df.select("model", "loss").unionByName(
        models, allowMissingColumns=True
    )
    no_alert_baseline = losses.groupBy("model").agg(
        lit(0).alias("alerts"), total("loss").alias("missed")
    )
    return within_capacity.unionByName(no_alert_baseline, allowMissingColumns=True)
