"""Hourly and daily time series with rolling baselines and spike detection.

Only observed periods have a row, and baselines use row-based frames, so they span gaps such as outages. The
windows run after aggregation, over one row per period: under 9,000 rows a year regardless of volume.
``activity`` can be raw transactions or their rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp

from tillwatch.functions.arithmetic import safe_ratio
from tillwatch.functions.clock import day_index
from tillwatch.operators.activity import totals
from tillwatch.sources.scratch import broadcast_if_small

BASELINE_HOURS = 24
BASELINE_DAYS = 7
SPIKE_ZSCORE_THRESHOLD = 3.0

# Maps each output column to its source column in the period report.
_HOURLY_RISK_COLUMNS = {
    "hour_risk_rate": "fraud_rate",
    "hour_rate_spike": "fraud_rate_spike_flag",
    "hour_count_spike": "fraud_count_spike_flag",
}
_DAILY_RISK_COLUMNS = {
    "day_risk_rate": "fraud_rate",
    "day_risk_zscore": "fraud_rate_zscore_like",
}


def period_column(period: str) -> Column:
    """Return the expression for a row's monitoring period. Here ``hour`` is the step itself, not the hour of day."""
    if period not in ("hour", "day"):
        raise ValueError(f"the period must be 'hour' or 'day', not {period!r}")
    return col("step") if period == "hour" else day_index()


def aggregate_by_period(activity: DataFrame, period: str) -> DataFrame:
    """Aggregate transaction counts, amounts, fraud counts and fraud losses by ``hour`` or ``day``."""
    return totals(activity, period_column(period).alias(period)).select(
        period,
        "txn_count",
        "fraud_count",
        "total_amount",
        "avg_amount",
        "fraud_amount",
        "fraud_rate",
        safe_ratio("fraud_amount", "total_amount").alias("fraud_amount_share"),
    )


def aggregate_by_period_and_type(activity: DataFrame, period: str) -> DataFrame:
    """Aggregate transaction counts, amounts and fraud metrics by period and transaction type."""
    totals_df = totals(
        activity.filter("type IS NOT NULL"), period_column(period).alias(period), "type"
    )
    return totals_df.select(
        period, "type", "txn_count", "fraud_count", "total_amount", "fraud_rate"
    )


def _rolling_stddev(column: str, baseline_window: WindowSpec) -> Column:
    return coalesce(stddev_samp(column).over(baseline_window), lit(0.0))


def _zscore(column: str, baseline_window: WindowSpec) -> Column:
    return safe_ratio(
        col(column) - avg(column).over(baseline_window),
        _rolling_stddev(column, baseline_window),
    )


def with_rolling_baseline(
    series: DataFrame,
    period: str,
    length: int,
    zscore_threshold: float = SPIKE_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Add rolling statistics and spike flags to the output of :func:`aggregate_by_period`.

    The baseline covers the last ``length`` periods, including the current one.
    """
    baseline_window = Window.orderBy(period).rowsBetween(1 - length, Window.currentRow)

    def rolling_mean(column: str) -> Column:
        return avg(column).over(baseline_window).alias(f"{column}_roll_mean_{length}")

    zscore = _zscore("fraud_rate", baseline_window)
    count_threshold = avg("fraud_count").over(
        baseline_window
    ) + zscore_threshold * _rolling_stddev("fraud_count", baseline_window)
    return series.select(
        "*",
        *map(rolling_mean, ("txn_count", "fraud_count", "fraud_rate")),
        _rolling_stddev("fraud_rate", baseline_window).alias(
            f"fraud_rate_roll_std_{length}"
        ),
        rolling_mean("avg_amount"),
        zscore.alias("fraud_rate_zscore_like"),
        (col("fraud_count") > count_threshold).alias("fraud_count_spike_flag"),
        (zscore > zscore_threshold).alias("fraud_rate_spike_flag"),
    )


def hourly_monitoring(
    activity: DataFrame,
    hours: int = BASELINE_HOURS,
    zscore_threshold: float = SPIKE_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Build the hourly series with its rolling baseline and spike flags for fraud rate and fraud count."""
    return with_rolling_baseline(
        aggregate_by_period(activity, "hour"), "hour", hours, zscore_threshold
    ).orderBy("hour")


def build_daily_monitoring(
    activity: DataFrame,
    days: int = BASELINE_DAYS,
    zscore_threshold: float = SPIKE_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Build the daily series with its rolling baseline.

    A value included in a baseline of n periods has a z-score of at most (n - 1) / sqrt(n), so the spike flag
    can never be set with the defaults. :func:`detect_spikes_vs_prior_periods` does not have this limitation.
    """
    return (
        with_rolling_baseline(
            aggregate_by_period(activity, "day"), "day", days, zscore_threshold
        )
        .drop(f"avg_amount_roll_mean_{days}", "fraud_count_spike_flag")
        .orderBy("day")
    )


def filter_spike_hours(hourly_report: DataFrame) -> DataFrame:
    """Return the rows of :func:`hourly_monitoring` that have either spike flag set."""
    return hourly_report.filter(
        "fraud_count_spike_flag OR fraud_rate_spike_flag"
    ).select(
        "hour",
        "txn_count",
        "fraud_count",
        "fraud_rate",
        "fraud_rate_zscore_like",
        "fraud_count_spike_flag",
        "fraud_rate_spike_flag",
    )


def detect_spikes_vs_prior_periods(
    activity: DataFrame,
    period: str = "day",
    length: int = BASELINE_DAYS,
    zscore_threshold: float = SPIKE_ZSCORE_THRESHOLD,
) -> DataFrame:
    """Flag fraud rate spikes against a baseline of the previous ``length`` periods, excluding the current one."""
    baseline_window = Window.orderBy(period).rowsBetween(-length, -1)
    zscore = _zscore("fraud_rate", baseline_window)
    return aggregate_by_period(activity, period).select(
        period,
        "txn_count",
        "fraud_count",
        "fraud_rate",
        count("*").over(baseline_window).cast("int").alias(f"baseline_{period}s"),
        avg("fraud_rate").over(baseline_window).alias("baseline_mean"),
        _rolling_stddev("fraud_rate", baseline_window).alias("baseline_std"),
        zscore.alias("zscore"),
        (zscore > zscore_threshold).alias("spike_flag"),
    )


def with_period_risk(
    transactions: DataFrame,
    hourly_report: DataFrame | None,
    daily_report: DataFrame | None,
) -> DataFrame:
    """Add the fraud rate and spike indicators for each row's hour and day; 0 if the report or period is missing.

    These columns are derived from labels, including the row's own, so they would leak the target. They are
    context for analysts only and are excluded from all model input lists.
    """
    for period, report, column_mapping in (
        ("hour", hourly_report, _HOURLY_RISK_COLUMNS),
        ("day", daily_report, _DAILY_RISK_COLUMNS),
    ):
        dtypes = {
            name: "int" if source_col.endswith("_flag") else "double"
            for name, source_col in column_mapping.items()
        }
        if report is None:
            transactions = transactions.withColumns(
                {name: lit(0).cast(dtype) for name, dtype in dtypes.items()}
            )
            continue
        risk_lookup = report.select(
            col(period).alias("_period"),
            *(
                col(column_mapping[name]).cast(dtype).alias(name)
                for name, dtype in dtypes.items()
            ),
        )
        transactions = (
            transactions.join(
                broadcast_if_small(risk_lookup),
                period_column(period) == col("_period"),
                "left",
            )
            .drop("_period")
            .fillna(0, list(column_mapping))
        )
    return transactions
