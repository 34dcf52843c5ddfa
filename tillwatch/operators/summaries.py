"""Summary reports over all transactions: volume, amounts, transaction types, fraud labels and rule flags.

Reports that take ``activity`` accept raw transactions or their rollup. Reports with exact quantiles need raw
transactions; a job that builds several can pass ``rollup`` and the result of :func:`compute_shared_quantiles`
to avoid repeated scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.arithmetic import indicator, safe_ratio, total
from tillwatch.functions.clock import day_index
from tillwatch.functions.formatting import (
    format_count,
    format_currency,
    format_percent,
    fraud_label,
)
from tillwatch.operators.activity import totals
from tillwatch.operators.profiling import finalize_numeric_profile
from tillwatch.operators.quantiles import (
    MEDIAN,
    MOMENT_COLUMNS,
    compute_exact_quantiles,
)
from tillwatch.operators.reshape import unpivot_metrics
from tillwatch.schema import BALANCE_FIELDS
from tillwatch.sources.scratch import broadcast_if_small, settle

TOTAL_LABEL = "All"
AMOUNT_PERCENTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "median": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
}
PROFILED_FIELDS = ("amount", *BALANCE_FIELDS, "step")
HISTOGRAM_BINS = 50

_AMOUNT_SUMMARY_QUANTILES = {
    "median_amount": 0.5,
    "q95_amount": 0.95,
    "q99_amount": 0.99,
}
# The (grouping key, column) pairs for which the reports need quantiles. A key of None means no grouping.
_QUANTILE_GROUPINGS = (
    (None, "amount"),
    ("type", "amount"),
    *(("fraud_label", name) for name in PROFILED_FIELDS),
)


def compute_shared_quantiles(transactions: DataFrame) -> DataFrame:
    """Precompute quantiles and moments for all reports in this module, with one histogram and one pass to fetch values."""
    grouping_structs = (
        struct(
            lit(grouping_index).alias("view"),
            (col(key) if key else lit("")).alias("segment"),
            col(name).cast("double").alias("number"),
        )
        for grouping_index, (key, name) in enumerate(_QUANTILE_GROUPINGS)
    )
    unpivoted_df = (
        _with_fraud_label(transactions)
        .select(inline(array(*grouping_structs)))
        .filter("segment IS NOT NULL")
    )
    return settle(
        compute_exact_quantiles(
            unpivoted_df,
            ["number"],
            AMOUNT_PERCENTILES,
            ["view", "segment"],
            moments=True,
        )
    )


def _get_or_compute_quantiles(
    df: DataFrame,
    shared_quantiles: DataFrame | None,
    key: str | None,
    columns: Sequence[str],
    levels: Mapping[str, float],
) -> DataFrame:
    """Return exact quantiles and moments per non-null ``key``, reusing ``shared_quantiles`` if provided."""
    if shared_quantiles is None:
        filtered_df = df.filter(isnotnull(key)) if key else df
        return compute_exact_quantiles(
            filtered_df, columns, levels, [key] if key else [], moments=True
        )
    column_by_level = {level: name for name, level in AMOUNT_PERCENTILES.items()}
    return shared_quantiles.filter(
        col("view").isin([_QUANTILE_GROUPINGS.index((key, name)) for name in columns])
    ).select(
        *([col("segment").alias(key)] if key else []),
        get(lit([name for _, name in _QUANTILE_GROUPINGS]), "view").alias(
            "column_name"
        ),
        *(col(column_by_level[level]).alias(name) for name, level in levels.items()),
        "value_count",
        *MOMENT_COLUMNS,
    )


def overall_summary(
    transactions: DataFrame,
    rollup: DataFrame | None = None,
    shared_quantiles: DataFrame | None = None,
) -> DataFrame:
    """Return ten top-level metrics as ``(metric, value)``. Hours and days count from step 1, not from the first row."""
    median_df = _get_or_compute_quantiles(
        transactions, shared_quantiles, None, ["amount"], MEDIAN
    ).select("median")
    metrics_df = totals(transactions if rollup is None else rollup).select(
        col("txn_count").alias("total_transactions"),
        col("fraud_count").alias("total_fraud_transactions"),
        "fraud_rate",
        "total_amount",
        col("avg_amount").alias("average_amount"),
        median_df.scalar().alias("median_amount"),
        col("first_step").alias("min_step"),
        col("last_step").alias("max_step"),
        col("last_step").alias("total_hours"),
        (day_index("last_step") + 1).alias("total_days_covered"),
    )
    return unpivot_metrics(metrics_df)


def compute_amount_distribution(
    transactions: DataFrame, shared_quantiles: DataFrame | None = None
) -> DataFrame:
    """Return the amounts' min, max, exact percentiles, mean and sample standard deviation as ``(statistic, value)``."""
    profile_df = finalize_numeric_profile(
        _get_or_compute_quantiles(
            transactions, shared_quantiles, None, ["amount"], AMOUNT_PERCENTILES
        ),
        ["amount"],
    )
    return unpivot_metrics(
        profile_df, ["min", *AMOUNT_PERCENTILES, "max", "mean", "std"], name="statistic"
    )


def _totals_with_quantiles(
    transactions: DataFrame,
    activity: DataFrame,
    key: str,
    levels: Mapping[str, float],
    shared_quantiles: DataFrame | None = None,
) -> DataFrame:
    quantiles_df = _get_or_compute_quantiles(
        transactions, shared_quantiles, key, ["amount"], levels
    )
    return totals(activity.filter(isnotnull(key)), key).join(quantiles_df, key, "left")


def type_summary(
    transactions: DataFrame,
    rollup: DataFrame | None = None,
    shared_quantiles: DataFrame | None = None,
) -> DataFrame:
    """Summarize volume, amount and fraud per type, with shares across non-null types, by descending fraud rate."""
    activity = transactions if rollup is None else rollup
    metric_by_share_column = {
        "share_of_all_txns": "txn_count",
        "share_of_all_amount": "total_amount",
        "share_of_all_fraud": "fraud_count",
    }
    global_window = Window.partitionBy()
    return (
        _totals_with_quantiles(
            transactions, activity, "type", _AMOUNT_SUMMARY_QUANTILES, shared_quantiles
        )
        .select(
            "type",
            "txn_count",
            "fraud_count",
            "total_amount",
            "avg_amount",
            *_AMOUNT_SUMMARY_QUANTILES,
            "fraud_rate",
            *(
                safe_ratio(metric, F.sum(metric).over(global_window)).alias(
                    share_column
                )
                for share_column, metric in metric_by_share_column.items()
            ),
        )
        .orderBy(desc("fraud_rate"), "type")
    )


def compute_type_risk(transactions: DataFrame) -> DataFrame:
    """Return each type's fraud rate and mean and median amount, ordered by descending fraud rate."""
    return (
        _totals_with_quantiles(
            transactions, transactions, "type", {"median_amount": 0.5}
        )
        .select(
            "type",
            "txn_count",
            "fraud_count",
            "avg_amount",
            "median_amount",
            "fraud_rate",
        )
        .orderBy(desc("fraud_rate"), "type")
    )


def _with_fraud_label(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_label", fraud_label())


def amount_by_fraud(
    transactions: DataFrame,
    rollup: DataFrame | None = None,
    shared_quantiles: DataFrame | None = None,
) -> DataFrame:
    """Return the transaction count and the mean, median, upper percentiles and sum of amounts per fraud label."""
    activity = _with_fraud_label(transactions if rollup is None else rollup)
    summary_df = _totals_with_quantiles(
        _with_fraud_label(transactions),
        activity,
        "fraud_label",
        _AMOUNT_SUMMARY_QUANTILES,
        shared_quantiles,
    )
    return summary_df.select(
        "fraud_label",
        "txn_count",
        "avg_amount",
        *_AMOUNT_SUMMARY_QUANTILES,
        "total_amount",
    )


def fraud_profile(
    transactions: DataFrame, shared_quantiles: DataFrame | None = None
) -> DataFrame:
    """Return the mean and exact median of amount, balances and step per fraud label."""
    agg_exprs = {
        f"{prefix}_{name}": F.max(when(col("column_name") == name, col(statistic)))
        for columns in (["amount"], BALANCE_FIELDS, ["step"])
        for prefix, statistic in (("avg", "mean"), ("median", "median"))
        for name in columns
    }
    agg_exprs = {
        "txn_count": F.max(col("value_count") + col("missing_count")),
        **agg_exprs,
    }
    return (
        _get_or_compute_quantiles(
            _with_fraud_label(transactions),
            shared_quantiles,
            "fraud_label",
            PROFILED_FIELDS,
            MEDIAN,
        )
        .groupBy("fraud_label")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(*agg_exprs, "fraud_label")
    )


def _count_labels_by(activity: DataFrame, key: str) -> DataFrame:
    """Count transactions per fraud label for each non-null ``key``, and add a grand total row."""
    return (
        totals(activity.filter(isnotnull(key)), key)
        .withColumn("is_total", explode(lit([False, True])))
        .groupBy(
            when(col("is_total"), TOTAL_LABEL)
            .otherwise(col(key).cast("string"))
            .alias(key),
            "is_total",
        )
        .agg(
            total(F.expr("txn_count - fraud_count")).alias("label_0"),
            total("fraud_count").alias("label_1"),
            total("txn_count").alias("label_all"),
        )
    )


def compute_type_label_shares(activity: DataFrame) -> DataFrame:
    """Return the non-fraud and fraud shares within each type, with a grand total row."""
    return _count_labels_by(activity, "type").select(
        "type",
        "is_total",
        safe_ratio("label_0", "label_all").alias("non_fraud_share"),
        safe_ratio("label_1", "label_all").alias("fraud_share"),
    )


def flag_vs_actual_counts(activity: DataFrame) -> DataFrame:
    """Cross-tabulate the service's rule flag against the confirmed fraud label, with totals."""
    return _count_labels_by(activity, "isflaggedfraud").drop("is_total")


def flagged_fraud_evaluation(activity: DataFrame) -> DataFrame:
    """Evaluate the rule flag as a binary classifier, returning ``(metric, value)``. Division by zero gives 0."""
    txn_count, fraud_count, flagged_count, true_positives = map(
        col, ("txn_count", "fraud_count", "flagged_count", "flagged_fraud_count")
    )
    false_positives = flagged_count - true_positives
    metrics_df = totals(activity).select(
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (fraud_count - true_positives).alias("false_negatives"),
        (txn_count - fraud_count - false_positives).alias("true_negatives"),
        safe_ratio(true_positives, flagged_count).alias("precision"),
        safe_ratio(true_positives, fraud_count).alias("recall"),
        safe_ratio(false_positives, txn_count - fraud_count).alias(
            "false_positive_rate"
        ),
        safe_ratio(flagged_count, txn_count).alias("alert_rate"),
    )
    return unpivot_metrics(metrics_df)


def compare_flag_rates_by_type(activity: DataFrame) -> DataFrame:
    """Compare the rule flag rate with the fraud rate for each type."""
    return totals(activity.filter("type IS NOT NULL"), "type").select(
        "type",
        "txn_count",
        "fraud_count",
        "flagged_count",
        "fraud_rate",
        safe_ratio("flagged_count", "txn_count").alias("flag_rate"),
    )


def build_log_amount_histogram(
    transactions: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram of ln(1 + amount) over each fraud label's own range, including empty bins."""
    log_amounts_df = _with_fraud_label(transactions.filter("amount > -1")).select(
        "fraud_label", ln(1 + col("amount")).alias("x")
    )
    padding = when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    low = F.min("x") - padding
    high = F.max("x") + padding
    ranges_df = settle(
        log_amounts_df.groupBy("fraud_label").agg(
            low.alias("low"), ((high - low) / num_bins).alias("width")
        )
    )

    def bin_edge(index):
        return col("low") + index * col("width")

    # Floating-point division can be off by one at a bin edge, so correct the index against the reported edges.
    log_amount = col("x")
    approx_index = floor(try_divide(col("x") - col("low"), "width"))
    bin_no = (
        approx_index
        + indicator(log_amount >= bin_edge(approx_index))
        + indicator(log_amount >= bin_edge(approx_index + 1))
    )
    binned_df = log_amounts_df.join(
        broadcast_if_small(ranges_df), "fraud_label"
    ).select(
        *ranges_df.columns,
        least(bin_no, lit(num_bins)).cast("int").alias("bin_no"),
        lit(1).alias("hit"),
    )
    all_bins_df = ranges_df.select(
        "*",
        explode(sequence(lit(1), lit(num_bins))).alias("bin_no"),
        lit(0).alias("hit"),
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin_no")
        .agg(F.sum("hit").alias("txn_count"))
        .select(
            "fraud_label",
            "bin_no",
            bin_edge(col("bin_no") - 1).alias("bin_low"),
            bin_edge(col("bin_no")).alias("bin_high"),
            "txn_count",
        )
    )


def with_display_value(metrics_df: DataFrame, percent_decimals: int) -> DataFrame:
    """Add ``display_value``: each ``value`` formatted as a percentage, currency or count based on its ``metric`` name."""
    metric, value = col("metric"), col("value")
    return metrics_df.withColumn(
        "display_value",
        when(
            metric.endswith("_rate") | metric.startswith("share_of_"),
            format_percent(value, percent_decimals),
        )
        .when(metric.endswith("_amount"), format_currency(value))
        .otherwise(format_count(value)),
    )
