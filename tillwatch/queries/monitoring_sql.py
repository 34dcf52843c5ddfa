"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.monitoring`."""

from tillwatch.queries.quality_sql import unpivot_metrics_sql
from tillwatch.schema import ACCOUNT_COLUMN_BY_SIDE, BALANCE_FIELDS

DAY_SQL = "floor((step::BIGINT - 1) / 24)::INT"

_FRAUD_LABEL_SQL = "if(isfraud = 1, 'Fraud', 'Non-Fraud') AS fraud_label"
_COUNTS_SQL = "count(*) AS txn_count, sum(isfraud)::BIGINT AS fraud_count"
_TOTAL_AMOUNT_SQL = "coalesce(sum(amount), 0)"
_AMOUNT_QUANTILES_SQL = """
median(amount) AS median_amount, quantile_cont(amount, 0.95) AS q95_amount, quantile_cont(amount, 0.99) AS q99_amount
"""

_OVERALL_METRICS_SQL = f"""
SELECT count(*) AS total_transactions, sum(isfraud) AS total_fraud_transactions, avg(isfraud) AS fraud_rate,
       {_TOTAL_AMOUNT_SQL} AS total_amount, avg(amount) AS average_amount, median(amount) AS median_amount,
       min(step) AS min_step, max(step) AS max_step, max(step) AS total_hours, max({DAY_SQL}) + 1 AS total_days_covered
FROM transactions
"""
OVERALL_SUMMARY_SQL = (
    f"SELECT metric, value FROM ({unpivot_metrics_sql(_OVERALL_METRICS_SQL)})"
)

_AMOUNT_STATS_SQL = """
SELECT min(amount) AS min, quantile_cont(amount, 0.01) AS p01, quantile_cont(amount, 0.05) AS p05,
       quantile_cont(amount, 0.25) AS p25, median(amount) AS median, quantile_cont(amount, 0.75) AS p75,
       quantile_cont(amount, 0.95) AS p95, quantile_cont(amount, 0.99) AS p99, max(amount) AS max,
       avg(amount) AS mean, stddev_samp(amount) AS std
FROM transactions
"""
AMOUNT_DISTRIBUTION_SQL = (
    f"SELECT metric AS statistic, value FROM ({unpivot_metrics_sql(_AMOUNT_STATS_SQL)})"
)

TYPE_SUMMARY_SQL = f"""
SELECT *, txn_count / sum(txn_count) OVER () AS share_of_all_txns,
       coalesce(total_amount / nullif(sum(total_amount) OVER (), 0), 0) AS share_of_all_amount,
       coalesce(fraud_count / nullif(sum(fraud_count) OVER (), 0), 0) AS share_of_all_fraud
FROM (SELECT type, {_COUNTS_SQL}, {_TOTAL_AMOUNT_SQL} AS total_amount, avg(amount) AS avg_amount, {_AMOUNT_QUANTILES_SQL}, avg(isfraud) AS fraud_rate
      FROM transactions WHERE type IS NOT NULL GROUP BY type)
"""

TYPE_RISK_SQL = f"SELECT type, txn_count, fraud_count, avg_amount, median_amount, fraud_rate FROM ({TYPE_SUMMARY_SQL})"

TYPE_LABEL_SHARES_SQL = """
SELECT coalesce(type, 'All') AS type, type IS NULL AS is_total, 1 - fraud_share AS non_fraud_share, fraud_share
FROM (SELECT type, avg(isfraud) AS fraud_share FROM transactions WHERE type IS NOT NULL GROUP BY ROLLUP (type))
"""

AMOUNT_BY_FRAUD_SQL = f"""
SELECT {_FRAUD_LABEL_SQL}, count(*) AS txn_count, avg(amount) AS avg_amount, {_AMOUNT_QUANTILES_SQL}, {_TOTAL_AMOUNT_SQL} AS total_amount
FROM transactions GROUP BY fraud_label
"""

FRAUD_PROFILE_SQL = f"""
SELECT count(*) AS txn_count, avg(amount) AS avg_amount, median(amount) AS median_amount,
       {", ".join(f"avg({name}) AS avg_{name}" for name in BALANCE_FIELDS)},
       {", ".join(f"median({name}) AS median_{name}" for name in BALANCE_FIELDS)},
       avg(step) AS avg_step, median(step) AS median_step, {_FRAUD_LABEL_SQL}
FROM transactions GROUP BY fraud_label
"""

LOG_AMOUNT_HISTOGRAM_SQL = f"""
WITH logs AS (SELECT {_FRAUD_LABEL_SQL}, ln(1 + amount) AS x FROM transactions WHERE amount > -1),
ranges AS (
    SELECT fraud_label, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low,
           (max(x) + margin - low) / 50 AS width
    FROM logs GROUP BY fraud_label),
bins AS (
    SELECT fraud_label, bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
    FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM ranges))
SELECT bins.*, count(x) AS txn_count
FROM bins LEFT JOIN logs ON logs.fraud_label = bins.fraud_label AND x >= bin_low AND (x < bin_high OR bin_no = 50)
GROUP BY ALL
"""

FLAG_VS_ACTUAL_SQL = """
SELECT coalesce(isflaggedfraud::VARCHAR, 'All') AS isflaggedfraud, count(*) FILTER (isfraud = 0) AS label_0,
       count(*) FILTER (isfraud = 1) AS label_1, count(*) AS label_all
FROM transactions GROUP BY ROLLUP (transactions.isflaggedfraud)
"""

_CONFUSION_MATRIX_SQL = """
SELECT count(*) FILTER (isflaggedfraud = 1 AND isfraud = 1) AS true_positives,
       count(*) FILTER (isflaggedfraud = 1 AND isfraud = 0) AS false_positives,
       count(*) FILTER (isflaggedfraud = 0 AND isfraud = 1) AS false_negatives,
       count(*) FILTER (isflaggedfraud = 0 AND isfraud = 0) AS true_negatives,
       coalesce(avg(isfraud) FILTER (isflaggedfraud = 1), 0) AS precision,
       coalesce(avg(isflaggedfraud) FILTER (isfraud = 1), 0) AS recall,
       coalesce(avg(isflaggedfraud) FILTER (isfraud = 0), 0) AS false_positive_rate,
       avg(isflaggedfraud) AS alert_rate
FROM transactions
"""
RULE_FLAG_EVALUATION_SQL = (
    f"SELECT metric, value FROM ({unpivot_metrics_sql(_CONFUSION_MATRIX_SQL)})"
)

RULE_FLAG_BY_TYPE_SQL = f"""
SELECT type, {_COUNTS_SQL}, sum(isflaggedfraud)::BIGINT AS flagged_count, avg(isfraud) AS fraud_rate,
       avg(isflaggedfraud) AS flag_rate
FROM transactions WHERE type IS NOT NULL GROUP BY type
"""


def _account_summary_sql(account_col: str, amount_alias: str) -> str:
    return f"""
    SELECT {account_col}, count(*) AS txn_count, {_TOTAL_AMOUNT_SQL} AS {amount_alias}, avg(amount) AS avg_amount,
           sum(isfraud)::BIGINT AS fraud_count, min(step) AS first_step, max(step) AS last_step,
           avg(isfraud) AS fraud_rate, max(step) - min(step) AS active_span_steps
    FROM transactions WHERE {account_col} IS NOT NULL GROUP BY {account_col}
    """


def _top_accounts_sql(order_by: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{side}' AS side, row_number() OVER (ORDER BY {order_by}, {account_col})::INT AS place, {account_col} AS account,
               txn_count, fraud_count, fraud_rate, total_amount, avg_amount, first_step, last_step
        FROM ({_account_summary_sql(account_col, "total_amount")}) QUALIFY place <= 20
        """ for side, account_col in ACCOUNT_COLUMN_BY_SIDE.items())


SENDER_SUMMARY_SQL = _account_summary_sql("nameorig", "total_sent")
RECEIVER_SUMMARY_SQL = _account_summary_sql("namedest", "total_received")
TOP_FRAUD_ACCOUNTS_SQL = _top_accounts_sql("fraud_count DESC, txn_count DESC")
TOP_ACTIVE_ACCOUNTS_SQL = _top_accounts_sql(
    "txn_count DESC, round(total_amount, 2) DESC"
)


def _period_totals_sql(period: str, period_expr: str) -> str:
    return f"""
    SELECT {period_expr} AS {period}, {_COUNTS_SQL}, {_TOTAL_AMOUNT_SQL} AS total_amount, avg(amount) AS avg_amount,
           coalesce(sum(amount) FILTER (isfraud = 1), 0) AS fraud_amount, fraud_count / txn_count AS fraud_rate,
           coalesce(fraud_amount / nullif(total_amount, 0), 0) AS fraud_amount_share
    FROM transactions GROUP BY 1
    """


def _monitoring_sql(period: str, period_expr: str, window_size: int) -> str:
    return f"""
    SELECT *, avg(txn_count) OVER baseline AS txn_count_roll_mean_{window_size},
           avg(fraud_count) OVER baseline AS fraud_count_roll_mean_{window_size},
           avg(fraud_rate) OVER baseline AS fraud_rate_roll_mean_{window_size},
           if(min(fraud_rate) OVER baseline = max(fraud_rate) OVER baseline, 0, stddev_samp(fraud_rate) OVER baseline)
               AS fraud_rate_roll_std_{window_size},
           avg(avg_amount) OVER baseline AS avg_amount_roll_mean_{window_size},
           coalesce((fraud_rate - fraud_rate_roll_mean_{window_size}) / nullif(fraud_rate_roll_std_{window_size}, 0), 0)
               AS fraud_rate_zscore_like,
           fraud_count > fraud_count_roll_mean_{window_size} + 3 * coalesce(stddev_samp(fraud_count) OVER baseline, 0)
               AS fraud_count_spike_flag,
           fraud_rate_zscore_like > 3 AS fraud_rate_spike_flag
    FROM ({_period_totals_sql(period, period_expr)})
    WINDOW baseline AS (ORDER BY {period} ROWS {window_size - 1} PRECEDING)
    """


def type_series_sql(table: str, period: str, period_expr: str) -> str:
    """Return SQL that aggregates ``table`` by period and transaction type."""
    return f"""
    SELECT {period_expr} AS {period}, type, {_COUNTS_SQL}, {_TOTAL_AMOUNT_SQL} AS total_amount, avg(isfraud) AS fraud_rate
    FROM {table} WHERE type IS NOT NULL GROUP BY 1, 2
    """


DAILY_TOTALS_SQL = _period_totals_sql("day", DAY_SQL)
HOURLY_MONITORING_SQL = _monitoring_sql("hour", "step", 24)
DAILY_MONITORING_SQL = f"""
SELECT * EXCLUDE (avg_amount_roll_mean_7, fraud_count_spike_flag) FROM ({_monitoring_sql("day", DAY_SQL, 7)})
"""
HOURLY_BY_TYPE_SQL = type_series_sql("transactions", "hour", "step")
DAILY_BY_TYPE_SQL = type_series_sql("transactions", "day", DAY_SQL)

SPIKE_HOURS_SQL = f"""
SELECT hour, txn_count, fraud_count, fraud_rate, fraud_rate_zscore_like, fraud_count_spike_flag, fraud_rate_spike_flag
FROM ({HOURLY_MONITORING_SQL}) WHERE fraud_count_spike_flag OR fraud_rate_spike_flag
"""

DAILY_SPIKES_SQL = f"""
SELECT day, txn_count, fraud_count, fraud_rate, count(*) OVER baseline::INT AS baseline_days,
       avg(fraud_rate) OVER baseline AS baseline_mean,
       if(min(fraud_rate) OVER baseline < max(fraud_rate) OVER baseline, stddev_samp(fraud_rate) OVER baseline, 0)
           AS baseline_std,
       coalesce((fraud_rate - baseline_mean) / nullif(baseline_std, 0), 0) AS zscore, zscore > 3 AS spike_flag
FROM ({DAILY_TOTALS_SQL})
WINDOW baseline AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

PERIOD_RISK_SQL = f"""
SELECT row_id, step, days.day, hours.fraud_rate AS hour_risk_rate, hours.fraud_rate_spike_flag::INT AS hour_rate_spike,
       hours.fraud_count_spike_flag::INT AS hour_count_spike, days.fraud_rate AS day_risk_rate,
       days.fraud_rate_zscore_like AS day_risk_zscore
FROM transactions
JOIN ({HOURLY_MONITORING_SQL}) AS hours ON hours.hour = step
JOIN ({DAILY_MONITORING_SQL}) AS days ON days.day = {DAY_SQL}
"""

_NO_TOTALS = ("NULL", "NULL", "NULL")
_ALL_TOTALS = ("txn_count", "fraud_count", "total_amount")
_REPORTS = {
    "overall_summary": (OVERALL_SUMMARY_SQL, *_NO_TOTALS),
    "amount_distribution_summary": (AMOUNT_DISTRIBUTION_SQL, *_NO_TOTALS),
    "type_summary": (TYPE_SUMMARY_SQL, *_ALL_TOTALS),
    "amount_by_fraud": (AMOUNT_BY_FRAUD_SQL, "txn_count", "NULL", "total_amount"),
    "fraud_profile": (FRAUD_PROFILE_SQL, "txn_count", "NULL", "NULL"),
    "flag_vs_actual_counts": (FLAG_VS_ACTUAL_SQL, *_NO_TOTALS),
    "flagged_fraud_evaluation": (RULE_FLAG_EVALUATION_SQL, *_NO_TOTALS),
    "flagged_vs_actual_by_type": (
        RULE_FLAG_BY_TYPE_SQL,
        "txn_count",
        "fraud_count",
        "NULL",
    ),
    "origin_account_summary": (
        SENDER_SUMMARY_SQL,
        "txn_count",
        "fraud_count",
        "total_sent",
    ),
    "destination_account_summary": (
        RECEIVER_SUMMARY_SQL,
        "txn_count",
        "fraud_count",
        "total_received",
    ),
    "hourly_monitoring": (HOURLY_MONITORING_SQL, *_ALL_TOTALS),
    "daily_monitoring": (DAILY_MONITORING_SQL, *_ALL_TOTALS),
    "hourly_type_monitoring": (HOURLY_BY_TYPE_SQL, *_ALL_TOTALS),
    "daily_type_monitoring": (DAILY_BY_TYPE_SQL, *_ALL_TOTALS),
}
CONTROL_TOTALS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, sum({txn_count_expr})::BIGINT AS txn_total,
               sum({fraud_count_expr})::BIGINT AS fraud_total, sum({amount_expr})::DOUBLE AS amount_total FROM ({report_sql})"""
    for name, (
        report_sql,
        txn_count_expr,
        fraud_count_expr,
        amount_expr,
    ) in _REPORTS.items()
)
