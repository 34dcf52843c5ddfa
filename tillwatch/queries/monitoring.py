"""Monitoring queries by amount, transaction type, fraud label, account and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import day_index
from tillwatch.operators import accounts, periods, summaries
from tillwatch.operators.reshape import to_report_section, union_all
from tillwatch.plans.monitoring import (
    compute_control_totals,
    run_monitoring,
    with_saved_period_risk,
)
from tillwatch.queries.inputs import transactions
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import create_scratch_folder


def monitoring_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 14 monitoring reports and return the control totals of the saved output."""
    return compute_control_totals(
        run_monitoring(
            transactions(spark, data_dir), create_scratch_folder(spark, "monitoring")
        )
    )


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall transaction count, fraud rate, amount statistics and time range."""
    return summaries.overall_summary(transactions(spark, data_dir))


def amount_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact percentiles, mean and standard deviation of transaction amounts."""
    return summaries.compute_amount_distribution(transactions(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, amount and fraud by transaction type, including each type's share of the total."""
    return summaries.type_summary(transactions(spark, data_dir))


def type_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate and the mean and median amount for each transaction type."""
    return summaries.compute_type_risk(transactions(spark, data_dir))


def type_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud and non-fraud shares for each transaction type and overall."""
    return summaries.compute_type_label_shares(transactions(spark, data_dir))


def amount_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean, median and upper percentiles of fraud and non-fraud amounts."""
    return summaries.amount_by_fraud(transactions(spark, data_dir))


def fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median of amount, balances and step for each fraud label."""
    return summaries.fraud_profile(transactions(spark, data_dir))


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of log-transformed amounts for each fraud label."""
    return summaries.build_log_amount_histogram(transactions(spark, data_dir))


def formatted_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall and per-type summaries, with each metric also formatted as a currency, percentage or count."""
    transactions_df = transactions(spark, data_dir)
    overall_df, by_type_df = run_concurrently(
        spark,
        [
            lambda: summaries.overall_summary(transactions_df),
            lambda: summaries.type_summary(transactions_df),
        ],
    )
    sections = [
        summaries.with_display_value(
            to_report_section(overall_df, "overall_summary"), percent_decimals=4
        ),
        summaries.with_display_value(
            to_report_section(by_type_df, "type_summary", "type"), percent_decimals=2
        ),
    ]
    return union_all(sections).withColumnRenamed("section", "report")


def flag_vs_actual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the rule flag against the confirmed fraud label, with totals."""
    return summaries.flag_vs_actual_counts(transactions(spark, data_dir))


def flagged_fraud_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule flag's confusion matrix, precision, recall, false positive rate and alert rate."""
    return summaries.flagged_fraud_evaluation(transactions(spark, data_dir))


def flagged_vs_actual_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule flag rate with the fraud rate for each transaction type."""
    return summaries.compare_flag_rates_by_type(transactions(spark, data_dir))


def origin_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity, amount sent and fraud for each sender."""
    return accounts.account_summary(transactions(spark, data_dir), "sender")


def destination_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity, amount received and fraud for each receiver."""
    return accounts.account_summary(transactions(spark, data_dir), "receiver")


def top_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 senders and top 20 receivers by fraud count."""
    return accounts.top_fraud_accounts(transactions(spark, data_dir))


def top_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 senders and top 20 receivers by transaction count."""
    return accounts.get_top_active_accounts(transactions(spark, data_dir))


def hourly_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and fraud with spike flags and a rolling baseline of the last 24 observed hours."""
    return periods.hourly_monitoring(transactions(spark, data_dir))


def daily_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, fraud and losses with a rolling baseline of the last seven observed days."""
    return periods.build_daily_monitoring(transactions(spark, data_dir))


def fraud_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amount, fraud and losses by day, without rolling baselines."""
    return periods.aggregate_by_period(transactions(spark, data_dir), "day")


def hourly_type_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amount and fraud by hour and transaction type."""
    return periods.aggregate_by_period_and_type(transactions(spark, data_dir), "hour")


def daily_type_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amount and fraud by day and transaction type."""
    return periods.aggregate_by_period_and_type(transactions(spark, data_dir), "day")


def spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which the fraud count or rate spiked above its rolling baseline."""
    return periods.filter_spike_hours(hourly_monitoring(spark, data_dir))


def daily_spikes_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily fraud rate spikes against the prior seven days, excluding the current day so the threshold is reachable."""
    return periods.detect_spikes_vs_prior_periods(transactions(spark, data_dir))


def period_risk_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with hourly and daily fraud rates and spike indicators from the saved reports."""
    transactions_df = transactions(spark, data_dir)
    output_dir = create_scratch_folder(spark, "monitoring")
    run_monitoring(transactions_df, output_dir, "hourly_monitoring", "daily_monitoring")
    return with_saved_period_risk(
        transactions_df.select("row_id", "step", day_index().alias("day")), output_dir
    )
