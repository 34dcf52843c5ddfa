"""Build and write the fourteen monitoring reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from tillwatch.functions.arithmetic import total
from tillwatch.operators import accounts, periods, summaries
from tillwatch.operators.activity import build_rollup
from tillwatch.operators.reshape import union_all
from tillwatch.session import run_concurrently
from tillwatch.sources.reports import read_optional_report, write_reports
from tillwatch.sources.scratch import checkpoint


def get_report_builders(
    transactions: DataFrame, share_quantiles: bool = True
) -> dict[str, Callable[[], DataFrame]]:
    """Return the builder function for each report, keyed by report name.

    Except in the two account reports, all additive metrics share one scan of the ledger. All quantiles share two
    scans, or three where the values are densely distributed.
    """

    def compute_quantiles() -> DataFrame | None:
        return (
            summaries.compute_shared_quantiles(transactions)
            if share_quantiles
            else None
        )

    rollup, quantiles = run_concurrently(
        transactions.sparkSession,
        [lambda: checkpoint(build_rollup(transactions)), compute_quantiles],
    )
    return {
        "fraud_profile": lambda: summaries.fraud_profile(transactions, quantiles),
        "type_summary": lambda: summaries.type_summary(transactions, rollup, quantiles),
        "overall_summary": lambda: summaries.overall_summary(
            transactions, rollup, quantiles
        ),
        "amount_distribution_summary": lambda: summaries.compute_amount_distribution(
            transactions, quantiles
        ),
        "amount_by_fraud": lambda: summaries.amount_by_fraud(
            transactions, rollup, quantiles
        ),
        "origin_account_summary": lambda: accounts.account_summary(
            transactions, "sender"
        ),
        "destination_account_summary": lambda: accounts.account_summary(
            transactions, "receiver"
        ),
        "flag_vs_actual_counts": lambda: summaries.flag_vs_actual_counts(
            rollup
        ).orderBy("isflaggedfraud"),
        "flagged_fraud_evaluation": lambda: summaries.flagged_fraud_evaluation(rollup),
        "flagged_vs_actual_by_type": lambda: summaries.compare_flag_rates_by_type(
            rollup
        ).orderBy("type"),
        "hourly_monitoring": lambda: periods.hourly_monitoring(rollup),
        "daily_monitoring": lambda: periods.build_daily_monitoring(rollup),
        "hourly_type_monitoring": lambda: periods.aggregate_by_period_and_type(
            rollup, "hour"
        ).orderBy("hour", "type"),
        "daily_type_monitoring": lambda: periods.aggregate_by_period_and_type(
            rollup, "day"
        ).orderBy("day", "type"),
    }


def run_monitoring(
    transactions: DataFrame, output_dir: str, *report_names: str
) -> dict[str, DataFrame]:
    """Write all monitoring reports, or only those in ``report_names``, and return the saved reports."""
    builders = get_report_builders(transactions, share_quantiles=not report_names)
    return write_reports(
        transactions.sparkSession,
        {name: builders[name] for name in report_names or builders},
        output_dir,
    )


def compute_control_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each report's row count and transaction, fraud and amount totals; null if it has no such column."""

    def sum_first_available(
        report: DataFrame, data_type: str, *candidate_cols: str
    ) -> Column:
        available_cols = [name for name in candidate_cols if name in report.columns]
        return (total(available_cols[0]) if available_cols else lit(None)).cast(
            data_type
        )

    return union_all(
        report.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_first_available(report, "bigint", "txn_count").alias("txn_total"),
            sum_first_available(report, "bigint", "fraud_count").alias("fraud_total"),
            sum_first_available(
                report, "double", "total_amount", "total_sent", "total_received"
            ).alias("amount_total"),
        )
        for name, report in reports.items()
    )


def with_saved_period_risk(transactions: DataFrame, report_dir: str) -> DataFrame:
    """Enrich transactions with hourly and daily risk from the reports in ``report_dir``, skipping missing reports."""
    spark = transactions.sparkSession
    hourly, daily = (
        read_optional_report(spark, report_dir, name)
        for name in ("hourly_monitoring", "daily_monitoring")
    )
    return periods.with_period_risk(transactions, hourly, daily)
