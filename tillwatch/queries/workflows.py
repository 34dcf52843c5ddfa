"""Jobs that span several pipeline phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.anomaly import TOPK_REPORT
from tillwatch.plans.audit import run_audit
from tillwatch.plans.business import build_business_summary
from tillwatch.plans.modeling import METRICS_REPORT
from tillwatch.plans.monitoring import run_monitoring
from tillwatch.plans.phases import Workflow
from tillwatch.queries import inputs, scoring
from tillwatch.session import run_concurrently
from tillwatch.sources.reports import write_report
from tillwatch.sources.scratch import create_scratch_folder


def all_phases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five phases from the CSV exports, and return the row count of every saved artifact."""
    return Workflow(
        spark,
        inputs.unpack_export_archive(spark, data_dir),
        create_scratch_folder(spark, "workflow"),
    ).run()


def business_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit, type, rule-flag, alert and model reports, then summarize their key metrics."""
    ledger_df = inputs.transactions(spark, data_dir)
    output_dir = create_scratch_folder(spark, "reports")
    run_concurrently(
        spark,
        [
            lambda: write_report(
                scoring.model_leaderboard(spark, data_dir),
                f"{output_dir}/modeling",
                METRICS_REPORT,
            ),
            lambda: write_report(
                scoring.precision_at_k(spark, data_dir),
                f"{output_dir}/anomaly",
                TOPK_REPORT,
            ),
            lambda: run_monitoring(
                ledger_df,
                f"{output_dir}/monitoring",
                "type_summary",
                "flagged_fraud_evaluation",
            ),
            lambda: run_audit(ledger_df, f"{output_dir}/audit", "audit_summary"),
        ],
    )
    return build_business_summary(spark, output_dir)
