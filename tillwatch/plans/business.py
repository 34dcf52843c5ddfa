"""Key metrics for stakeholders, built entirely from saved reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.evaluation import MODEL_METRICS
from tillwatch.operators.reshape import to_report_section, union_all
from tillwatch.plans.anomaly import TOPK_REPORT
from tillwatch.plans.modeling import METRICS_REPORT
from tillwatch.sources.reports import read_optional_report, read_report


@dataclass(frozen=True)
class _SectionSpec:
    name: str
    phase: str
    report: str
    subject: str | None = None
    metrics: Sequence[str] | None = None
    optional: bool = False


_TYPE_METRICS = (
    "txn_count",
    "fraud_count",
    "fraud_rate",
    "share_of_all_txns",
    "share_of_all_fraud",
)
_SECTIONS = (
    _SectionSpec("audit", "audit", "audit_summary"),
    _SectionSpec("type", "monitoring", "type_summary", "type", _TYPE_METRICS),
    _SectionSpec("rule_flag", "monitoring", "flagged_fraud_evaluation"),
    _SectionSpec("anomaly", "anomaly", TOPK_REPORT, "top_k", optional=True),
    _SectionSpec(
        "model", "modeling", METRICS_REPORT, "model", MODEL_METRICS, optional=True
    ),
)


def build_business_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build a ``(section, subject, metric, value)`` table from the phase directories under ``output_dir``.

    The audit, type and rule-flag reports are required. Detection phases that have not run are skipped.
    """
    sections = []
    for spec in _SECTIONS:
        read_fn = read_optional_report if spec.optional else read_report
        report = read_fn(spark, f"{output_dir}/{spec.phase}", spec.report)
        if report is not None:
            sections.append(
                to_report_section(report, spec.name, spec.subject, spec.metrics)
            )
    return union_all(sections)
