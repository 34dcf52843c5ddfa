"""Data quality audit of the ledger, with incremental counter updates as batches arrive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwatch.functions.arithmetic import safe_ratio
from tillwatch.operators import audit
from tillwatch.operators.reshape import to_report_section, union_all
from tillwatch.session import run_concurrently
from tillwatch.sources.batches import BatchLog
from tillwatch.sources.reports import write_reports
from tillwatch.sources.scratch import settle

# Key column of each audit report, or None if it has no key.
REPORT_KEY_COLUMNS = {
    "audit_summary": None,
    "missing_values": "column_name",
    "duplicate_rows": None,
    "flag_summary": "flag_name",
    "class_balance": "isfraud",
    "type_risk_summary": "type",
}


def run_audit(
    transactions: DataFrame,
    output_dir: str,
    *report_names: str,
    chunk_rows: int = audit.CHUNK_ROWS,
) -> dict[str, DataFrame]:
    """Write all six audit reports, or only those in ``report_names``, and return the saved reports.

    The input is scanned twice: once to aggregate the counters and once to count duplicates.
    """
    spark = transactions.sparkSession
    scans = [
        audit.aggregate_audit_counters(transactions, ["type", "isfraud"]),
        audit.count_duplicate_rows(transactions),
    ]
    counters, duplicates = run_concurrently(
        spark, [partial(settle, scan) for scan in scans]
    )
    builders = {
        "audit_summary": lambda: audit.audit_summary(counters, duplicates, chunk_rows),
        "missing_values": lambda: audit.missing_values(counters),
        "duplicate_rows": lambda: duplicates,
        "flag_summary": lambda: audit.flag_summary(counters),
        "class_balance": lambda: audit.summarize_class_balance(counters),
        "type_risk_summary": lambda: audit.summarize_type_risk(counters),
    }
    return write_reports(
        spark, {name: builders[name] for name in report_names or builders}, output_dir
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the audit reports into one long-format table of ``(report, subject, metric, value)``."""
    sections = (
        to_report_section(report, name, REPORT_KEY_COLUMNS[name])
        for name, report in reports.items()
    )
    return union_all(sections).withColumnRenamed("section", "report")


class IncrementalAudit:
    """Persisted audit counters, updated for each new batch without rescanning earlier data."""

    _OPENING = "ledger"

    def __init__(self, spark: SparkSession, state_dir: str):
        self._totals = BatchLog(
            spark,
            state_dir,
            "batch_no int, counter string, batch_count bigint, running_count bigint",
        )

    def start(self, transactions: DataFrame) -> None:
        """Initialize the counters from the ledger. Does nothing if they are already initialized."""
        if not self._totals.has(self._OPENING):
            counts = audit.unpivot_counters(
                audit.aggregate_audit_counters(transactions)
            ).withColumn("running_count", col("batch_count"))
            self._totals.append(self._OPENING, counts)

    def add(self, feed: DataFrame) -> None:
        """Add the pending batches of ``feed`` in ascending ``batch_no`` order, aggregating them in a single scan."""
        pending = self._totals.pending(feed)
        counters = audit.aggregate_audit_counters(
            feed.filter(col("batch_no").isin(pending)), ["batch_no"]
        )
        counts = settle(audit.unpivot_counters(counters, ["batch_no"]))
        for batch_no in pending:
            totals = audit.merge_running_counts(
                self._totals.latest(), counts.filter(col("batch_no") == batch_no)
            )
            self._totals.append(batch_no, totals.withColumn("batch_no", lit(batch_no)))

    def history(self) -> DataFrame:
        """Return the batch count, running count and running rate (per cumulative row) for each batch and counter."""
        running_row_count = F.max(
            expr("IF(counter = 'rows', running_count, NULL)")
        ).over(Window.partitionBy("batch_no"))
        batches = self._totals.read().filter("batch_no IS NOT NULL")
        return batches.withColumn(
            "running_rate", safe_ratio("running_count", running_row_count)
        )
