"""Ingest raw input (CSV exports or an untyped extract) into the typed transaction table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators.cleaning import clean_transactions
from tillwatch.operators.ordering import with_row_number
from tillwatch.operators.reshape import union_all
from tillwatch.session import run_concurrently
from tillwatch.sources import exports, files
from tillwatch.sources.reports import write_report
from tillwatch.sources.scratch import (
    Materializer,
    create_local_dataframe,
    materialize,
    temporary_tables,
)

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the line counts of a load do not match the number of lines read."""


@dataclass(frozen=True)
class IngestResult:
    """The three output tables of a load and its line counts by status."""

    transactions: DataFrame
    quarantine: DataFrame
    refused_files: DataFrame
    line_counts: dict[str, int]


def _save_rejected_files(
    rejected_files: DataFrame, source: str, output_dir: str
) -> DataFrame:
    all_rejected_files = rejected_files.unionByName(
        exports.find_hidden_files(rejected_files.sparkSession, source)
    )
    saved_df = files.save_table(
        all_rejected_files, f"{output_dir}/refused_files", "overwrite"
    )
    exports.log_rejected_files(saved_df)
    return saved_df


def ingest_exports(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Write valid lines under ``source`` to ``output_dir/transactions`` and the rest to ``output_dir/quarantine``.

    ``output_dir/refused_files`` lists each file that was rejected entirely, with the reason. A rerun overwrites all
    three tables. Raises ``ReconciliationError`` unless every input line is accounted for.
    """
    lines = exports.read_lines(spark, source)
    observation = Observation()

    def overwrite_table(df: DataFrame, table_name: str) -> DataFrame:
        return files.save_table(df, f"{output_dir}/{table_name}", "overwrite")

    with temporary_tables(spark) as materializer:
        parsed = exports.parse_lines(lines, materializer, observation)
        transactions, quarantine, rejected_files, line_count = run_concurrently(
            spark,
            [
                lambda: overwrite_table(
                    exports.get_accepted_rows(parsed), "transactions"
                ),
                lambda: overwrite_table(exports.rejected_lines(parsed), "quarantine"),
                lambda: _save_rejected_files(
                    exports.refused_files(parsed), source, output_dir
                ),
                lambda: 0 if parsed.isEmpty() else observation.get["lines"],
            ],
        )
        statuses = [
            parsed.filter("status IN ('header', 'empty')").select("status"),
            transactions.select(lit("accepted").alias("status")),
            quarantine.select(lit("rejected").alias("status")),
        ]
        line_counts = dict(union_all(statuses).groupBy("status").count().collect())

    if sum(line_counts.values()) != line_count:
        raise ReconciliationError(
            f"{source} has {line_count} lines, but the load accounts for {line_counts}"
        )
    log.info("loaded %d lines from %s: %s", line_count, source, line_counts)
    return IngestResult(transactions, quarantine, rejected_files, line_counts)


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned transactions and a one-row summary of the row counts before and after cleaning."""

    transactions: DataFrame
    summary: DataFrame


def clean_extract(
    extract: DataFrame,
    materializer: Materializer = materialize,
    passthrough_cols: Sequence[str] = (),
) -> CleaningResult:
    """Clean an untyped extract, materialize the result, and report the row counts before and after."""
    spark = extract.sparkSession
    cleaned_df, rows_before = run_concurrently(
        spark,
        [
            lambda: materializer(clean_transactions(extract, passthrough_cols)),
            extract.count,
        ],
    )
    counts = {"rows_before": rows_before, "rows_after": cleaned_df.count()}
    log.info("cleaning kept %(rows_after)d of %(rows_before)d rows", counts)
    return CleaningResult(
        cleaned_df,
        create_local_dataframe(
            spark, [counts], "rows_before bigint, rows_after bigint"
        ),
    )


def clean_exports(spark: SparkSession, source: str, output_dir: str) -> CleaningResult:
    """Clean CSV exports and write them to ``output_dir/transactions`` with consecutive row IDs.

    The exports need only the required columns. Unparseable numbers become null, whereas ``ingest_exports`` rejects
    the line. Also writes ``refused_files`` and the ``cleaning_summary`` report; a rerun overwrites all three.
    """
    lines = exports.read_lines(spark, source)
    with temporary_tables(spark) as materializer:
        extract, rejected_files = exports.read_extract(lines, materializer)
        cleaning_result, _ = run_concurrently(
            spark,
            [
                lambda: clean_extract(extract, materializer, ["file_name"]),
                lambda: _save_rejected_files(rejected_files, source, output_dir),
            ],
        )
        numbered_df = with_row_number(
            cleaning_result.transactions, ["row_id"], "row_id"
        )
        transactions = files.save_table(
            numbered_df, f"{output_dir}/transactions", "overwrite"
        )
    return CleaningResult(
        transactions,
        write_report(cleaning_result.summary, output_dir, "cleaning_summary"),
    )
