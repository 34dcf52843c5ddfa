"""Data quality queries: audit reports, validation checks and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import audit, profiling, validation
from tillwatch.plans.audit import run_audit, union_reports
from tillwatch.queries.inputs import transactions
from tillwatch.schema import FIELDS, LABEL_FIELDS, NUMERIC_FIELDS
from tillwatch.sources.scratch import create_scratch_folder

_SMALL_CHUNK_ROWS = 1_000


def quality_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six audit reports and return their metrics in a single DataFrame."""
    return union_reports(
        run_audit(transactions(spark, data_dir), create_scratch_folder(spark, "audit"))
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each column, in descending order."""
    return audit.missing_values(
        audit.aggregate_audit_counters(transactions(spark, data_dir))
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, comparing all columns except ``row_id``."""
    return audit.count_duplicate_rows(transactions(spark, data_dir))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of each validation flag."""
    return audit.flag_summary(
        audit.aggregate_audit_counters(transactions(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of each fraud label."""
    return audit.summarize_class_balance(
        audit.aggregate_audit_counters(transactions(spark, data_dir), ["isfraud"])
    )


def type_risk_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and fraud by transaction type, using aggregates that are additive across loads."""
    return audit.summarize_type_risk(
        audit.aggregate_audit_counters(transactions(spark, data_dir), ["type"])
    )


def chunk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates and fraud per chunk, for chunk sizes of 250,000 and 1,000 rows."""
    return audit.audit_by_chunk(
        transactions(spark, data_dir), (audit.CHUNK_ROWS, _SMALL_CHUNK_ROWS)
    )


def validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two balance errors and 11 validation flags for each transaction."""
    return validation.with_validation_flags(transactions(spark, data_dir)).drop(*FIELDS)


def suspicious_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with a balance mismatch or a negative amount or balance."""
    return validation.filter_suspicious_rows(transactions(spark, data_dir))


def suspicious_fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed fraud transactions that the validation rules also flag as suspicious."""
    return validation.filter_suspicious_fraud_rows(transactions(spark, data_dir))


def flag_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each validation flag by transaction type and fraud label."""
    return validation.compute_flag_rates_by_segment(transactions(spark, data_dir))


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each column."""
    return profiling.profile_schema(transactions(spark, data_dir).select(*FIELDS))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics with exact quartiles for numeric columns, and the distinct count and mode for the rest."""
    return profiling.describe_columns(transactions(spark, data_dir).select(*FIELDS))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, min, max, mean and median of each numeric column."""
    return profiling.compute_numeric_ranges(
        transactions(spark, data_dir), NUMERIC_FIELDS
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the transaction type and both label columns, including nulls."""
    return profiling.compute_value_counts(
        transactions(spark, data_dir), ("type", *LABEL_FIELDS)
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's time span in hours and days, and the number of hours with no transactions."""
    return profiling.compute_time_coverage(transactions(spark, data_dir))
