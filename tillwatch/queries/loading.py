"""Queries for ingesting, ordering and cleaning transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillwatch.operators import cleaning
from tillwatch.operators.features import BALANCE_RATIO_FEATURES, with_balance_ratios
from tillwatch.operators.ordering import get_first_n_rows, with_row_number
from tillwatch.plans.first_look import profile_source
from tillwatch.plans.ingest import clean_exports, clean_extract, ingest_exports
from tillwatch.plans.repairs import remove_infinities
from tillwatch.queries import inputs
from tillwatch.schema import EVENT_ORDER, MONEY_FIELDS, NUMERIC_FIELDS, REQUIRED_FIELDS
from tillwatch.sources import exports
from tillwatch.sources.reports import write_report
from tillwatch.sources.scratch import create_scratch_folder

_MONEY_FEATURES = (*MONEY_FIELDS, *BALANCE_RATIO_FEATURES)


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV exports into typed rows, numbered in file order. Invalid lines are quarantined."""
    return ingest_exports(
        spark,
        inputs.unpack_export_archive(spark, data_dir),
        create_scratch_folder(spark, "ingest"),
    ).transactions


def csv_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CSV exports, replace invalid values with null, and drop rows missing a required value."""
    return clean_exports(
        spark,
        inputs.unpack_export_archive(spark, data_dir),
        create_scratch_folder(spark, "cleaning"),
    ).transactions


def csv_first_look_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exports' shape, column statistics, category counts and time range, and save column types and modes."""
    profile = profile_source(spark, inputs.unpack_export_archive(spark, data_dir))
    write_report(profile.columns, create_scratch_folder(spark, "first-look"), "columns")
    return profile.figures


def csv_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by export file and reason, for follow-up with the data provider."""
    parsed_df = exports.parse_lines(
        exports.read_lines(spark, inputs.unpack_export_archive(spark, data_dir))
    )
    return (
        exports.rejected_lines(parsed_df)
        .groupBy("file_name", "reason")
        .agg(count("*").alias("line_count"))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from its first records and from a full scan, to show where the two differ."""
    return exports.infer_column_types(
        exports.read_lines(spark, inputs.unpack_export_archive(spark, data_dir))
    )


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 10,000 rows of the ledger, with the columns required to build features."""
    return get_first_n_rows(
        inputs.transactions(spark, data_dir, ("row_id", *REQUIRED_FIELDS))
    )


def event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction consecutive, zero-based row numbers in arrival order and in event order."""
    numbered_df = with_row_number(
        inputs.transactions(spark, data_dir).select("row_id", "step"),
        ["row_id"],
        "input_position",
    )
    return with_row_number(numbered_df, EVENT_ORDER, "event_position")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped extract's numeric fields to numbers and count the invalid values in each row."""
    coerced_df = cleaning.coerce_numeric(inputs.load_untyped_extract(spark, data_dir))
    return coerced_df.select("row_id", *NUMERIC_FIELDS, "junk_count")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the untyped extract, cast its fields, and drop rows missing a required value."""
    return clean_extract(inputs.load_untyped_extract(spark, data_dir)).transactions


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct transaction in the ledger, with its occurrence count."""
    return cleaning.deduplicate(inputs.transactions(spark, data_dir))


def _build_money_features(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = cleaning.parse_money_with_infinities(
        inputs.load_untyped_extract(spark, data_dir)
    )
    return with_balance_ratios(parsed_df).select("row_id", *_MONEY_FEATURES)


def infinite_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the extract's money and balance features with non-finite values set to null, and return counts per feature."""
    return remove_infinities(
        _build_money_features(spark, data_dir),
        _MONEY_FEATURES,
        create_scratch_folder(spark, "finite"),
    ).report


def finite_money_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that :func:`infinite_value_audit` saves, with infinite and NaN values replaced by null."""
    return cleaning.nullify_non_finite(_build_money_features(spark, data_dir))
