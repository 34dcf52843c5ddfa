"""Loaders for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.features import FeatureStore
from tillwatch.schema import FIELDS
from tillwatch.session import configure_session
from tillwatch.sources.exports import restore_exports
from tillwatch.sources.scratch import create_scratch_folder
from tillwatch.sources.tables import read_table, read_transactions


def _table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    return read_table(
        configure_session(spark), f"{data_dir}/{table_name}.parquet", columns
    )


def transactions(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("row_id", *FIELDS)
) -> DataFrame:
    """Load the typed transaction ledger."""
    return read_transactions(
        configure_session(spark), f"{data_dir}/transactions.parquet", columns
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new, late-arriving, resent and corrected transactions delivered after the ledger snapshot."""
    return _table(
        spark,
        data_dir,
        "transaction_feed",
        "delivery_id",
        "batch_no",
        "row_id",
        *FIELDS,
    )


def load_untyped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract, in which every transaction field is a string."""
    return _table(spark, data_dir, "untyped_transactions")


def load_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports, stored as one row per line."""
    return _table(spark, data_dir, "export_lines", "file_name", "line_id", "line_text")


def unpack_export_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a new scratch directory and return its path."""
    export_dir = create_scratch_folder(spark, "exports")
    restore_exports(load_export_archive(spark, data_dir), export_dir)
    return export_dir


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scores produced by an external unsupervised outlier detector."""
    return _table(spark, data_dir, "outlier_scores", "row_id", "score")


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score log of external classifiers, including duplicates from retries."""
    return _table(
        spark,
        data_dir,
        "classifier_scores",
        "model",
        "row_id",
        "step",
        "isfraud",
        "score",
    )


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table from ``data_dir``, or build it from the ledger if none is stored."""
    return FeatureStore(configure_session(spark), data_dir).load_or_build(
        lambda: transactions(spark, data_dir)
    )
