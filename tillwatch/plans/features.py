"""Build, store, reuse and refresh the feature table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.catalog import build_feature_catalog
from tillwatch.operators.cleaning import nullify_non_finite
from tillwatch.operators.corrections import refresh_feature_table
from tillwatch.operators.features import (
    ACTIVITY_WINDOWS,
    build_features,
    engineered_feature_names,
    zero_fill_velocity,
)
from tillwatch.operators.profiling import feature_health
from tillwatch.plans.ingest import clean_extract
from tillwatch.session import run_concurrently
from tillwatch.sources.published import PublishedTable
from tillwatch.sources.reports import write_report, write_reports
from tillwatch.sources.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

FEATURE_TABLE = "model_features"
CATALOG_REPORT = "feature_inventory"


def sort_for_storage(features: DataFrame) -> DataFrame:
    """Sort by ``step`` within partitions to enable data skipping on that column. Does not shuffle."""
    return features.sortWithinPartitions("step")


class FeatureStore:
    """The feature table, stored as plain Parquet under ``base_dir``. An interrupted save leaves it unchanged."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir
        self._table = PublishedTable(spark, base_dir, FEATURE_TABLE)
        self.path = self._table.path

    def is_complete(self) -> bool:
        return self._table.location() is not None

    def save(self, features: DataFrame, origin: dict | None = None) -> None:
        """Overwrite the stored features. ``origin`` is lineage metadata identifying the source transactions."""
        self._table.publish(sort_for_storage(features), origin)

    def load(self) -> DataFrame:
        return self._table.read()

    def load_or_build(
        self,
        load_transactions: Callable[[], DataFrame],
        materialize_result: bool = True,
        origin: dict | None = None,
    ) -> DataFrame:
        """Load the stored features, or build them from ``load_transactions()`` without saving them to the store.

        Stored features are ignored if they were saved with a different ``origin``. Newly built features are
        written to a temporary Parquet table for reuse, unless ``materialize_result`` is false.
        """
        if not self.is_complete():
            log.info(
                "there is no complete feature table at %s; building the features",
                self.path,
            )
        elif origin and self._table.notes() not in ({}, origin):
            log.warning(
                "%s holds features of %s; building those of %s",
                self.path,
                self._table.notes(),
                origin,
            )
        else:
            return self.load()
        features = build_features(load_transactions())
        return (
            materialize(sort_for_storage(features)) if materialize_result else features
        )

    def refresh(self, updates: DataFrame) -> None:
        """Upsert the latest versions of new, late-arriving and corrected transactions, one row per ``row_id``.

        The refreshed table is published atomically, so an interrupted refresh leaves the store unchanged.
        Repeating a refresh is a no-op.
        """
        with temporary_tables(self.spark) as materializer:
            if (
                refreshed := refresh_feature_table(self.load(), updates, materializer)
            ) is not None:
                self.save(refreshed, self._table.notes())

    def publish_catalog(self) -> DataFrame:
        """Write the data dictionary alongside the stored features and return the saved report."""
        return write_report(
            build_feature_catalog(self.load()), self.folder, CATALOG_REPORT
        )


def run_feature_build(
    transactions: DataFrame,
    output_dir: str,
    windows: Sequence[int] = ACTIVITY_WINDOWS,
    origin: dict | None = None,
) -> dict[str, DataFrame]:
    """Build and write the feature table and its catalog, and return both saved outputs."""
    store = FeatureStore(transactions.sparkSession, output_dir)
    store.save(build_features(transactions, windows), origin)
    return {FEATURE_TABLE: store.load(), CATALOG_REPORT: store.publish_catalog()}


def run_clean_feature_build(
    extract: DataFrame, output_dir: str, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> dict[str, DataFrame]:
    """Clean an untyped extract and write its features, filling empty activity windows with 0.

    Also writes ``cleaning_summary`` (row counts before and after) and ``feature_health`` (null rates and the
    infinite values that were replaced with null). Returns all saved outputs.
    """
    spark = extract.sparkSession
    store = FeatureStore(spark, output_dir)
    feature_cols = engineered_feature_names(windows)
    with temporary_tables(spark) as materializer:
        cleaning_result = clean_extract(extract, materializer)
        features = materializer(
            zero_fill_velocity(build_features(cleaning_result.transactions, windows))
        )
        builders = {
            "cleaning_summary": lambda: cleaning_result.summary,
            "feature_health": lambda: feature_health(features, feature_cols),
        }
        _, quality_reports = run_concurrently(
            spark,
            [
                lambda: store.save(nullify_non_finite(features, feature_cols)),
                lambda: write_reports(spark, builders, output_dir),
            ],
        )
    return {
        FEATURE_TABLE: store.load(),
        CATALOG_REPORT: store.publish_catalog(),
        **quality_reports,
    }
