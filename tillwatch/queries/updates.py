"""Incremental updates of stored tables from a feed of new, late, duplicate and corrected transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.corrections import get_latest_deliveries
from tillwatch.operators.features import build_features
from tillwatch.plans.audit import IncrementalAudit
from tillwatch.plans.features import FeatureStore
from tillwatch.plans.ledger import Ledger, IncrementalTypeReport
from tillwatch.queries import inputs
from tillwatch.sources.scratch import create_scratch_folder


def merge_batch_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running audit counters after each batch, starting from the ledger's stored counts."""
    audit = IncrementalAudit(spark, create_scratch_folder(spark, "audit"))
    audit.start(inputs.transactions(spark, data_dir))
    audit.add(inputs.load_feed(spark, data_dir))
    return audit.history()


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the stored ledger and return it with each row's change status."""
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger"))
    ledger.start(inputs.transactions(spark, data_dir))
    ledger.merge(inputs.load_feed(spark, data_dir))
    return ledger.rows()


def feature_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature store with the whole feed. The result matches a full rebuild from the current ledger."""
    store = FeatureStore(spark, create_scratch_folder(spark, "features"))
    store.save(build_features(inputs.transactions(spark, data_dir)))
    store.refresh(get_latest_deliveries(inputs.load_feed(spark, data_dir)))
    return store.load()


def monitoring_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hourly report by type after all batches, counting only each transaction's latest version."""
    report = IncrementalTypeReport(spark, create_scratch_folder(spark, "monitoring"))
    report.start(inputs.transactions(spark, data_dir))
    report.merge(inputs.load_feed(spark, data_dir))
    return report.rows()
