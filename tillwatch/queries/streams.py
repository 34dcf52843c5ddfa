"""Streaming queries that replay stored tables in increments, restarting the job between increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators.features import build_features
from tillwatch.operators.sampling import UndersamplingConfig
from tillwatch.operators.splits import TimeSplit
from tillwatch.plans.features import FEATURE_TABLE, sort_for_storage, run_feature_build
from tillwatch.queries import inputs
from tillwatch.schema import BALANCE_FIELDS, EVENT_ORDER, LABEL_FIELDS
from tillwatch.sources.scratch import materialize, create_scratch_folder
from tillwatch.sources.tables import read_transactions
from tillwatch.streaming.accounts import ReceiverHistory, SenderProfiles
from tillwatch.streaming.detection import AlertQueue, RiskModels, RiskScoring
from tillwatch.streaming.hours import FinalizedHourlyTotals, HourlyMonitoring
from tillwatch.streaming.intake import Deduplication, ExportIngest, QualityAudit
from tillwatch.streaming.replay import ReplaySource, replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return one load record per file."""
    source = ReplaySource.of_exports(inputs.load_export_archive(spark, data_dir))
    return replay(
        ExportIngest(spark, create_scratch_folder(spark, "ingest"), source.landing),
        source,
    )


def landing_to_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive, then build and write features using only the ingested table."""
    source = ReplaySource.of_exports(inputs.load_export_archive(spark, data_dir))
    output_dir = create_scratch_folder(spark, "landing")
    ingest_job = ExportIngest(spark, f"{output_dir}/ingest", source.landing)
    replay(ingest_job, source)
    return run_feature_build(
        read_transactions(spark, ingest_job.transactions.path), f"{output_dir}/features"
    )[FEATURE_TABLE]


def stream_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate transactions as they arrive and return the final count for each validation flag."""
    source = ReplaySource.shuffled(inputs.transactions(spark, data_dir))
    return replay(QualityAudit(spark, create_scratch_folder(spark, "audit")), source)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream, regardless of how late duplicates arrive."""
    source = ReplaySource.shuffled(inputs.transactions(spark, data_dir))
    return replay(
        Deduplication(spark, create_scratch_folder(spark, "distinct")), source
    )


def stream_hourly_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics and spike flags, updating them as late data arrives."""
    source = ReplaySource.shuffled(
        inputs.transactions(spark, data_dir).select(
            "row_id", "step", "amount", *LABEL_FIELDS
        )
    )
    return replay(
        HourlyMonitoring(spark, create_scratch_folder(spark, "hours")), source
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by hour, finalizing hours behind a 24-hour watermark and counting late records separately."""
    source = ReplaySource.numbered(inputs.load_feed(spark, data_dir), col("batch_no"))
    return replay(
        FinalizedHourlyTotals(spark, create_scratch_folder(spark, "hours")), source
    )


def stream_sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update sender profiles incrementally and return their final state."""
    source = ReplaySource.shuffled(
        inputs.transactions(spark, data_dir).select(
            "row_id", "step", "nameorig", "amount"
        )
    )
    return replay(
        SenderProfiles(spark, create_scratch_folder(spark, "senders")), source
    )


def stream_receiver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its receiver's history as of arrival time."""
    transactions_df = inputs.transactions(spark, data_dir).select(
        "row_id", "step", "namedest", "amount"
    )
    return replay(
        ReceiverHistory(spark, create_scratch_folder(spark, "receivers")),
        ReplaySource.ordered(transactions_df, "row_id"),
    )


def stream_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join independent transaction and score streams and return the top 5,000 transactions by anomaly score."""
    transaction_source = ReplaySource.shuffled(
        inputs.transactions(spark, data_dir).drop(*BALANCE_FIELDS)
    )
    score_source = ReplaySource.ordered(
        inputs.outlier_scores(spark, data_dir), "row_id"
    )
    return replay(
        AlertQueue(spark, create_scratch_folder(spark, "alerts")),
        transaction_source,
        score_source,
    )


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models on data before the test period, then score the test period as a stream."""
    transactions_df = inputs.transactions(spark, data_dir)
    output_dir = create_scratch_folder(spark, "scoring")
    split = TimeSplit.of(transactions_df)
    history_df = transactions_df.filter(split.in_fit)
    features_df = materialize(
        sort_for_storage(RiskModels.learning_columns(build_features(history_df)))
    )
    RiskModels.learn(
        features_df, split, sampling=UndersamplingConfig.of_session(spark)
    ).save(spark, f"{output_dir}/models")

    job = RiskScoring(spark, output_dir, RiskModels.load(spark, f"{output_dir}/models"))
    job.start_history(history_df)
    return replay(
        job, ReplaySource.ordered(transactions_df.filter(split.in_test), *EVENT_ORDER)
    )
