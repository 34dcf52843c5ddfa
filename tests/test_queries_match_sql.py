"""Every query whose result plain SQL can state returns exactly that result, in the same columns and types."""

import pytest

from tests.support import assert_matches_sql
from tillwatch.queries import (
    features,
    features_sql,
    learning,
    learning_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
    workflows,
    workflows_sql,
)
from tillwatch.session import run_concurrently

CASES = [
    (loading.csv_ingest_job, loading_sql.ACCEPTED_ROWS_SQL),
    (loading.csv_clean_job, loading_sql.CLEAN_EXPORTS_SQL),
    (loading.csv_first_look_job, loading_sql.FIRST_LOOK_SQL),
    (loading.csv_quarantine_summary, loading_sql.QUARANTINE_SUMMARY_SQL),
    (loading.csv_schema_inference, loading_sql.INFERRED_TYPES_SQL),
    (loading.first_rows_preview, loading_sql.FIRST_ROWS_SQL),
    (loading.event_order, loading_sql.EVENT_ORDER_SQL),
    (loading.coerce_numeric, loading_sql.COERCED_NUMBERS_SQL),
    (loading.clean_transactions, loading_sql.CLEAN_TRANSACTIONS_SQL),
    (loading.deduplicate_transactions, loading_sql.DEDUPLICATED_SQL),
    (loading.infinite_value_audit, loading_sql.INFINITE_VALUES_SQL),
    (loading.finite_money_features, loading_sql.FINITE_MONEY_FEATURES_SQL),
    (quality.quality_audit_job, quality_sql.QUALITY_AUDIT_SQL),
    (quality.missing_values, quality_sql.MISSING_VALUES_SQL),
    (quality.duplicate_rows, quality_sql.DUPLICATE_ROWS_SQL),
    (quality.flag_summary, quality_sql.FLAG_SUMMARY_SQL),
    (quality.class_balance, quality_sql.CLASS_BALANCE_SQL),
    (quality.type_risk_additive, quality_sql.ADDITIVE_TYPE_RISK_SQL),
    (quality.chunk_audit, quality_sql.CHUNK_AUDIT_SQL),
    (quality.validation_flags, quality_sql.VALIDATION_FLAGS_SQL),
    (quality.suspicious_rows, quality_sql.SUSPICIOUS_ROWS_SQL),
    (quality.suspicious_fraud_rows, quality_sql.SUSPICIOUS_FRAUD_ROWS_SQL),
    (quality.flag_rates_by_segment, quality_sql.FLAG_RATES_SQL),
    (quality.table_structure, quality_sql.TABLE_STRUCTURE_SQL),
    (quality.describe_columns, quality_sql.COLUMN_PROFILES_SQL),
    (quality.numeric_ranges, quality_sql.NUMERIC_RANGES_SQL),
    (quality.category_frequencies, quality_sql.CATEGORY_FREQUENCIES_SQL),
    (quality.time_coverage, quality_sql.TIME_COVERAGE_SQL),
    (monitoring.monitoring_report_job, monitoring_sql.CONTROL_TOTALS_SQL),
    (monitoring.overall_summary, monitoring_sql.OVERALL_SUMMARY_SQL),
    (monitoring.amount_distribution_summary, monitoring_sql.AMOUNT_DISTRIBUTION_SQL),
    (monitoring.type_summary, monitoring_sql.TYPE_SUMMARY_SQL),
    (monitoring.type_risk, monitoring_sql.TYPE_RISK_SQL),
    (monitoring.type_label_shares, monitoring_sql.TYPE_LABEL_SHARES_SQL),
    (monitoring.amount_by_fraud, monitoring_sql.AMOUNT_BY_FRAUD_SQL),
    (monitoring.fraud_profile, monitoring_sql.FRAUD_PROFILE_SQL),
    (monitoring.log_amount_histogram, monitoring_sql.LOG_AMOUNT_HISTOGRAM_SQL),
    (monitoring.flag_vs_actual_counts, monitoring_sql.FLAG_VS_ACTUAL_SQL),
    (monitoring.flagged_fraud_evaluation, monitoring_sql.RULE_FLAG_EVALUATION_SQL),
    (monitoring.flagged_vs_actual_by_type, monitoring_sql.RULE_FLAG_BY_TYPE_SQL),
    (monitoring.origin_account_summary, monitoring_sql.SENDER_SUMMARY_SQL),
    (monitoring.destination_account_summary, monitoring_sql.RECEIVER_SUMMARY_SQL),
    (monitoring.top_fraud_accounts, monitoring_sql.TOP_FRAUD_ACCOUNTS_SQL),
    (monitoring.top_active_accounts, monitoring_sql.TOP_ACTIVE_ACCOUNTS_SQL),
    (monitoring.hourly_monitoring, monitoring_sql.HOURLY_MONITORING_SQL),
    (monitoring.daily_monitoring, monitoring_sql.DAILY_MONITORING_SQL),
    (monitoring.fraud_by_day, monitoring_sql.DAILY_TOTALS_SQL),
    (monitoring.hourly_type_monitoring, monitoring_sql.HOURLY_BY_TYPE_SQL),
    (monitoring.daily_type_monitoring, monitoring_sql.DAILY_BY_TYPE_SQL),
    (monitoring.spike_hours, monitoring_sql.SPIKE_HOURS_SQL),
    (monitoring.daily_spikes_prior_baseline, monitoring_sql.DAILY_SPIKES_SQL),
    (monitoring.period_risk_context, monitoring_sql.PERIOD_RISK_SQL),
    (features.feature_build_job, features_sql.FEATURE_TABLE_SQL),
    (features.clean_feature_job, features_sql.CLEAN_FEATURE_TABLE_SQL),
    (features.time_helpers, features_sql.TIME_FEATURES_SQL),
    (features.balance_ratios, features_sql.BALANCE_RATIOS_SQL),
    (features.sender_history, features_sql.SENDER_HISTORY_SQL),
    (features.receiver_history, features_sql.RECEIVER_HISTORY_SQL),
    (features.sender_velocity, features_sql.SENDER_VELOCITY_SQL),
    (features.sender_velocity_clock, features_sql.CLOCK_VELOCITY_SQL),
    (features.repeat_activity, features_sql.REPEAT_ACTIVITY_SQL),
    (features.transfer_cash_out_links, features_sql.CASH_OUT_LINKS_SQL),
    (features.feature_profile, features_sql.FEATURE_PROFILE_SQL),
    (features.feature_health, features_sql.FEATURE_HEALTH_SQL),
    (learning.chronological_split, learning_sql.CHRONOLOGICAL_SPLIT_SQL),
    (learning.split_summary, learning_sql.SPLIT_SUMMARY_SQL),
    (learning.class_weights, learning_sql.CLASS_WEIGHTS_SQL),
    (learning.median_imputation, learning_sql.MEDIAN_IMPUTATION_SQL),
    (learning.standardized_features, learning_sql.STANDARDIZED_FEATURES_SQL),
    (scoring.anomaly_ranking, scoring_sql.ANOMALY_RANKING_SQL),
    (scoring.top_alerts, scoring_sql.TOP_ALERTS_SQL),
    (scoring.precision_at_k, scoring_sql.PRECISION_AT_K_SQL),
    (scoring.score_deciles, scoring_sql.SCORE_DECILES_SQL),
    (scoring.precision_recall_points, scoring_sql.PRECISION_RECALL_POINTS_SQL),
    (scoring.best_f1_threshold, scoring_sql.BEST_F1_THRESHOLD_SQL),
    (scoring.ranking_metrics, scoring_sql.RANKING_METRICS_SQL),
    (scoring.model_leaderboard, scoring_sql.LEADERBOARD_SQL),
    (scoring.daily_model_monitoring, scoring_sql.DAILY_MODEL_METRICS_SQL),
    (scoring.alert_cost_backtest, scoring_sql.ALERT_COSTS_SQL),
    (scoring.detector_overlap, scoring_sql.DETECTOR_OVERLAP_SQL),
    (workflows.business_summary_job, workflows_sql.BUSINESS_SUMMARY_SQL),
    (updates.merge_batch_audits, updates_sql.RUNNING_AUDIT_SQL),
    (updates.ledger_upsert, updates_sql.CURRENT_LEDGER_SQL),
    (updates.feature_store_refresh, updates_sql.CURRENT_FEATURES_SQL),
    (updates.monitoring_refresh, updates_sql.CURRENT_HOURLY_BY_TYPE_SQL),
    (streams.stream_csv_ingest, streams_sql.LOAD_RECORDS_SQL),
    (streams.stream_quality_audit, quality_sql.FLAG_COUNTS_SQL),
    (streams.landing_to_features_job, streams_sql.EXPORT_FEATURES_SQL),
    (streams.stream_deduplicate, streams_sql.DISTINCT_TRANSACTIONS_SQL),
    (streams.stream_hourly_monitoring, streams_sql.HOURLY_ALARMS_SQL),
    (streams.stream_closed_hours, streams_sql.CLOSED_HOURS_SQL),
    (streams.stream_sender_profiles, streams_sql.SENDER_PROFILES_SQL),
    (streams.stream_receiver_history, streams_sql.RECEIVER_HISTORY_BY_ARRIVAL_SQL),
    (streams.stream_alert_queue, streams_sql.ALERT_QUEUE_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_its_sql_on_ordinary_and_on_awkward_tables(
    spark, data_dir, awkward_dir, query, sql
):
    def compare(folder):
        assert_matches_sql(query(spark, folder), sql, folder)

    run_concurrently(spark, [lambda: compare(data_dir), lambda: compare(awkward_dir)])
