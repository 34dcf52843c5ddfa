"""Batch DuckDB SQL equivalents of the final results of :mod:`tillwatch.queries.streams`."""

from tillwatch.queries.features_sql import FEATURE_TABLE_SQL
from tillwatch.queries.loading_sql import ACCEPTED_ROWS_SQL, PARSED_LINES_SQL
from tillwatch.queries.monitoring_sql import HOURLY_MONITORING_SQL
from tillwatch.queries.scoring_sql import TOP_ALERTS_SQL
from tillwatch.schema import FIELDS

LOAD_RECORDS_SQL = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'empty') AS empty_count,
       count(*) FILTER (status = 'accepted') AS accepted_count, count(*) FILTER (status = 'rejected') AS rejected_count,
       count(*) FILTER (status = 'accepted' AND isfraud = 1) AS fraud_count,
       coalesce(sum(amount) FILTER (status = 'accepted'), 0) AS total_amount
FROM ({PARSED_LINES_SQL}) GROUP BY file_name
"""

DISTINCT_TRANSACTIONS_SQL = f"SELECT DISTINCT {', '.join(FIELDS)} FROM transactions"

HOURLY_ALARMS_SQL = f"""
SELECT hour, txn_count, fraud_count, fraud_rate, total_amount, fraud_amount, fraud_rate_zscore_like,
       fraud_count_spike_flag, fraud_rate_spike_flag
FROM ({HOURLY_MONITORING_SQL})
"""

CLOSED_HOURS_SQL = """
SELECT step AS hour, count(*) FILTER (NOT is_late) AS delivery_count,
       count(*) FILTER (NOT is_late AND isfraud = 1) AS fraud_count,
       coalesce(sum(amount) FILTER (NOT is_late), 0) AS total_amount, count(*) FILTER (is_late) AS late_count,
       (SELECT max(step) FROM transaction_feed) - step > 24 AS is_closed
FROM (SELECT *, coalesce(max(step) OVER earlier_batches - step > 24, false) AS is_late FROM transaction_feed
      WINDOW earlier_batches AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY step
"""

_RECENT_ACTIVITY = ", ".join(
    f"""count(*) FILTER (recency <= {n}) AS txn_count_last_{n},
        coalesce(sum(amount) FILTER (recency <= {n}), 0) AS amount_sum_last_{n}"""
    for n in (1, 6, 24)
)
SENDER_PROFILES_SQL = f"""
SELECT nameorig, count(*) AS txn_count, coalesce(sum(amount), 0) AS amount_sum, min(step) AS first_step,
       max(step) AS last_step, last(amount ORDER BY step, row_id) AS last_amount, {_RECENT_ACTIVITY}
FROM (SELECT *, dense_rank() OVER (PARTITION BY nameorig ORDER BY step DESC) AS recency FROM transactions)
WHERE nameorig IS NOT NULL GROUP BY nameorig
"""

RECEIVER_HISTORY_BY_ARRIVAL_SQL = """
SELECT row_id, namedest, step,
       if(namedest IS NULL, NULL, count(*) OVER earlier) AS dest_txn_count_prior,
       if(namedest IS NULL, NULL, coalesce(sum(amount) OVER earlier, 0)) AS dest_amount_prior_sum,
       dest_amount_prior_sum / nullif(dest_txn_count_prior, 0) AS dest_avg_amount_prior,
       if(namedest IS NULL, NULL, last_value(step) OVER earlier) AS dest_prev_step,
       step - dest_prev_step AS dest_time_since_prev,
       amount / nullif(dest_avg_amount_prior, 0) AS amount_vs_dest_prior_avg
FROM transactions
WINDOW earlier AS (PARTITION BY namedest ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ALERT_QUEUE_SQL = f"""
SELECT anomaly_rank, row_id, step, type, amount, nameorig, namedest, isfraud, anomaly_score FROM ({TOP_ALERTS_SQL})
"""

EXPORT_FEATURES_SQL = (
    f"WITH transactions AS ({ACCEPTED_ROWS_SQL}) FROM ({FEATURE_TABLE_SQL})"
)
