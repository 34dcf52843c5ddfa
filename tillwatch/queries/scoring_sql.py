"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.scoring`."""

from tillwatch.queries.features_sql import FEATURE_TABLE_SQL
from tillwatch.queries.learning_sql import TRAIN_CUT, VALIDATION_CUT
from tillwatch.queries.monitoring_sql import DAY_SQL

_RANKED_ALERTS_SQL = """
SELECT transactions.*, score AS anomaly_score, row_number() OVER (ORDER BY score DESC, step, row_id) AS anomaly_rank
FROM transactions JOIN outlier_scores USING (row_id) WHERE score IS NOT NULL
"""

ANOMALY_RANKING_SQL = f"SELECT row_id, step, isfraud, anomaly_score, anomaly_rank FROM ({_RANKED_ALERTS_SQL})"

TOP_ALERTS_SQL = f"""
SELECT anomaly_rank, row_id, step, type, amount, nameorig, namedest, isfraud, anomaly_score,
       orig_time_since_prev, orig_amount_vs_prior_avg, amount_vs_dest_prior_avg
FROM ({FEATURE_TABLE_SQL}) JOIN (SELECT row_id, anomaly_score, anomaly_rank FROM ({_RANKED_ALERTS_SQL})) USING (row_id)
WHERE anomaly_rank <= 5000
"""

PRECISION_AT_K_SQL = "\nUNION ALL\n".join(
    f"""SELECT {k} AS top_k, count(*) FILTER (anomaly_rank <= {k}) AS fraud_hits,
               fraud_hits / {k} AS precision_at_k, coalesce(fraud_hits / nullif(count(*), 0), 0) AS recall_at_k
        FROM ({_RANKED_ALERTS_SQL}) WHERE isfraud = 1""" for k in (100, 500, 1000, 5000)
)

SCORE_DECILES_SQL = f"""
SELECT 'D' || if(lower = 0, 1, (10 * lower + n - 2) // (n - 1)) AS alert_decile, count(*) AS txn_count,
       sum(isfraud)::BIGINT AS fraud_count, avg(anomaly_score) AS avg_anomaly_score, avg(amount) AS avg_amount,
       avg(isfraud) AS fraud_rate
FROM (SELECT *, row_number() OVER (ORDER BY anomaly_score, step, row_id) - 1 AS lower, count(*) OVER () AS n
      FROM ({_RANKED_ALERTS_SQL}))
GROUP BY alert_decile
"""

_MODELS_SQL = "SELECT DISTINCT model FROM classifier_scores"
_TEST_PERIOD_FILTER = f"step > {VALIDATION_CUT}"


def _ranked_scores_sql(partition_by: str = "model", period: str = "true") -> str:
    """Return SQL that adds, per partition, the fraud and alert counts at or above each score and its ascending mid-rank."""
    return f"""
    SELECT *, sum(isfraud) OVER downwards::BIGINT AS hits, count(*) OVER downwards AS alerts,
           sum(isfraud) OVER (PARTITION BY {partition_by}) AS frauds,
           rank() OVER (PARTITION BY {partition_by} ORDER BY score) + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2
               AS mid_rank
    FROM (SELECT DISTINCT *, {DAY_SQL} AS day FROM classifier_scores WHERE score IS NOT NULL AND {period})
    WINDOW downwards AS (PARTITION BY {partition_by} ORDER BY score DESC)
    """


def _best_f1_sql(period: str) -> str:
    return f"""
    SELECT model, coalesce(score, 0.5) AS threshold, coalesce(alerts, 0) AS alert_count,
           coalesce(hits / alerts, 0) AS precision, coalesce(hits / nullif(frauds, 0), 0) AS recall,
           coalesce(2 * hits / (alerts + frauds), 0) AS f1
    FROM ({_MODELS_SQL}) LEFT JOIN ({_ranked_scores_sql(period=period)}) USING (model)
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, score) = 1
    """


_TUNED_THRESHOLDS_SQL = f"SELECT model, threshold FROM ({_best_f1_sql(f'step > {TRAIN_CUT} AND step <= {VALIDATION_CUT}')})"
_ROC_AUC = """
(avg(mid_rank) FILTER (isfraud = 1) - (sum(isfraud) + 1) / 2) / nullif(count(*) FILTER (isfraud = 0), 0) AS roc_auc
"""
_AVERAGE_PRECISION = (
    "coalesce(avg(hits / alerts) FILTER (isfraud = 1), 0) AS average_precision"
)
_METRICS_AT_THRESHOLD = """
coalesce(avg(isfraud) FILTER (score >= threshold), 0) AS precision,
coalesce(avg((score >= threshold)::INT) FILTER (isfraud = 1), 0) AS recall
"""
_ALERT_RATE = "coalesce(avg((score >= threshold)::INT), 0) AS alert_rate"

PRECISION_RECALL_POINTS_SQL = f"""
SELECT DISTINCT model, score AS threshold, hits AS true_positives, alerts - hits AS false_positives,
       hits / alerts AS precision, coalesce(hits / nullif(frauds, 0), 0) AS recall
FROM ({_ranked_scores_sql()})
"""

BEST_F1_THRESHOLD_SQL = _best_f1_sql("true")

RANKING_METRICS_SQL = f"""
SELECT model, count(*) AS scored_count, sum(isfraud)::BIGINT AS fraud_count, {_ROC_AUC}, {_AVERAGE_PRECISION}
FROM ({_ranked_scores_sql()}) GROUP BY model
"""

LEADERBOARD_SQL = f"""
SELECT model, row_number() OVER (ORDER BY average_precision DESC, roc_auc DESC NULLS LAST, model)::INT AS place,
       * EXCLUDE model
FROM (SELECT model, count(score) AS test_rows, threshold, {_ROC_AUC}, {_AVERAGE_PRECISION}, {_METRICS_AT_THRESHOLD},
             coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, {_ALERT_RATE}
      FROM ({_TUNED_THRESHOLDS_SQL}) LEFT JOIN ({_ranked_scores_sql(period=_TEST_PERIOD_FILTER)}) USING (model) GROUP BY model, threshold)
"""

DAILY_MODEL_METRICS_SQL = f"""
SELECT model, day, threshold, count(*) AS scored_count, sum(isfraud)::BIGINT AS fraud_count,
       count(*) FILTER (score >= threshold) AS alert_count, {_METRICS_AT_THRESHOLD}, {_ALERT_RATE}, {_ROC_AUC}
FROM ({_ranked_scores_sql("model, day")}) JOIN ({_TUNED_THRESHOLDS_SQL}) USING (model) GROUP BY model, day, threshold
"""

DETECTOR_OVERLAP_SQL = f"""
WITH reviewed AS (SELECT row_id FROM ({_RANKED_ALERTS_SQL}) WHERE {_TEST_PERIOD_FILTER} ORDER BY anomaly_rank LIMIT 500),
per_model AS (SELECT *, unnest((SELECT list(model) FROM ({_MODELS_SQL}))) AS model FROM transactions WHERE {_TEST_PERIOD_FILTER})
SELECT model, isflaggedfraud = 1 AS rule_alert, row_id IN (SELECT row_id FROM reviewed) AS anomaly_alert,
       coalesce(score >= threshold, false) AS model_alert, count(*) AS txn_count, sum(isfraud)::BIGINT AS fraud_count,
       coalesce(sum(amount) FILTER (isfraud = 1), 0) AS fraud_amount
FROM per_model
JOIN ({_TUNED_THRESHOLDS_SQL}) USING (model)
LEFT JOIN (SELECT DISTINCT model, row_id, score FROM classifier_scores) USING (model, row_id)
GROUP BY 1, 2, 3, 4
"""

ALERT_COSTS_SQL = f"""
WITH scored AS (
    SELECT model, score, isfraud, isflaggedfraud, step > {VALIDATION_CUT} AS is_test,
           if(isfraud = 1 AND amount > 0, amount, 0) AS loss
    FROM (SELECT DISTINCT row_id, model, score FROM classifier_scores WHERE score IS NOT NULL)
    JOIN transactions USING (row_id)
    WHERE step > {TRAIN_CUT}),
candidates AS (
    SELECT model, score AS threshold FROM scored WHERE NOT is_test UNION SELECT model, NULL FROM classifier_scores),
affordable AS (
    SELECT model, threshold, count(*) FILTER (score >= threshold) AS alerts,
           coalesce(sum(loss) FILTER ((score >= threshold) IS NOT TRUE), 0) AS missed
    FROM candidates LEFT JOIN (FROM scored WHERE NOT is_test) USING (model)
    GROUP BY model, threshold HAVING 20 * alerts <= count(score)),
tuned AS (
    SELECT model, review_cost, threshold, review_cost * alerts + missed AS validation_cost
    FROM (SELECT *, unnest([1000, 10000, 100000]) AS review_cost FROM affordable)
    QUALIFY row_number() OVER (PARTITION BY model, review_cost ORDER BY round(validation_cost, 3), alerts) = 1)
SELECT model, review_cost, threshold, validation_cost, count(score) AS test_rows,
       count(*) FILTER (score >= threshold) AS alert_count,
       count(*) FILTER (isfraud = 1 AND (score >= threshold) IS NOT TRUE) AS missed_fraud_count,
       coalesce(sum(loss) FILTER ((score >= threshold) IS NOT TRUE), 0) AS missed_amount,
       review_cost * alert_count + missed_amount AS test_cost,
       review_cost * count(*) FILTER (isflaggedfraud = 1)
           + coalesce(sum(loss) FILTER (isflaggedfraud = 0), 0) AS rule_cost
FROM tuned LEFT JOIN (FROM scored WHERE is_test) USING (model)
GROUP BY model, review_cost, threshold, validation_cost
"""
