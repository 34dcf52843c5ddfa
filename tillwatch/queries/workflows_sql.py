"""DuckDB SQL equivalent of :func:`tillwatch.queries.workflows.business_summary_job`."""

from tillwatch.queries.monitoring_sql import RULE_FLAG_EVALUATION_SQL, TYPE_SUMMARY_SQL
from tillwatch.queries.quality_sql import AUDIT_SUMMARY_SQL, unpivot_metrics_sql
from tillwatch.queries.scoring_sql import LEADERBOARD_SQL, PRECISION_AT_K_SQL

BUSINESS_SUMMARY_SQL = f"""
SELECT 'audit' AS section, * FROM ({AUDIT_SUMMARY_SQL})
UNION ALL SELECT 'type', * FROM ({unpivot_metrics_sql(TYPE_SUMMARY_SQL, "type")}) WHERE metric NOT LIKE '%amount'
UNION ALL SELECT 'rule_flag', 'all', * FROM ({RULE_FLAG_EVALUATION_SQL})
UNION ALL SELECT 'anomaly', * FROM ({unpivot_metrics_sql(PRECISION_AT_K_SQL, "top_k")})
UNION ALL SELECT 'model', * FROM ({unpivot_metrics_sql(LEADERBOARD_SQL, "model")}) WHERE metric NOT IN ('place', 'test_rows')
"""
