"""DuckDB SQL equivalents of :mod:`tillwatch.queries.updates`, each computed as a full rebuild."""

from tillwatch.queries.features_sql import build_feature_table_sql
from tillwatch.queries.monitoring_sql import type_series_sql
from tillwatch.queries.quality_sql import validation_flags_sql
from tillwatch.schema import FIELDS

_FIELDS = ", ".join(FIELDS)
_ALL_RECORDS_SQL = (
    "(SELECT * FROM transactions UNION ALL BY NAME SELECT * FROM transaction_feed)"
)

RUNNING_AUDIT_SQL = f"""
WITH counts AS (
    SELECT batch_no, count(*) AS row_count, count(*) AS "rows", sum(isfraud)::BIGINT AS fraud,
           sum(COLUMNS('^flag_')::INT)::BIGINT,
           {", ".join(f"count(*) - count({name}) AS missing_{name}" for name in FIELDS)}
    FROM ({validation_flags_sql(_ALL_RECORDS_SQL)}) GROUP BY batch_no)
SELECT batch_no, counter, batch_count, sum(batch_count) OVER so_far::BIGINT AS running_count,
       running_count / sum(row_count) OVER so_far AS running_rate
FROM counts UNPIVOT (batch_count FOR counter IN (COLUMNS(* EXCLUDE (batch_no, row_count))))
WINDOW so_far AS (PARTITION BY counter ORDER BY batch_no NULLS FIRST)
QUALIFY batch_no IS NOT NULL
"""

CURRENT_LEDGER_SQL = f"""
SELECT latest.*,
       CASE WHEN opening.row_id IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"latest.{name} IS DISTINCT FROM opening.{name}" for name in FIELDS)} THEN 'updated'
            ELSE 'unchanged' END AS status
FROM (SELECT row_id, {_FIELDS}, delivery_id AS last_delivery_id FROM {_ALL_RECORDS_SQL}
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC NULLS LAST) = 1) AS latest
LEFT JOIN transactions AS opening ON opening.row_id = latest.row_id
"""

CURRENT_FEATURES_SQL = (
    f"WITH ledger AS ({CURRENT_LEDGER_SQL}) {build_feature_table_sql('ledger')}"
)

CURRENT_HOURLY_BY_TYPE_SQL = (
    f"WITH ledger AS ({CURRENT_LEDGER_SQL}) {type_series_sql('ledger', 'hour', 'step')}"
)
