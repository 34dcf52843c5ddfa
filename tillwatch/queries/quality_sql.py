"""DuckDB SQL equivalents of the queries in :mod:`tillwatch.queries.quality`."""

from tillwatch.schema import (
    BALANCE_FIELDS,
    FIELD_TYPES,
    FIELDS,
    LABEL_FIELDS,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
)

_FIELDS = ", ".join(FIELDS)
_UNION = "\nUNION ALL\n"
_CHECKS = {
    "flag_amount_negative": "amount < 0",
    "flag_amount_zero": "amount = 0",
    **{
        f"flag_{balance_col}_negative": f"{balance_col} < 0"
        for balance_col in BALANCE_FIELDS
    },
    "flag_sender_balance_mismatch": "sender_balance_error > 0.001",
    "flag_dest_balance_mismatch": "dest_balance_error > 0.001",
    "flag_org_balance_zero_before_nonzero_amount": "oldbalanceorg = 0 AND amount > 0",
    "flag_dest_balance_zero_before_nonzero_amount": "oldbalancedest = 0 AND amount > 0",
    "flag_dest_is_merchant": "namedest LIKE 'M%'",
}


def validation_flags_sql(table: str) -> str:
    """Return SQL that adds the two balance errors and 11 validation flags to ``table``."""
    return f"""
    SELECT *, abs(oldbalanceorg - amount - newbalanceorig) AS sender_balance_error,
           abs(oldbalancedest + amount - newbalancedest) AS dest_balance_error,
           {", ".join(f"coalesce({condition}, false) AS {flag}" for flag, condition in _CHECKS.items())}
    FROM {table}
    """


def unpivot_metrics_sql(query: str, subject_col: str | None = None) -> str:
    """Return SQL that unpivots the metric columns of ``query`` into (subject, metric, value) rows."""
    metric_cols = f"COLUMNS(* EXCLUDE {subject_col})" if subject_col else "COLUMNS(*)"
    return f"""
    SELECT * FROM (SELECT {subject_col or "'all'"}::VARCHAR AS subject, {metric_cols}::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE subject)))
    """


def numeric_profile_sql(column: str) -> str:
    """Return SQL aggregate expressions for a column's mean, standard deviation, min, max and quartiles."""
    return f"""
    avg({column}) AS mean, stddev_samp({column}) AS std, min({column})::DOUBLE AS min,
    quantile_cont({column}, 0.25) AS p25, quantile_cont({column}, 0.5) AS median,
    quantile_cont({column}, 0.75) AS p75, max({column})::DOUBLE AS max
    """


_FLAGGED_SQL = validation_flags_sql("transactions")

VALIDATION_FLAGS_SQL = f"SELECT * EXCLUDE ({_FIELDS}) FROM ({_FLAGGED_SQL})"

SUSPICIOUS_ROWS_SQL = f"""
SELECT row_id, {_FIELDS}, sender_balance_error, dest_balance_error,
       flag_sender_balance_mismatch::INT + flag_dest_balance_mismatch::INT + flag_amount_negative::INT
       + {" + ".join(f"flag_{balance_col}_negative::INT" for balance_col in BALANCE_FIELDS)} AS failed_checks
FROM ({_FLAGGED_SQL}) WHERE failed_checks > 0
"""

SUSPICIOUS_FRAUD_ROWS_SQL = (
    f"SELECT * EXCLUDE failed_checks FROM ({SUSPICIOUS_ROWS_SQL}) WHERE isfraud = 1"
)

FLAG_RATES_SQL = f"""
SELECT type, isfraud, count(*) AS txn_count, avg(COLUMNS('^flag_')::INT)
FROM ({_FLAGGED_SQL}) WHERE type IS NOT NULL GROUP BY type, isfraud
"""

FLAG_COUNTS_SQL = f"""
SELECT flag_name, count(*) FILTER (fired) AS flag_count, count(*) FILTER (fired AND isfraud = 1) AS fraud_count,
       count(*) AS rows_seen, avg(fired::INT) AS flag_rate
FROM ({_FLAGGED_SQL}) UNPIVOT (fired FOR flag_name IN (COLUMNS('^flag_')))
GROUP BY flag_name
"""

FLAG_SUMMARY_SQL = f"SELECT flag_name, flag_count, flag_rate FROM ({FLAG_COUNTS_SQL})"

TABLE_STRUCTURE_SQL = _UNION.join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, count(*) AS row_count,
               count({name}) AS non_null_count, count(*) - count({name}) AS missing_count FROM transactions"""
    for position, (name, data_type) in enumerate(FIELD_TYPES.items(), 1)
)

MISSING_VALUES_SQL = f"SELECT column_name, missing_count FROM ({TABLE_STRUCTURE_SQL})"

DUPLICATE_ROWS_SQL = f"""
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_FIELDS} FROM transactions)) AS value FROM transactions
"""

CLASS_BALANCE_SQL = """
SELECT isfraud, count(*) AS count, count(*) / (SELECT count(*) FROM transactions) AS rate
FROM transactions GROUP BY isfraud
"""

ADDITIVE_TYPE_RISK_SQL = """
SELECT type, count(*) AS txn_count, sum(isfraud)::BIGINT AS fraud_count, sum(coalesce(amount, 0)) AS amount_sum,
       avg(isfraud) AS fraud_rate, avg(coalesce(amount, 0)) AS avg_amount
FROM transactions WHERE type IS NOT NULL GROUP BY type
"""

AUDIT_SUMMARY_SQL = unpivot_metrics_sql(f"""
SELECT count(*) AS row_count, ceil(count(*) / 250000) AS chunk_count, ({DUPLICATE_ROWS_SQL}) AS duplicate_rows,
       sum(isfraud) AS fraud_count, avg(isfraud) AS fraud_rate
FROM transactions
""")

QUALITY_AUDIT_SQL = _UNION.join(
    f"SELECT '{report_name}' AS report, * FROM ({metrics_sql})"
    for report_name, metrics_sql in {
        "audit_summary": AUDIT_SUMMARY_SQL,
        "duplicate_rows": f"SELECT 'all', 'value', value FROM ({DUPLICATE_ROWS_SQL})",
        "missing_values": unpivot_metrics_sql(MISSING_VALUES_SQL, "column_name"),
        "flag_summary": unpivot_metrics_sql(FLAG_SUMMARY_SQL, "flag_name"),
        "class_balance": unpivot_metrics_sql(CLASS_BALANCE_SQL, "isfraud"),
        "type_risk_summary": unpivot_metrics_sql(ADDITIVE_TYPE_RISK_SQL, "type"),
    }.items()
)

CHUNK_AUDIT_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS number,
           row_id > min(row_id) OVER (PARTITION BY {_FIELDS}) AS is_copy
    FROM transactions)
SELECT chunk_size, number // chunk_size AS chunk_no, count(*) AS row_count,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id, min(step) AS min_step, max(step) AS max_step,
       sum(isfraud)::BIGINT AS fraud_count,
       {" + ".join(f"count(*) - count({name})" for name in FIELDS)} AS missing_cells,
       count(*) FILTER (is_copy) AS duplicate_rows
FROM (SELECT *, unnest([250000, 1000]) AS chunk_size FROM numbered)
GROUP BY chunk_size, chunk_no
"""

COLUMN_PROFILES_SQL = "\nUNION ALL BY NAME\n".join(
    [
        *(
            f"SELECT '{name}' AS column_name, count({name}) AS value_count, {numeric_profile_sql(name)} FROM transactions"
            for name in NUMERIC_FIELDS
        ),
        *(
            f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
                       nullif(count(*), 0) AS unique_count, first({name} ORDER BY n DESC, {name}) AS top_value,
                       max(n) AS top_count
                FROM (SELECT {name}, count(*) AS n FROM transactions WHERE {name} IS NOT NULL GROUP BY {name})"""
            for name in TEXT_FIELDS
        ),
    ]
)

NUMERIC_RANGES_SQL = f"""
SELECT column_name, data_type, min, max, mean, median
FROM ({COLUMN_PROFILES_SQL}) JOIN ({TABLE_STRUCTURE_SQL}) USING (column_name) WHERE data_type <> 'string'
"""

CATEGORY_FREQUENCIES_SQL = _UNION.join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS category, count(*) AS txn_count
        FROM transactions GROUP BY {name}"""
    for name in ("type", *LABEL_FIELDS)
)

TIME_COVERAGE_SQL = """
SELECT min(step) AS min_step, max(step) AS max_step, max_step::BIGINT - min_step + 1 AS hours_covered,
       hours_covered / 24 AS days_covered, count(DISTINCT step) AS observed_hours,
       hours_covered - observed_hours AS empty_hours
FROM transactions
"""
