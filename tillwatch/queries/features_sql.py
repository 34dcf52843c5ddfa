"""DuckDB reference SQL for :mod:`tillwatch.queries.features`."""

from tillwatch.operators.features import (
    RECEIVER_HISTORY_FEATURES,
    SENDER_HISTORY_FEATURES,
    velocity_feature_names,
)
from tillwatch.queries.loading_sql import CLEAN_TRANSACTIONS_SQL
from tillwatch.queries.monitoring_sql import DAY_SQL
from tillwatch.queries.quality_sql import numeric_profile_sql
from tillwatch.schema import FIELDS

_VELOCITY_COLUMNS = ", ".join(velocity_feature_names())


def _history_sql(account_col: str, prefix: str) -> str:
    prior_window = f"(PARTITION BY {account_col} ORDER BY step, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"""
    if({account_col} IS NULL, NULL, count(*) OVER {prior_window}) AS {prefix}_txn_count_prior,
    if({account_col} IS NULL, NULL, coalesce(sum(amount) OVER {prior_window}, 0)) AS {prefix}_amount_prior_sum,
    {prefix}_amount_prior_sum / nullif({prefix}_txn_count_prior, 0) AS {prefix}_avg_amount_prior,
    if({account_col} IS NULL, NULL, last_value(step) OVER {prior_window}) AS {prefix}_prev_step,
    try_cast(step::BIGINT - {prefix}_prev_step AS INT) AS {prefix}_time_since_prev
    """


def _sender_steps_sql(table_name: str, frame_type: str) -> str:
    window_exprs = (
        f"""sum(count(*)) OVER (steps {frame_type} BETWEEN {n} PRECEDING AND 1 PRECEDING)::BIGINT AS orig_txn_count_last_{n},
            sum(sum(coalesce(amount, 0))) OVER (steps {frame_type} BETWEEN {n} PRECEDING AND 1 PRECEDING)
                AS orig_amount_sum_last_{n}"""
        for n in (1, 6, 24)
    )
    return f"""
    SELECT nameorig, step, {", ".join(window_exprs)} FROM {table_name} GROUP BY nameorig, step
    WINDOW steps AS (PARTITION BY nameorig ORDER BY step)
    """


def build_feature_table_sql(table_name: str) -> str:
    """Return SQL that builds the 38-column feature table from the transactions in ``table_name``."""
    return f"""
    SELECT {", ".join(FIELDS)}, row_id, (step - 24 * {DAY_SQL}::BIGINT)::INT AS hour, {DAY_SQL} AS day,
           if(type = 'TRANSFER', 1, 0) AS is_transfer, if(type = 'CASH_OUT', 1, 0) AS is_cash_out,
           {_history_sql("nameorig", "orig")},
           if(nameorig IS NULL, NULL, lag(amount) OVER (PARTITION BY nameorig ORDER BY step, row_id))
               AS orig_prev_amount,
           amount / nullif(oldbalanceorg, 0) AS orig_amount_to_oldbalance_ratio,
           oldbalanceorg - newbalanceorig AS orig_balance_drop,
           orig_balance_drop / nullif(oldbalanceorg, 0) AS orig_balance_drop_ratio,
           amount / nullif(orig_avg_amount_prior, 0) AS orig_amount_vs_prior_avg,
           {_history_sql("namedest", "dest")},
           amount / nullif(dest_avg_amount_prior, 0) AS amount_vs_dest_prior_avg,
           {_VELOCITY_COLUMNS}
    FROM {table_name} LEFT JOIN ({_sender_steps_sql(table_name, "ROWS")}) USING (nameorig, step)
    """


FEATURE_TABLE_SQL = build_feature_table_sql("transactions")

CLEAN_FEATURE_TABLE_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in velocity_feature_names())})
FROM ({build_feature_table_sql("clean")})
"""

TIME_FEATURES_SQL = f"SELECT row_id, step, hour, day, is_transfer, is_cash_out FROM ({FEATURE_TABLE_SQL})"

BALANCE_RATIOS_SQL = f"""
SELECT row_id, orig_amount_to_oldbalance_ratio, orig_balance_drop, orig_balance_drop_ratio FROM ({FEATURE_TABLE_SQL})
"""

SENDER_HISTORY_SQL = f"SELECT row_id, nameorig, step, {', '.join(SENDER_HISTORY_FEATURES)} FROM ({FEATURE_TABLE_SQL})"

RECEIVER_HISTORY_SQL = f"SELECT row_id, namedest, step, {', '.join(RECEIVER_HISTORY_FEATURES)} FROM ({FEATURE_TABLE_SQL})"

SENDER_VELOCITY_SQL = (
    f"SELECT row_id, nameorig, step, {_VELOCITY_COLUMNS} FROM ({FEATURE_TABLE_SQL})"
)

CLOCK_VELOCITY_SQL = f"""
SELECT row_id, nameorig, step,
       {", ".join(f"if(nameorig IS NULL, NULL, coalesce({name}, 0)) AS {name}" for name in velocity_feature_names())}
FROM transactions LEFT JOIN ({_sender_steps_sql("transactions", "RANGE")}) USING (nameorig, step)
"""

REPEAT_ACTIVITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT row_id, '{side}' AS side, name{prefix} AS account, step, amount,
               {prefix}_txn_count_prior AS prior_count, {prefix}_time_since_prev AS time_since_prev
        FROM ({FEATURE_TABLE_SQL}) WHERE prior_count > 0"""
    for side, prefix in (("sender", "orig"), ("receiver", "dest"))
)

_FEATURE_VALUES_SQL = f"""
SELECT * FROM (SELECT COLUMNS('^(orig_|dest_|amount_vs_)')::DOUBLE FROM ({FEATURE_TABLE_SQL}))
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(*)))
"""

FEATURE_PROFILE_SQL = f"""
SELECT feature, count(number) AS value_count, avg((number IS NULL)::INT) AS null_rate, {numeric_profile_sql("number")}
FROM ({_FEATURE_VALUES_SQL}) GROUP BY feature
"""

FEATURE_HEALTH_SQL = f"""
SELECT feature, avg((number IS NULL)::INT) AS null_rate, count(*) FILTER (isinf(number)) AS inf_count
FROM ({_FEATURE_VALUES_SQL}) GROUP BY feature
"""

CASH_OUT_LINKS_SQL = """
SELECT c.row_id, c.step, c.nameorig, c.amount, c.isfraud, t.row_id AS transfer_row_id, t.nameorig AS transfer_sender,
       t.amount AS transfer_amount, t.isfraud AS transfer_isfraud, c.step - t.step AS hours_since_transfer,
       c.amount / nullif(t.amount, 0) AS cash_out_ratio
FROM (FROM transactions WHERE type = 'CASH_OUT') c
LEFT JOIN (FROM transactions WHERE type = 'TRANSFER') t
    ON t.namedest = c.nameorig AND (t.step, t.row_id) < (c.step, c.row_id)
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY t.step DESC, t.row_id DESC) = 1
"""
