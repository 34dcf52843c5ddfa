"""DuckDB reference SQL for the results of :mod:`tillwatch.queries.learning` that do not depend on random sampling."""

from tillwatch.operators.features import engineered_feature_names
from tillwatch.queries.features_sql import FEATURE_TABLE_SQL
from tillwatch.schema import BALANCE_FIELDS

_MODEL_INPUTS = (
    "step",
    "hour",
    "day",
    "amount",
    *BALANCE_FIELDS,
    "is_transfer",
    "is_cash_out",
    *engineered_feature_names(),
)


def _cut(fraction: float) -> str:
    return f"""(
    SELECT steps[floor(len(steps) * {fraction}::DOUBLE)::INT + 1]
    FROM (SELECT list(DISTINCT step ORDER BY step) AS steps FROM transactions))"""


TRAIN_CUT, VALIDATION_CUT = _cut(0.7), _cut(0.85)

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT row_id, step,
       CASE WHEN step <= train_cut THEN 'train' WHEN step > validation_cut THEN 'test' ELSE 'validation' END AS split,
       train_cut, validation_cut
FROM (SELECT *, {TRAIN_CUT} AS train_cut, {VALIDATION_CUT} AS validation_cut FROM transactions)
"""

_CLASS_SIZES_SQL = f"""
SELECT count(*) FILTER (isfraud = 1) AS frauds, count(*) FILTER (isfraud = 0) AS others,
       greatest(0, least(others, 20 * frauds, 300000 - frauds)) AS drawn
FROM transactions WHERE step <= {TRAIN_CUT}
"""
_SPLIT_PREDICATES = {
    "train_full": f"step <= {TRAIN_CUT}",
    "validation": f"step > {TRAIN_CUT} AND step <= {VALIDATION_CUT}",
    "fit": f"step <= {VALIDATION_CUT}",
    "test": f"step > {VALIDATION_CUT}",
}

SPLIT_SUMMARY_SQL = "\nUNION ALL\n".join(
    [
        *(
            f"""SELECT '{name}' AS split, count(*) AS row_count, count(*) FILTER (isfraud = 1) AS fraud_count,
                       coalesce(avg(isfraud), 0) AS fraud_rate, min(step) AS min_step, max(step) AS max_step
                FROM transactions WHERE {predicate}"""
            for name, predicate in _SPLIT_PREDICATES.items()
        ),
        f"""SELECT 'train_sample', frauds + drawn, frauds, coalesce(frauds / nullif(frauds + drawn, 0), 0), NULL, NULL
            FROM ({_CLASS_SIZES_SQL})""",
    ]
)

CLASS_WEIGHTS_SQL = f"""
SELECT *, sum(class_count) OVER own_set / (count(*) OVER own_set * class_count) AS weight
FROM (SELECT unnest(['train_full', 'train_full', 'train_sample', 'train_sample']) AS split,
             unnest([1, 0, 1, 0]) AS isfraud, unnest([frauds, others, frauds, drawn]) AS class_count
      FROM ({_CLASS_SIZES_SQL}))
WHERE class_count > 0
WINDOW own_set AS (PARTITION BY split)
"""

_IMPUTED_VALUES_SQL = f"""
SELECT *, coalesce(median(number) FILTER (in_fit AND present) OVER (PARTITION BY feature), 0) AS fill_value,
       if(present, number, fill_value) AS filled
FROM (
    SELECT *, coalesce(isfinite(number), false) AS present
    FROM (SELECT row_id, step <= {VALIDATION_CUT} AS in_fit, COLUMNS({list(_MODEL_INPUTS)})::DOUBLE
          FROM ({FEATURE_TABLE_SQL}))
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (row_id, in_fit)))))
"""

MEDIAN_IMPUTATION_SQL = f"""
SELECT feature, fill_value, count(*) FILTER (in_fit AND NOT present) AS fit_filled,
       count(*) FILTER (NOT in_fit AND NOT present) AS test_filled,
       avg(filled) FILTER (in_fit) AS fit_mean_after, avg(filled) FILTER (NOT in_fit) AS test_mean_after
FROM ({_IMPUTED_VALUES_SQL}) GROUP BY feature, fill_value
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH cells AS ({_IMPUTED_VALUES_SQL}),
moments AS (
    SELECT feature, avg(filled) AS mean, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM cells WHERE in_fit GROUP BY feature)
SELECT row_id, if(in_fit, 'fit', 'test') AS split,
       {", ".join(f"max((filled - mean) / scale) FILTER (feature = '{name}') AS z_{name}" for name in _MODEL_INPUTS)}
FROM cells JOIN moments USING (feature) GROUP BY row_id, in_fit
"""
