"""DuckDB reference SQL for :mod:`tillwatch.queries.loading`."""

from tillwatch.schema import (
    FIELDS,
    LABEL_FIELDS,
    MONEY_FIELDS,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    TEXT_FIELDS,
)

_FIELDS_SQL = ", ".join(FIELDS)
_INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_INFINITY_PATTERN = "'(?i) *[+-]?inf(inity)? *'"
_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _parse_finite_sql(text_col: str) -> str:
    cast_expr = f"try_cast({text_col} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text_col}, {_DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def _coerce_numeric_sql(name: str) -> str:
    if name in TEXT_FIELDS:
        return f"nullif({name}, '')"
    number_expr = _parse_finite_sql(name)
    return (
        number_expr
        if name in MONEY_FIELDS
        else f"if({number_expr} = floor({number_expr}), try_cast({number_expr} AS INT), NULL)"
    )


def _parse_field_sql(name: str) -> str:
    text_col = f"text_{name}"
    if name == "step":
        return f"CASE WHEN regexp_full_match({text_col}, {_INTEGER_PATTERN}) THEN try_cast({text_col} AS INT) END"
    if name in LABEL_FIELDS:
        return f"CASE WHEN regexp_full_match({text_col}, ' *[01] *') THEN try_cast({text_col} AS INT) END"
    return _parse_finite_sql(text_col) if name in MONEY_FIELDS else text_col


_EXPORT_LINES_SQL = f"""
SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM export_lines)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
"""

# A field may be fully quoted or start with a quoted segment; any other quote is treated as a literal character.
_LENIENT_FIELD_PATTERN = '(?:"((?:[^"]|"")*)")?([^,]*)'
_LENIENT_EXPORT_LINES_SQL = f"""
SELECT *, first_value(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header
FROM (
    SELECT *, CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 0 THEN
        [replace(regexp_replace(field, '^{_LENIENT_FIELD_PATTERN},$', '\\1\\2'), '""', '"')
         FOR field IN regexp_extract_all(line_text || ',', '{_LENIENT_FIELD_PATTERN},')] END AS fields
    FROM export_lines)
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
"""

_INVALID_MONEY_CASES = " ".join(
    f"WHEN text_{name} IS NOT NULL AND {name} IS NULL THEN '{name} is not a finite number'"
    for name in MONEY_FIELDS
)

_RAW_FIELDS_CTE = f"""
raw AS (
    SELECT *, [lower(trim(name, ' ')) FOR name IN header] AS names,
           {", ".join(f"fields[list_position(names, '{name}')] AS raw_{name}" for name in FIELDS)}
    FROM ({_EXPORT_LINES_SQL})),
texts AS (
    SELECT *, {", ".join(f"if(raw_{name} IN {_NULL_MARKERS}, NULL, raw_{name}) AS text_{name}" for name in FIELDS)},
           [field FOR field IN {list(FIELDS)} IF NOT coalesce(list_contains(names, field), false)] AS absent,
           [field FOR field IN {list(FIELDS)} IF len([name FOR name IN names IF name = field]) > 1] AS repeated
    FROM raw)
"""

PARSED_LINES_SQL = f"""
WITH {_RAW_FIELDS_CTE},
typed AS (SELECT *, {", ".join(f"{_parse_field_sql(name)} AS {name}" for name in FIELDS)} FROM texts)
SELECT file_name, line_id, {_FIELDS_SQL},
       CASE WHEN len(absent) > 0 THEN 'header lacks ' || array_to_string(absent, ', ')
            WHEN len(repeated) > 0 THEN 'header repeats ' || array_to_string(repeated, ', ')
            WHEN fields IS NULL THEN 'malformed quoting'
            WHEN len(fields) <> len(header) THEN len(fields) || ' fields instead of ' || len(header)
            WHEN step IS NULL THEN 'step is not a 32-bit integer'
            {" ".join(f"WHEN {name} IS NULL THEN '{name} is not 0 or 1'" for name in LABEL_FIELDS)}
            {_INVALID_MONEY_CASES}
       END AS reason,
       CASE WHEN is_header THEN 'header' WHEN line_text = '' THEN 'empty'
            WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status
FROM typed
"""

ACCEPTED_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_id, file_name, {_FIELDS_SQL}
FROM ({PARSED_LINES_SQL}) WHERE status = 'accepted'
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT file_name, reason, count(*) AS line_count FROM ({PARSED_LINES_SQL}) WHERE status = 'rejected' GROUP BY ALL
"""


def _infer_column_type_sql(predicate: str) -> str:
    return (
        f"CASE WHEN bool_and(is_integer) FILTER ({predicate}) THEN 'bigint' "
        f"WHEN bool_and(fits_double) FILTER ({predicate}) THEN 'double' ELSE 'string' END"
    )


INFERRED_TYPES_SQL = f"""
WITH lines AS ({_LENIENT_EXPORT_LINES_SQL}),
columns AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM lines WHERE is_header),
records AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS record_no
    FROM lines WHERE NOT is_header AND line_text <> '' AND len(fields) = len(header)),
cells AS (
    SELECT *, regexp_full_match(cell, {_INTEGER_PATTERN}) AND try_cast(cell AS BIGINT) IS NOT NULL AS is_integer,
           cell IN {_NULL_MARKERS} OR regexp_full_match(cell, {_DECIMAL_PATTERN})
               OR regexp_full_match(cell, {_INFINITY_PATTERN}) AS fits_double
    FROM (SELECT file_name, record_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
          FROM records))
SELECT file_name, column_no, column_name, count(record_no) AS record_count,
       {_infer_column_type_sql("record_no <= 1000")} AS probe_type, {_infer_column_type_sql("true")} AS full_type
FROM columns LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""

FIRST_ROWS_SQL = f"SELECT row_id, {', '.join(REQUIRED_FIELDS)} FROM transactions ORDER BY row_id LIMIT 10000"

EVENT_ORDER_SQL = """
SELECT row_id, step, row_number() OVER (ORDER BY row_id) - 1 AS input_position,
       row_number() OVER (ORDER BY step, row_id) - 1 AS event_position
FROM transactions
"""

COERCED_NUMBERS_SQL = f"""
SELECT row_id, {", ".join(f"{_coerce_numeric_sql(name)} AS {name}" for name in NUMERIC_FIELDS)},
       {" + ".join(f"({name} IS NOT NULL AND {_coerce_numeric_sql(name)} IS NULL)::INT" for name in NUMERIC_FIELDS)} AS junk_count
FROM untyped_transactions
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT * FROM (
    SELECT row_id, {", ".join(f"{_coerce_numeric_sql(name)} AS {name}" for name in FIELDS)}
    FROM (SELECT min(row_id) AS row_id, {_FIELDS_SQL} FROM untyped_transactions GROUP BY ALL))
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)}
"""

DEDUPLICATED_SQL = f"SELECT min(row_id) AS row_id, {_FIELDS_SQL}, count(*) AS copies FROM transactions GROUP BY ALL"


def _parse_with_infinities_sql(name: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({name}, {_DECIMAL_PATTERN}) OR regexp_full_match({name}, {_INFINITY_PATTERN}) "
        f"THEN coalesce(try_cast({name} AS DOUBLE), if(trim({name}) LIKE '-%', '-inf', 'inf')::DOUBLE) END AS {name}"
    )


_MONEY_FEATURES_SQL = f"""
SELECT *, amount / nullif(oldbalanceorg, 0) AS orig_amount_to_oldbalance_ratio,
       oldbalanceorg - newbalanceorig AS orig_balance_drop,
       (oldbalanceorg - newbalanceorig) / nullif(oldbalanceorg, 0) AS orig_balance_drop_ratio
FROM (SELECT row_id, {", ".join(map(_parse_with_infinities_sql, MONEY_FIELDS))} FROM untyped_transactions)
"""

FINITE_MONEY_FEATURES_SQL = (
    f"SELECT if(isfinite(COLUMNS(*)), COLUMNS(*), NULL) FROM ({_MONEY_FEATURES_SQL})"
)

INFINITE_VALUES_SQL = f"""
SELECT feature,
       count(*) FILTER (number = 'inf'::DOUBLE) AS positive_inf_count,
       count(*) FILTER (number = '-inf'::DOUBLE) AS negative_inf_count,
       count(*) FILTER (number IS NULL OR isnan(number)) AS missing_count,
       count(*) FILTER (isfinite(number)) AS finite_count,
       count(*) - finite_count AS null_count_after
FROM ({_MONEY_FEATURES_SQL}) UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE row_id)))
GROUP BY feature
"""

CLEAN_EXPORTS_SQL = f"""
WITH {_RAW_FIELDS_CTE},
firsts AS (
    SELECT file_name, line_id, {", ".join(f"text_{name} AS {name}" for name in FIELDS)}
    FROM texts
    WHERE NOT is_header AND NOT list_has_any(absent, {list(REQUIRED_FIELDS)}) AND len(repeated) = 0
      AND len(fields) = len(header)
    QUALIFY row_number() OVER (PARTITION BY {_FIELDS_SQL} ORDER BY file_name, line_id) = 1)
SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_id, file_name, {_FIELDS_SQL}
FROM (SELECT file_name, line_id, {", ".join(f"{_coerce_numeric_sql(name)} AS {name}" for name in FIELDS)} FROM firsts)
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)}
"""


def _section_metrics_sql(
    section: str, subject: str, metrics: dict[str, str], source: str = "accepted"
) -> str:
    values = ", ".join(f"({expr})::DOUBLE" for expr in metrics.values())
    metric_columns = f"unnest({list(metrics)}) AS metric, unnest([{values}]) AS value"
    return f"SELECT '{section}' AS section, {subject} AS subject, {metric_columns} FROM {source}"


def _column_metrics_sql(name: str) -> str:
    metrics = {
        "value_count": f"count({name})",
        "missing_count": f"count(*) - count({name})",
    }
    if name in TEXT_FIELDS:
        top_count_sql = f"SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM accepted GROUP BY {name})"
        return _section_metrics_sql(
            "column",
            f"'{name}'",
            metrics
            | {"unique_count": f"count(DISTINCT {name})", "top_count": top_count_sql},
        )
    metrics |= {
        "mean": f"avg({name})",
        "std": f"stddev_samp({name})",
        "min": f"min({name})",
        "max": f"max({name})",
    }
    quantiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    metrics |= {
        metric: f"quantile_cont({name}, {quantile})"
        for metric, quantile in quantiles.items()
    }
    return _section_metrics_sql("column", f"'{name}'", metrics)


_STEP_SPAN_SQL = "max(step)::BIGINT - min(step) + 1"
_GROUP_BY_VALUE_TEMPLATE = "accepted WHERE {0} IS NOT NULL GROUP BY {0}"
_TIME_COVERAGE_METRICS = {
    "min_step": "min(step)",
    "max_step": "max(step)",
    "hours_covered": _STEP_SPAN_SQL,
    "days_covered": f"({_STEP_SPAN_SQL}) / 24",
}

FIRST_LOOK_SQL = (
    f"WITH accepted AS MATERIALIZED ({ACCEPTED_ROWS_SQL})\n"
    + "\nUNION ALL\n".join(
        [
            _section_metrics_sql(
                "shape",
                "'all'",
                {"row_count": "count(*)", "column_count": str(len(FIELDS))},
            ),
            *map(_column_metrics_sql, FIELDS),
            *(
                _section_metrics_sql(
                    name,
                    f"{name}::VARCHAR",
                    {"txn_count": "count(*)"},
                    _GROUP_BY_VALUE_TEMPLATE.format(name),
                )
                for name in ("type", *LABEL_FIELDS)
            ),
            _section_metrics_sql("time", "'all'", _TIME_COVERAGE_METRICS),
        ]
    )
)
