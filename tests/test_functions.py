import math

import pytest
from pyspark.sql.functions import array, col, lit

from tillwatch.functions import parsing
from tillwatch.functions.arithmetic import finite_or_null, safe_ratio, int_or_null
from tillwatch.functions.clock import day_index, hour_of_day
from tillwatch.functions.formatting import format_count, format_currency, format_percent
from tillwatch.sources.scratch import create_local_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over column ``x`` against an ``{input: expected}`` mapping."""

    def assert_expression_results(data_type, expression, cases):
        df = create_local_dataframe(
            spark, [{"x": value} for value in cases], f"x {data_type}"
        )
        assert (
            dict(zip(cases, (row[0] for row in df.select(expression).collect())))
            == cases
        )

    return assert_expression_results


def test_safe_ratio_returns_fill_for_zero_divisor_and_propagates_null(check):
    check("double", safe_ratio(lit(6), "x"), {3.0: 2.0, 0.0: 0.0, None: None})
    check("double", safe_ratio(lit(6), "x", fill=None), {3.0: 2.0, 0.0: None})


def test_infinities_and_nan_become_null(check):
    check(
        "double",
        finite_or_null("x"),
        {1e308: 1e308, math.inf: None, -math.inf: None, math.nan: None},
    )


def test_hours_and_days_start_at_step_one(check):
    check(
        "int",
        array(day_index("x"), hour_of_day("x")),
        {1: [0, 1], 24: [0, 24], 25: [1, 1], 0: [-1, 24]},
    )
    check("int", day_index("x"), {-(2**31): (-(2**31) - 1) // 24})


def test_numeric_parsers_accept_only_plain_decimal_numbers(check):
    # Synthetic, deliberately malformed numbers.
    invalid_cases = dict.fromkeys(
        [
            "",
            "NaN",
            "1,250.00",
            "$80.10",
            "40.5d",
            "0x1F",
            "0x1p3",
            "1_0",
            "٧",
            "7\n",
            "\t7",
            ".",
            "1e",
        ]
    )
    check(
        "string",
        finite_or_null(parsing.parse_decimal("x")),
        {
            " +1.5 ": 1.5,
            ".5": 0.5,
            "7.": 7.0,
            "1E3": 1e3,
            "inf": None,
            "1e999": None,
            **invalid_cases,
        },
    )
    check(
        "string",
        parsing.parse_decimal_or_infinity("x"),
        {
            "2": 2.0,
            " -INF": -math.inf,
            "+Infinity": math.inf,
            "1e999": math.inf,
            **invalid_cases,
        },
    )
    check(
        "string",
        int_or_null(parsing.parse_decimal("x")),
        {
            "7.0": 7,
            "007": 7,
            "7.5": None,
            "2147483648": None,
            "-2147483648": -(2**31),
            **invalid_cases,
        },
    )
    check(
        "string",
        parsing.parse_integer("x"),
        {" -7 ": -7, "+7": 7, "7.0": None, "2147483648": None, **invalid_cases},
    )


def test_split_csv_line_respects_quoting(check):
    many_quotes = '"' + 'a""' * 50_000 + '"'
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""","", x ': ["a,b", 'say "hi"', "", " x "],
        r'"back\",slash': ["back\\", "slash"],
        many_quotes: ['a"' * 50_000],
        'a,"unclosed': None,
        '"closed"early,b': None,
        'in"side,b': None,
    }
    check("string", parsing.split_csv_line("x"), cases)


def test_formatters_round_half_to_even_ignoring_floating_point_error(check):
    x = col("x")
    check(
        "double",
        format_currency(x),
        {
            1234.5: "$1,234.50",
            -1234.5: "$-1,234.50",
            0.125: "$0.12",
            2.675: "$2.68",
            None: None,
        },
    )
    check("double", format_currency(x), {1e33: "$1" + ",000" * 11 + ".00"})
    check(
        "double",
        format_percent(x, 2),
        {0.123: "12.30%", 12.5: "1250.00%", 0.00125: "0.12%", 0.0: "0.00%"},
    )
    check("double", format_count(x), {12345.0: "12,345", 0.0: "0"})
