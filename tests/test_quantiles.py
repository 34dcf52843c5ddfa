import math

import numpy as np
import pytest

from tests.support import assert_same_rows
from tillwatch.operators.profiling import describe_numeric_columns
from tillwatch.operators.quantiles import MEDIAN, compute_exact_quantiles
from tillwatch.sources.scratch import create_local_dataframe

QUANTILE_LEVELS = {"lowest": 0, "p01": 0.01, "median": 0.5, "p95": 0.95, "highest": 1}


def make_edge_case_groups() -> dict:
    rng = np.random.default_rng(0)
    return {
        "long tail": rng.lognormal(8, 3, 500).tolist(),
        "both signs": [*rng.normal(0, 100, 200).tolist(), 0.0, -0.0],
        "mostly one value": [0.0] * 300 + rng.random(40).tolist(),
        "one narrow cluster": (1e9 + rng.random(400)).tolist(),
        "a cluster within a cluster": [
            1e9 + 1e6,
            *(1e9 + rng.random(300) / 1000).tolist(),
        ],
        "neighboring doubles": [1.0, math.nextafter(1, 2)] * 40,
        "extremes": [-1e300, -5e-324, 5e-324, 1e-300, 1e300],
        "single": [7.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }


def create_groups_df(spark, groups):
    records = [
        {"g": group, "x": x}
        for group, values in groups.items()
        for x in [*values, None, math.nan, math.inf]
    ]
    return create_local_dataframe(spark, records, "g string, x double")


@pytest.mark.parametrize("max_bracket_values", [1_000, 5])
def test_exact_quantiles_match_numpy(spark, max_bracket_values):
    groups = make_edge_case_groups()
    result_df = compute_exact_quantiles(
        create_groups_df(spark, groups),
        ["x"],
        QUANTILE_LEVELS,
        ["g"],
        max_bracket_values=max_bracket_values,
    )
    expected = {
        group: pytest.approx(
            np.quantile(values, list(QUANTILE_LEVELS.values())), rel=1e-14, abs=0
        )
        for group, values in groups.items()
    }
    assert {
        group: quantiles
        for group, *quantiles in result_df.select("g", *QUANTILE_LEVELS).collect()
    } == expected


def test_quantiles_are_exact_when_brackets_exceed_broadcast_limit(
    spark, tiny_broadcasts
):
    groups = make_edge_case_groups()
    result_df = compute_exact_quantiles(
        create_groups_df(spark, groups), ["x"], MEDIAN, ["g"], max_bracket_values=100
    )
    assert_same_rows(
        result_df.select("g", "median"),
        [(group, float(np.median(values))) for group, values in groups.items()],
    )


def test_profile_is_numerically_stable_and_includes_all_null_columns(spark):
    offset_values = (1e6 + np.random.default_rng(1).random(200)).tolist()
    records = [
        {
            "offset": x,
            "constant": 0.1,
            "empty": None,
            "lone": 5 if x == offset_values[0] else None,
        }
        for x in offset_values
    ]
    df = create_local_dataframe(
        spark, records, "offset double, constant double, empty double, lone int"
    )
    profile = {
        row.column_name: row
        for row in describe_numeric_columns(df, df.columns).collect()
    }
    assert profile["offset"].std == pytest.approx(
        np.std(offset_values, ddof=1), rel=1e-7
    )
    assert (profile["constant"].mean, profile["constant"].std) == (0.1, 0.0)
    assert (
        profile["empty"].value_count,
        profile["empty"].mean,
        profile["empty"].median,
    ) == (0, None, None)
    assert (
        profile["lone"].missing_count,
        profile["lone"].std,
        profile["lone"].p25,
    ) == (199, None, 5.0)


def test_rejects_quantile_level_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_exact_quantiles(spark.range(3), ["id"], {"p95": 95})
