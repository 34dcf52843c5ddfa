import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    ledger,
    make_messy_transactions,
    make_transaction,
)
from tillwatch.operators.cleaning import clean_transactions
from tillwatch.operators.features import build_features, resolve_model_inputs
from tillwatch.operators.periods import with_period_risk
from tillwatch.plans.features import (
    FeatureStore,
    run_clean_feature_build,
    run_feature_build,
)
from tillwatch.plans.repairs import impute_medians, remove_infinities
from tillwatch.queries.features import feature_catalog
from tillwatch.queries.features_sql import FEATURE_PROFILE_SQL
from tillwatch.schema import FIELDS, LABEL_FIELDS, TEXT_FIELDS, MissingColumnsError


def cast_fields_to_string(df):
    return df.select("row_id", *(col(name).cast("string") for name in FIELDS))


def test_catalog_describes_all_features_and_reports_coverage(spark, awkward_dir):
    catalog_df = feature_catalog(spark, awkward_dir)
    expected_sql = f"SELECT feature AS feature_name, value_count, 1 - null_rate AS coverage FROM ({FEATURE_PROFILE_SQL})"
    assert_matches_sql(
        catalog_df.select("feature_name", "value_count", "coverage"),
        expected_sql,
        awkward_dir,
    )
    rows = catalog_df.collect()
    assert len({row.what_it_measures for row in rows}) == 22
    assert all(
        row.why_it_might_indicate_risk
        and row.strictly_past_only
        and row.safe_for_modeling
        for row in rows
    )
    assert {row.feature_name for row in rows if row.needs_balance_after} == {
        "orig_balance_drop",
        "orig_balance_drop_ratio",
    }


def test_custom_windows_propagate_to_catalog_and_model_inputs(spark, tmp_path):
    outputs = run_feature_build(
        ledger(spark, make_messy_transactions(50)), str(tmp_path), windows=(2, 48)
    )
    assert "orig_amount_sum_last_48" in resolve_model_inputs(outputs["model_features"])
    assert outputs["feature_inventory"].count() == 20


def test_model_inputs_exclude_labels_ids_and_period_risk(spark):
    features_df = build_features(ledger(spark, [make_transaction(1)]))
    input_columns = resolve_model_inputs(with_period_risk(features_df, None, None))
    assert set(input_columns) == set(features_df.columns) - {
        "row_id",
        *LABEL_FIELDS,
        *TEXT_FIELDS,
    }
    assert len(resolve_model_inputs(features_df.drop("hour"))) == 31
    with pytest.raises(MissingColumnsError, match="no_such_feature"):
        resolve_model_inputs(features_df, ["amount", "no_such_feature"])


def test_feature_store_loads_only_committed_writes(spark, tmp_path):
    df = ledger(spark, make_messy_transactions(80))
    store = FeatureStore(spark, str(tmp_path))
    built_df = store.load_or_build(lambda: df)
    assert not any(tmp_path.iterdir())

    store.save(built_df.limit(5))
    Path(store.path, "_SUCCESS").unlink()
    assert store.load_or_build(lambda: df).count() == 80
    with pytest.raises(FileNotFoundError):
        store.load()

    store.save(built_df)
    loaded_df = FeatureStore(spark, str(tmp_path)).load_or_build(
        lambda: pytest.fail("the ledger was read")
    )
    assert loaded_df.dtypes == built_df.dtypes
    assert_same_rows(loaded_df, built_df)


def test_cleaning_reports_missing_required_columns_and_allows_missing_optional_columns(
    spark,
):
    raw_df = cast_fields_to_string(ledger(spark, [make_transaction(1)]))
    with pytest.raises(MissingColumnsError, match="amount, namedest"):
        clean_transactions(raw_df.drop("amount", "namedest"))
    assert (
        clean_transactions(
            raw_df.drop("isfraud").withColumnRenamed("nameorig", "nameOrig")
        )
        .first()
        .isfraud
        is None
    )


def test_clean_feature_build_reports_dropped_rows_and_removes_infinities(
    spark, tmp_path
):
    records = [
        make_transaction(1),
        make_transaction(2),
        make_transaction(3, type=""),
        make_transaction(4, amount=1e300, oldbalanceorg=1e-300),
    ]
    outputs = run_clean_feature_build(
        cast_fields_to_string(ledger(spark, records)), str(tmp_path)
    )
    assert outputs["cleaning_summary"].first().asDict() == {
        "rows_before": 4,
        "rows_after": 2,
    }
    assert_same_rows(
        outputs["feature_health"].filter("inf_count > 0"),
        [("orig_amount_to_oldbalance_ratio", 0.0, 1)],
    )
    stored_values = [
        value
        for row in outputs["model_features"].collect()
        for value in row
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, stored_values))


def test_repairs_keep_all_rows_and_change_only_null_or_infinite_values(spark, tmp_path):
    amounts = [1.0, 2.0, 6.0, math.inf, None]
    df = ledger(
        spark,
        (
            make_transaction(row_id, amount=amount)
            for row_id, amount in enumerate(amounts)
        ),
    )
    finite_result = remove_infinities(df, ["amount"], str(tmp_path))
    assert_same_rows(
        finite_result.rows.select("row_id", "amount"),
        enumerate([1.0, 2.0, 6.0, None, None]),
    )
    assert_same_rows(finite_result.report, [("amount", 1, 0, 1, 3, 2)])
    imputed_result = impute_medians(df, str(tmp_path), ["amount"])
    assert_same_rows(
        imputed_result.rows,
        df.withColumn("amount", expr("IF(row_id < 3, amount, 2.0)")),
    )
