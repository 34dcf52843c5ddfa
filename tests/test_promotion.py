from types import SimpleNamespace

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.support import assert_same_rows, ledger, make_transaction
from tillwatch.operators.features import build_features, resolve_model_inputs
from tillwatch.plans.promotion import PromotedModel
from tillwatch.schema import BALANCE_FIELDS
from tillwatch.sources.scratch import materialize


def with_digest_of_inputs(features):
    return features.withColumn(
        "predicted_probability", F.hash(*resolve_model_inputs(features))
    )


def test_scoring_deliveries_does_not_read_balances_of_other_rows(spark, tmp_path):
    # Materialize first, because Spark evaluates every column of a local relation during planning.
    ledger_df = materialize(
        ledger(
            spark, [make_transaction(n, step=n, amount=float(n)) for n in range(1, 6)]
        )
    )
    feed_df = ledger_df.filter("row_id IN (3, 5)").withColumn(
        "delivery_id", col("row_id")
    )
    unreadable_balances_df = ledger_df.withColumns(
        dict.fromkeys(
            BALANCE_FIELDS, raise_error(lit("a balance was read")).cast("double")
        )
    )
    model = PromotedModel(
        "digest",
        SimpleNamespace(transform=with_digest_of_inputs),
        {"threshold": 0.5},
        [1, 2],
    )
    scored_df = model.score_deliveries(
        unreadable_balances_df, feed_df, f"{tmp_path}/scored"
    )
    expected_df = with_digest_of_inputs(build_features(ledger_df, [1, 2])).filter(
        "row_id IN (3, 5)"
    )
    assert_same_rows(
        *(
            df.select("row_id", "predicted_probability")
            for df in (scored_df, expected_df)
        )
    )
