"""Tests for reading CSV exports. All input files, including the malformed lines, are synthetic."""

import gzip

import pytest

from tests.support import (
    assert_same_rows,
    ledger,
    make_messy_transactions,
    make_transaction,
)
from tillwatch.operators.features import build_features
from tillwatch.plans import ingest
from tillwatch.plans.first_look import profile_source
from tillwatch.plans.ingest import ReconciliationError, clean_exports, ingest_exports
from tillwatch.schema import FIELDS, MissingColumnsError
from tillwatch.sources import exports
from tillwatch.sources.reports import write_report
from tillwatch.sources.tables import read_transactions

HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)


def make_csv_line(step, amount="1.5"):
    return f"{step},PAYMENT,{amount},C1,9,7.5,M1,0,0,0,0"


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing area"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_row_ids_follow_file_order_across_splits_directories_and_codecs(
    spark, landing, tmp_path, tiny_splits
):
    (landing / "b").mkdir()
    (landing / "a+1 %.csv").write_text(
        "\n".join(
            [
                HEADER,
                *(make_csv_line(n) + "\ncut" * (n % 10 == 0) for n in range(1_000)),
            ]
        )
    )
    (landing / "b" / "a+1 %.csv").write_text(
        "\r\n".join([HEADER, make_csv_line(1_000), "", make_csv_line(1_001), ""]),
        "utf-8-sig",
    )
    (landing / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line(1_002)}\n".encode())
    )
    result = ingest_exports(spark, str(landing), str(tmp_path / "out"))
    file_names = ["a+1 %.csv"] * 1_000 + ["b/a+1 %.csv"] * 2 + ["c.csv.gz"]
    assert_same_rows(
        result.transactions.select("row_id", "step", "file_name"),
        [(n, n, name) for n, name in enumerate(file_names)],
    )
    assert result.line_counts == {
        "header": 3,
        "empty": 1,
        "accepted": 1_003,
        "rejected": 100,
    }


def test_invalid_lines_and_files_are_quarantined_with_reasons(
    spark, landing, tmp_path, caplog
):
    reasons_by_line = {
        HEADER: "step is not a 32-bit integer",
        make_csv_line(1, '"cut'): "malformed quoting",
        make_csv_line(1) + ",0": "12 fields instead of 11",
        make_csv_line(1, "inf"): "amount is not a finite number",
        make_csv_line(1)[:-1] + "2": "isflaggedfraud is not 0 or 1",
    }
    (landing / "mixed.csv").write_text(
        "\n".join([HEADER, make_csv_line(" 7 ", "N/A"), *reasons_by_line])
    )
    (landing / "short.csv").write_text(
        HEADER.replace("amount,", "").replace(",isFraud", "") + "\nanything\n"
    )
    for _ in range(2):
        result = ingest_exports(spark, str(landing), str(tmp_path / "out"))
    assert_same_rows(
        result.transactions.select("row_id", "step", "amount"), [(0, 7, None)]
    )
    rejected_file_row = ("short.csv", "anything", "header lacks amount, isfraud")
    assert_same_rows(
        result.quarantine,
        [
            rejected_file_row,
            *(("mixed.csv", line, reason) for line, reason in reasons_by_line.items()),
        ],
    )
    assert "short.csv is refused: its header lacks amount, isfraud" in caplog.text


def test_ingest_raises_when_line_counts_do_not_reconcile(
    spark, landing, tmp_path, monkeypatch
):
    (landing / "a.csv").write_text(f"{HEADER}\ncut")
    original_rejected_lines = exports.rejected_lines
    monkeypatch.setattr(
        ingest.exports,
        "rejected_lines",
        lambda parsed_df: original_rejected_lines(parsed_df).limit(0),
    )
    with pytest.raises(ReconciliationError, match="has 2 lines"):
        ingest_exports(spark, str(landing), str(tmp_path / "out"))


def test_sampled_type_inference_ignores_records_beyond_sample(
    spark, landing, tiny_splits
):
    (landing / "a.csv").write_text(
        "\n".join(["inside,beyond", "cut", *["100000,100000"] * 999, "1.5,1", "1,x"])
    )
    types_df = exports.infer_column_types(
        exports.read_lines(spark, str(landing / "a.csv"))
    )
    assert_same_rows(
        types_df,
        [
            ("a.csv", 1, "inside", 1_001, "double", "double"),
            ("a.csv", 2, "beyond", 1_001, "bigint", "string"),
        ],
    )


def test_csv_and_parquet_sources_load_same_transactions(spark, tmp_path):
    df = ledger(
        spark, (row for row in make_messy_transactions(200) if "" not in row.values())
    )
    df.write.parquet(str(tmp_path / "table"))
    write_report(df.select(*FIELDS), str(tmp_path), "text")
    assert_same_rows(read_transactions(spark, str(tmp_path / "table")), df)
    csv_df = read_transactions(spark, str(tmp_path / "text"))
    assert (
        csv_df.orderBy("row_id").drop("row_id").collect() == df.drop("row_id").collect()
    )


def test_errors_report_missing_path_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest_exports(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    ledger(spark, []).drop("amount").write.parquet(str(tmp_path / "table"))
    with pytest.raises(MissingColumnsError, match="amount"):
        read_transactions(spark, str(tmp_path / "table"))


def test_type_inference_accepts_balanced_quotes_inside_field(spark, landing):
    (landing / "a.csv").write_text('a,b\n1,x\n2.5,the "big" shop\nx,unclosed " quote\n')
    types_df = exports.infer_column_types(exports.read_lines(spark, str(landing)))
    assert_same_rows(
        types_df.select("column_name", "record_count", "full_type"),
        [("a", 2, "double"), ("b", 2, "string")],
    )


def test_ingest_reports_all_rejected_and_hidden_files(spark, landing, tmp_path, caplog):
    file_names = [f"{index:03}.csv" for index in range(105)]
    for name in file_names:
        (landing / name).write_text(HEADER.replace("amount,", ""))
    (landing / "sub" / "_old").mkdir(parents=True)
    for name in ("_late.csv", "sub/.late.csv", "sub/_old/_a.csv", "_SUCCESS"):
        (landing / name).write_text(f"{HEADER}\n{make_csv_line(1)}")
    reasons_by_file = dict(
        ingest_exports(
            spark, str(landing), str(tmp_path / "out")
        ).refused_files.collect()
    )
    assert sorted(reasons_by_file) == [
        *file_names,
        "_late.csv",
        "sub/.late.csv",
        "sub/_old",
    ]
    assert reasons_by_file["104.csv"] == "header lacks amount" and all(
        f"{name} is refused" in caplog.text for name in reasons_by_file
    )


def test_empty_directory_ingests_no_lines(spark, landing, tmp_path):
    assert ingest_exports(spark, str(landing), str(tmp_path / "out")).line_counts == {}


def test_line_order_is_preserved_when_file_list_is_too_large_to_broadcast(
    spark, landing, tmp_path, tiny_splits, tiny_broadcasts, many_partitions
):
    for file_index in range(5):
        (landing / f"{file_index}.csv").write_text(
            "\n".join(
                [HEADER, *(make_csv_line(300 * file_index + n) for n in range(300))]
            )
        )
    loaded_df = ingest_exports(spark, str(landing), str(tmp_path / "out")).transactions
    assert_same_rows(loaded_df.select("row_id", "step"), [(n, n) for n in range(1_500)])


def test_profile_source_with_row_limit_reads_only_leading_rows(spark, landing):
    (landing / "a+1 %.csv").write_text(
        "\n".join([HEADER, make_csv_line(0), *["cut " * 50] * 60, make_csv_line(1)])
    )
    (landing / "b.csv").write_text(
        "\n".join([HEADER, *(make_csv_line(n) for n in range(2, 20_000))])
    )
    (landing / "c.csv.gz").write_bytes(b"reading this would fail, since it is not gzip")
    profile = profile_source(spark, str(landing), row_limit=30)
    metrics = {
        row.metric: row.value
        for row in profile.figures.filter("subject = 'all'").collect()
    }
    assert (metrics["row_count"], metrics["min_step"], metrics["max_step"]) == (
        30,
        0,
        29,
    )
    assert ("type", "string", "PAYMENT") in profile.columns.collect()
    assert (
        read_transactions(spark, str(landing / "a+1 %.csv"), row_limit=30).count() == 2
    )


def test_cleaning_and_feature_build_need_only_required_columns(
    spark, landing, tmp_path
):
    header = "nameDest,step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig"
    line_template = "M1,{},PAYMENT,{},C1,9,7.5"
    lines = [
        line_template.format("7.0", 1.5),
        line_template.format(8, "$1"),
        line_template.format('"7.0"', 1.5),
        line_template.format(7, 1.5),
        "cut",
    ]
    (landing / "a.csv").write_text("\n".join([header, *lines]))
    (landing / "b.csv").write_text(
        "\n".join([header, lines[0], line_template.format(9, 2)])
    )
    (landing / "c.csv").write_text("step,type\n1,PAYMENT")
    result = clean_exports(spark, str(landing), str(tmp_path / "out"))
    expected = [(0, "a.csv", 7, None), (1, "a.csv", 7, None), (2, "b.csv", 9, None)]
    assert_same_rows(
        result.transactions.select("row_id", "file_name", "step", "isfraud"), expected
    )
    assert_same_rows(result.summary, [(6, 3)])
    assert (
        "lacks amount, nameorig"
        in spark.read.parquet(f"{tmp_path}/out/refused_files").first().reason
    )
    features_df = build_features(
        read_transactions(spark, f"{tmp_path}/out/transactions")
    )
    assert_same_rows(
        features_df.select("row_id", "orig_amount_prior_sum"),
        [(0, 0.0), (1, 1.5), (2, 3.0)],
    )


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    df = ledger(spark, [make_transaction(0, step=n) for n in range(500)]).drop("row_id")
    df.repartitionByRange(4, "step").sortWithinPartitions("step").write.parquet(
        str(tmp_path / "table")
    )
    loaded_df = read_transactions(spark, str(tmp_path / "table"))
    assert_same_rows(loaded_df.select("row_id", "step"), [(n, n) for n in range(500)])


def test_nan_is_loaded_as_null(spark, tmp_path):
    ledger(spark, [make_transaction(1, amount=float("nan"))]).write.parquet(
        str(tmp_path / "table")
    )
    assert read_transactions(spark, str(tmp_path / "table")).first().amount is None
