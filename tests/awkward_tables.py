"""Generate a small dataset of edge cases. All test data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import FEED_SCHEMA, LEDGER_SCHEMA, make_messy_transactions
from tillwatch.schema import FIELDS, NUMERIC_FIELDS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
_EDGE_CASE_NUMBERS = (
    *(
        " 7 ",
        "+7.0",
        "007",
        ".5",
        "7.",
        "1E3",
        "-0",
        "7.5",
        "3000000000",
        "99999999999999999999",
        "1e999",
    ),
    *(
        "inf",
        "-Infinity",
        "NaN",
        "N/A",
        " NA",
        "",
        " ",
        "1,250.00",
        "$80.10",
        "40.5d",
        "0x1F",
        "1_0",
        "٧",
        "7\t",
    ),
)


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(1)
    transactions = make_messy_transactions(600)
    transactions += [
        {**row, "row_id": row["row_id"] + 1} for row in rng.sample(transactions, 30)
    ]
    transactions += [
        {**transactions[0], "row_id": 2**34 + i, "type": "REVERSAL", "amount": None}
        for i in range(3)
    ]
    tables = {
        "transactions": (transactions, LEDGER_SCHEMA),
        "transaction_feed": (_make_feed_rows(transactions, rng), FEED_SCHEMA),
        "untyped_transactions": (
            _make_untyped_rows(transactions, rng),
            f"row_id bigint, {' string, '.join(FIELDS)} string",
        ),
        "export_lines": (
            _make_export_lines(transactions, rng),
            "line_id bigint, file_name string, line_text string",
        ),
        "outlier_scores": (
            _make_outlier_scores(transactions, rng),
            "row_id bigint, score double",
        ),
        "classifier_scores": (
            _make_classifier_scores(transactions, rng),
            "row_id bigint, model string, step int, isfraud int, score double",
        ),
    }
    for name, (records, ddl) in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(rng.sample(records, len(records)), schema),
            output_dir / f"{name}.parquet",
        )


def _make_feed_rows(transactions: list[dict], rng: random.Random) -> list[dict]:
    """Generate new, redelivered and corrected rows whose batch numbers are not in delivery id order."""
    new_rows = [
        {**row, "row_id": 2**35 + i}
        for i, row in enumerate(make_messy_transactions(60, seed=2, steps=70))
    ]
    redelivered_rows = rng.choices(transactions[:60] + new_rows, k=120)
    corrected_rows = [
        {
            **row,
            **{
                name: rng.choice(new_rows)[name]
                for name in rng.sample(FIELDS, rng.randrange(4))
            },
        }
        for row in redelivered_rows
    ]
    return [
        {**row, "delivery_id": 2**36 + i, "batch_no": rng.choice([-1, 2, 10])}
        for i, row in enumerate(new_rows + corrected_rows)
    ]


def _stringify_row(row: dict, rng: random.Random) -> dict:
    string_row = {
        name: None if row[name] is None else str(row[name]) for name in FIELDS
    }
    if rng.random() < 0.4:
        string_row[rng.choice(NUMERIC_FIELDS)] = rng.choice(_EDGE_CASE_NUMBERS)
    return string_row


def _make_untyped_rows(transactions: list[dict], rng: random.Random) -> list[dict]:
    string_rows = [_stringify_row(row, rng) for row in transactions]
    boundary_rows = [
        {**row, "step": step}
        for row in string_rows[:10]
        for step in ("2147483647", "-2147483648")
    ]
    return [
        {**row, "row_id": i}
        for i, row in enumerate(string_rows + boundary_rows + string_rows[:20])
    ]


def _make_export_lines(transactions: list[dict], rng: random.Random) -> list[dict]:
    def to_csv_line(fields, quoting=csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def make_csv_lines(header, num_rows, quoting=csv.QUOTE_MINIMAL) -> list[str]:
        rows = [_stringify_row(row, rng) for row in rng.sample(transactions, num_rows)]
        records = [
            to_csv_line(
                [row.get(name.strip().lower(), "a, b") for name in header], quoting
            )
            for row in rows
        ]
        malformed_lines = [
            "",
            " ",
            to_csv_line(header, quoting),
            records[0] + ",",
            records[1][:9],
            records[2] + '"',
            "\r" + records[3],
        ]
        return [
            to_csv_line(header, quoting),
            *rng.sample(records + malformed_lines, num_rows + len(malformed_lines)),
            "",
        ]

    lines_by_file = {
        "plain.csv": make_csv_lines(FIELDS, 400),
        "Zürich 50%+a=b.csv": make_csv_lines(
            [f" {name.upper()} " for name in reversed(FIELDS)], 40
        ),
        "_quoted/extra.csv": make_csv_lines(["channel", *FIELDS], 40, csv.QUOTE_ALL),
        f"{'取引' * 20}.csv": make_csv_lines(FIELDS, 5),
        "lacking.csv": make_csv_lines(FIELDS[2:], 5),
        "repeating.csv": make_csv_lines([*FIELDS, "Amount"], 5),
        "header_only.csv": [to_csv_line(FIELDS)],
        "blank_header.csv": ["", to_csv_line(FIELDS)],
    }
    lines = [
        (file_name, line)
        for file_name, file_lines in lines_by_file.items()
        for line in file_lines
    ]
    return [
        {"line_id": 2**33 + 3 * i, "file_name": file_name, "line_text": line}
        for i, (file_name, line) in enumerate(lines)
    ]


def _make_outlier_scores(transactions: list[dict], rng: random.Random) -> list[dict]:
    row_ids = [row["row_id"] for row in rng.sample(transactions, 550)] + [1, 2]
    return [
        {
            "row_id": row_id,
            "score": rng.choice([0.5, 0.5, round(rng.random(), 1), rng.random(), None]),
        }
        for row_id in row_ids
    ]


def _make_classifier_scores(transactions: list[dict], rng: random.Random) -> list[dict]:
    scorers = {
        "sharp": lambda row: rng.random() ** (0.3 if row["isfraud"] else 2),
        "Sharp": lambda row: rng.choice([round(rng.random(), 1), None]),
        "constant": lambda row: 0.25,
        "meets no fraud": lambda row: None if row["isfraud"] else rng.random(),
        "starts late": lambda row: rng.random() if row["step"] > 112 else None,
        "silent": lambda row: None,
    }
    scores = [
        {**row, "model": model, "score": scorer(row)}
        for row in transactions
        for model, scorer in scorers.items()
    ]
    return scores + rng.choices(scores, k=200)
