"""All names, numbers, addresses and credentials in this module are synthetic or published test values."""

import random
import re
from collections import Counter
from datetime import datetime
from ipaddress import IPv4Address

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.pseudonyms import FeistelCipher, pseudonymize, pseudonymize_text

CIPHER = FeistelCipher("made-up secret")


def passes_luhn(number):
    digits = [int(digit) for digit in re.sub(r"\D", "", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def get_pseudonym(value, cipher=CIPHER):
    return pseudonymize_text(value, cipher)[0]


PII_CASES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500-0000-0000-0004", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "DE89 3704 0044 0532 0130 00", passes_mod_97),
    ("iban", "GB82WEST12345698765432", passes_mod_97),
    (
        "ssn",
        "078-05-1120",
        lambda pseudonym: not re.match("000|666|9|...-00|.*-0000", pseudonym),
    ),
    ("phone", "+1 (202) 555-0143", lambda pseudonym: pseudonym.startswith("+1 (")),
    ("phone", "+44 20 7946 0958", lambda pseudonym: pseudonym.startswith("+44 ")),
    ("ip_address", "198.51.100.7", IPv4Address),
    ("date", "2024-02-29", datetime.fromisoformat),
    ("date", "31.12.1999", lambda pseudonym: datetime.strptime(pseudonym, "%d.%m.%Y")),
    (
        "email",
        "Kim.Doe7@mail1.example.com",
        lambda pseudonym: pseudonym.endswith(".com"),
    ),
    (
        "credential",
        'token = "00ff00ff00ff00ff',
        lambda pseudonym: int(pseudonym.removeprefix('token = "'), 16),
    ),
]


@pytest.mark.parametrize("size", [2, 3, 10, 16, 17, 300])
def test_cipher_is_permutation_without_fixed_points(size):
    outputs = [CIPHER.successor("test", value, size) for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        output != value for value, output in enumerate(outputs)
    )


@pytest.mark.parametrize(("kind", "value", "is_valid"), PII_CASES)
def test_pseudonym_is_valid_and_preserves_format(kind, value, is_valid):
    text, [span] = pseudonymize_text(f"Für 😀\nsee {value}.!! Next", CIPHER)
    pseudonym = text[span["start"] : span["stop"]]
    assert text == f"Für 😀\nsee {pseudonym}.!! Next" and span["kind"] == kind
    assert (
        pseudonym != value and shape(pseudonym) == shape(value) and is_valid(pseudonym)
    )
    assert (
        pseudonym
        == get_pseudonym(value)
        != get_pseudonym(value, FeistelCipher("another secret"))
    )


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value):
        return re.sub(r"\D", "", get_pseudonym(value))[-10:]

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert (
        get_pseudonym_digits("+1 (202) 555-0143")
        == get_pseudonym_digits("202-555-0143")
        == get_pseudonym_digits("+12025550143")
    )
    assert get_pseudonym("KIM@EXAMPLE.COM").lower() == get_pseudonym("kim@example.com")
    date_formats = {"2001-03-04": "%Y-%m-%d", "3/4/2001": "%m/%d/%Y"}
    date_formats |= {"March 4, 2001": "%B %d, %Y", "4 March 2001": "%d %B %Y"}
    assert (
        len(
            {
                datetime.strptime(get_pseudonym(value), date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_span_offsets_account_for_length_changes():
    values = ["May 1, 2001", "192.0.2.1", "September 30, 2001", "kim@example.com"]
    text, spans = pseudonymize_text(" and ".join(values), CIPHER)
    assert [text[span["start"] : span["stop"]] for span in spans] == [
        get_pseudonym(value) for value in values
    ]


def test_ignores_invalid_values_resembling_pii():
    text = "4111111111111112 2023-02-29 256.1.1.1 1.2.3.4.5 666-12-3456 DE88370400440532013000"
    text += " v2.0. +5 a@b token: something"
    assert pseudonymize_text(text, CIPHER) == (text, [])


def test_pseudonyms_are_consistent_across_documents(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            f"{prose(rng, 20)} {PII_CASES[doc_id % len(PII_CASES)][1]} {prose(rng, 20)}",
        )
        for doc_id in range(60)
    ]
    for row in pseudonymize(
        create_corpus_df(spark, rows).repartition(6), "made-up secret"
    ).collect():
        value = PII_CASES[row.doc_id % len(PII_CASES)][1]
        assert (
            row.text == rows[row.doc_id][1].replace(value, get_pseudonym(value))
            and len(row.pseudonyms) == 1
        )
    dates_only_df = pseudonymize(
        create_corpus_df(spark, rows), "made-up secret", kinds=["date"]
    )
    assert {
        span.kind for row in dates_only_df.collect() for span in row.pseudonyms
    } == {"date"}


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "7" * 200_000),
        (2, "a." * 100_000 + "@"),
        (3, "1 " * 100_000),
    ]
    result_df = pseudonymize(
        with_conflicting_columns(create_corpus_df(spark, rows), "pseudonyms"),
        "made-up secret",
    )
    assert collect_row_counts(
        result_df.filter("size(pseudonyms) = 0 AND added = 'mine'").select(
            "doc_id", "text"
        )
    ) == Counter(rows)
    assert pseudonymize(create_corpus_df(spark, []), "made-up secret").count() == 0
