"""Format-preserving pseudonymization of personally identifiable information (PII).

Each validated value is replaced with another valid value of the same format, chosen by a keyed permutation. The same
value therefore gets the same pseudonym across documents, partitions and runs, without a lookup table or a shuffle.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.tasks import Columns, annotate

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTHS = "January February March April May June July August September October November December".split()


class FeistelCipher:
    """Keyed permutations of ``range(size)``, implemented as a balanced Feistel network with cycle walking."""

    ROUNDS = 10

    def __init__(self, secret: str | bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.sha256(
            secret.encode() if isinstance(secret, str) else secret
        ).digest()

    def successor(self, domain: str, value: int, size: int) -> int:
        """Return the next value in a keyed cyclic ordering of the domain, so that no value maps to itself."""
        position = self._walk(domain, value, size, range(self.ROUNDS))
        return self._walk(
            domain, (position + 1) % size, size, range(self.ROUNDS - 1, -1, -1)
        )

    def respell(
        self, domain: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Encrypt ``symbols`` as a mixed-radix number via :meth:`successor`, keeping each symbol in its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.successor(domain, value, math.prod(map(len, alphabets)))
        encrypted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            encrypted.append(alphabet[index])
        return encrypted[::-1]

    def _walk(self, domain: str, value: int, size: int, rounds: range) -> int:
        """Apply the Feistel rounds with cycle walking. Reversing ``rounds`` gives the inverse permutation."""
        half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        tweak = self._key + f"{domain}/{size}/".encode()
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in rounds:
                round_hash = hashlib.shake_256(
                    tweak + b"%d/%d" % (round_index, right)
                ).digest((half_bits + 7) // 8)
                left, right = right, left ^ int.from_bytes(round_hash) & mask
            value = right << half_bits | left
            if value < size:
                return value


class PiiFormat(NamedTuple):
    """A detectable PII format. ``replace`` returns the pseudonym for a match, or None if it fails validation."""

    kind: str
    pattern: re.Pattern
    replace: Callable[[re.Match, FeistelCipher], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def _encrypt_digits(cipher: FeistelCipher, domain: str, digits: str) -> str:
    return "".join(cipher.respell(domain, digits, [string.digits] * len(digits)))


def _encrypt_characters(
    cipher: FeistelCipher, domain: str, text: str, char_classes: Sequence[str]
) -> str:
    """Encrypt ``text``, preserving each character's class. Characters outside ``char_classes`` are unchanged."""
    alphabets = [
        next((char_class for char_class in char_classes if char in char_class), char)
        for char in text
    ]
    return "".join(cipher.respell(domain, text, alphabets))


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(match[0])
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _encrypt_digits(cipher, f"card/{digits[0]}", digits[1:-1])
    return _replace_digits(match[0], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account.replace(' ', '')}{country}00"
    )
    return f"{98 - int(number) % 97:02}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _encrypt_characters(
        cipher, f"iban/{country}", account, [string.digits, string.ascii_uppercase]
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    valid_ranges = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    if any(
        part not in valid_range
        for part, valid_range in zip(parts, valid_ranges, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.respell("ssn", parts, valid_ranges))


def _pseudonymize_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Encrypt at most the last ten digits, so a number gets the same pseudonym with or without its country code."""
    digits = _extract_digits(match[0])
    country_match = re.match(r"\+(\d{1,3}(?=\D)|\d)", match[0])
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - 10, len(country_match[1]) if country_match else 0)
    return _replace_digits(
        match[0],
        digits[:prefix_len] + _encrypt_digits(cipher, "phone", digits[prefix_len:]),
    )


def _pseudonymize_ip_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets = match[0].split(".")
    alphabets = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(
        int(octet) not in alphabet
        for octet, alphabet in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(
        map(str, cipher.respell("ip", [int(octet) for octet in octets], alphabets))
    )


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    has_month_name = match["month"] in MONTHS
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
    except ValueError:
        return None
    new_date = date.fromordinal(
        FIRST_DAY
        + cipher.successor("date", ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
    )
    width = 1 if has_month_name else min(len(match["day"]), len(match["month"]))
    formatted = match[0]
    for part in sorted(("year", "month", "day"), key=match.start, reverse=True):
        value = (
            MONTHS[new_date.month - 1]
            if has_month_name and part == "month"
            else f"{getattr(new_date, part):0{width}}"
        )
        formatted = (
            formatted[: match.start(part) - match.start()]
            + value
            + formatted[match.end(part) - match.start() :]
        )
    return formatted


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    address, dot, tld = match[0].rpartition(".")
    encrypted = _encrypt_characters(
        cipher, "email", address.lower(), [string.digits, string.ascii_lowercase]
    )
    cased_chars = (
        new.upper() if old.isupper() else new
        for old, new in zip(address, encrypted, strict=True)
    )
    return "".join(cased_chars) + dot + tld


def _pseudonymize_credential(match: re.Match, cipher: FeistelCipher) -> str:
    """Encrypt the credential value. Hex letters form a separate character class so that hex tokens stay valid hex."""
    letter_classes = [string.ascii_lowercase[:6], string.ascii_lowercase[6:]]
    char_classes = [string.digits, *letter_classes, *map(str.upper, letter_classes)]
    return match["label"] + _encrypt_characters(
        cipher, "credential", match["value"], char_classes
    )


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot match inside a longer word or a dot- or dash-separated number."""
    return re.compile(
        rf"(?<![A-Za-z0-9])(?<!\d[.-])(?:{pattern})(?![A-Za-z0-9]|[.-]\d)", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(MONTHS)})"
_EMAIL_PATTERN = (
    r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
)
_CREDENTIAL_LABEL_PATTERN = (
    r"""(?P<label>(?:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?)"""
)
_CREDENTIAL_VALUE_PATTERN = r"(?=[\w+/-]{0,255}\d)(?P<value>[\w+/-]{8,1024})"

# Earlier formats take precedence when matches overlap. Ambiguous slash-separated dates are parsed month first.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN, re.ASCII), _pseudonymize_email),
    PiiFormat(
        "credential",
        re.compile(
            _CREDENTIAL_LABEL_PATTERN + _CREDENTIAL_VALUE_PATTERN,
            re.ASCII | re.IGNORECASE,
        ),
        _pseudonymize_credential,
    ),
    PiiFormat(
        "credential",
        _compile_number_pattern("(?P<label>AKIA)(?P<value>[A-Z0-9]{16})"),
        _pseudonymize_credential,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}(?:T\d\d(?=:))?"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date", _compile_number_pattern(f"{_MONTH}/{_DAY}/{_YEAR}"), _pseudonymize_date
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(f"{_DAY}[./-]{_MONTH}[./-]{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(f"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_number_pattern(f"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"\+\d(?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"),
        _pseudonymize_phone,
    ),
)
# Every PII match contains this pattern and stays within one line, so lines without it can be skipped.
_PREFILTER_PATTERN = "[0-9@]|AKIA"


def pseudonymize_text(
    text: str, cipher: FeistelCipher, formats: Sequence[PiiFormat] = PII_FORMATS
) -> tuple[str, list[dict]]:
    """Return the pseudonymized text and the ``kind``, ``start`` and ``stop`` of each replacement in that text."""
    replacements = []
    replaced_mask = bytearray(len(text))
    line_end = 0
    prefilter = re.compile(_PREFILTER_PATTERN)
    while hit := prefilter.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.end()) + 1 or len(text)
        for kind, pattern, replace in formats:
            for match in pattern.finditer(text, line_start, line_end):
                start, stop = match.span()
                if not any(replaced_mask[start:stop]) and (
                    pseudonym := replace(match, cipher)
                ):
                    replaced_mask[start:stop] = b"\x01" * (stop - start)
                    replacements.append((start, stop, kind, pseudonym))
    parts, spans, cursor, shift = [], [], 0, 0
    for start, stop, kind, pseudonym in sorted(replacements):
        parts += [text[cursor:start], pseudonym]
        spans.append(
            {
                "kind": kind,
                "start": start + shift,
                "stop": start + shift + len(pseudonym),
            }
        )
        cursor = stop
        shift = shift + len(pseudonym) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans


def pseudonymize(
    docs_df: DataFrame, secret: str | bytes, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Replace PII in ``text`` and add a ``pseudonyms`` column with the kind and code-point span of each replacement.

    ``kinds`` selects a subset of the kinds in :data:`PII_FORMATS`. Card numbers and IBANs must have valid check
    digits, and their pseudonyms do too. Dates must be valid and between 1900 and 2099. Values that fail validation
    are left unchanged, as are null texts and texts without PII. Anyone with ``secret`` can reverse the replacement.
    """
    known_kinds = {pii_format.kind for pii_format in PII_FORMATS}
    if unknown_kinds := set(kinds or ()) - known_kinds:
        raise ValueError(
            f"unknown kinds {sorted(unknown_kinds)}; choose from {sorted(known_kinds)}"
        )
    cipher = FeistelCipher(secret)
    formats = [
        pii_format
        for pii_format in PII_FORMATS
        if kinds is None or pii_format.kind in kinds
    ]

    def pseudonymize_batch(texts: pa.Array) -> Columns:
        results = texts.to_pylist()
        spans = [[] for _ in range(len(texts))]
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text, spans[index] = pseudonymize_text(
                results[index].decode(errors="surrogateescape"), cipher, formats
            )
            results[index] = text.encode(errors="surrogateescape")
        return {
            "text": pa.array(results, pa.binary()).view(pa.string()),
            "pseudonyms": spans,
        }

    return annotate(
        docs_df,
        pseudonymize_batch,
        "text string, pseudonyms array<struct<kind: string, start: long, stop: long>>",
    )
