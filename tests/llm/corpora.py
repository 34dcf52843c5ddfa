"""Small test corpora. All text, including the low-quality samples, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillwatch.sources.scratch import create_local_dataframe

_SYLLABLES = "ka lo mi nu pe ra si to vu wé xa zü bri cho".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(draw: random.Random, length: int) -> str:
    """Generate sentences from synthetic words and a few English stop words."""
    words, is_sentence_start = [], True
    for _ in range(length):
        synthetic_word = "".join(draw.choices(_SYLLABLES, k=draw.randint(2, 4)))
        word = (
            draw.choice(["the", "of", "and", "to", "in", "is"])
            if draw.random() < 0.25
            else synthetic_word
        )
        separator = draw.choices([" ", ", ", ". ", ".\n"], [86, 6, 5, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(words).strip()


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[draw.randrange(len(words))] = "".join(draw.choices(_SYLLABLES, k=5))
    return " ".join(words)


def junk(draw: random.Random, length: int) -> str:
    """Generate low-quality text with one of four defects: symbol noise, all caps, menu formatting or repeated words."""
    words = prose(draw, length).split()
    return draw.choice(
        [
            " ".join(word + draw.choice(["###", "$$$", "***"]) for word in words),
            " ".join(word.upper() + "!!" for word in words[: length // 5] * 5),
            " | ".join(word for word in words if len(word) > 4),
            " ".join(word for word in words[: length // 15] for _ in range(15)),
        ]
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, tiny and very long texts, with null, negative and duplicate ids and a duplicate row."""
    rng = random.Random(99)
    duplicate_text = prose(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "Two  words",
        "two WORDS",
        "a\x00b\u00a0c\u2003d ▁ 😀 漢字 É",
        "y" * 3000,
    ]
    return [
        *enumerate(texts, 2**40),
        (-5, prose(rng, 25_000)),
        (None, prose(rng, 60)),
        (None, None),
        (2**41, duplicate_text),
        (2**41, duplicate_text),
        (2**41, prose(rng, 55)),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, columns that collide with operator internals, a dotted-name map and a null column."""
    extra_columns = {
        name: lit("mine")
        for name in ("row", "bin", "node", "key", "added", "given", "seed", *names)
    }
    return df.withColumns(
        extra_columns
        | {"dotted.name": create_map(lit(1), lit(2.5)), "nothing": lit(None)}
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
