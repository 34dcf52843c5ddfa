"""Heuristic quality rules: a table of thresholds compiled into a single projection of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.tasks import pack_row, unpack_row
from tillwatch.llm.texts import STOP_WORDS, WORD_PATTERN

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """The inclusive valid range for a metric in :data:`COUNT_COLUMNS` or :data:`RATIO_METRICS`."""

    measure: str
    minimum: float = float("-inf")
    maximum: float = float("inf")


THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("mean_word_length", minimum=3, maximum=12),
    Threshold("symbols_per_word", maximum=0.1),
    Threshold("capital_share", maximum=0.4),
    Threshold("stop_word_share", minimum=0.02),
    Threshold("repeat_word_share", maximum=0.5),
    Threshold("dup_line_share", maximum=0.5),
    Threshold("bullet_line_share", maximum=0.9),
    Threshold("ellipsis_line_share", maximum=0.3),
)


def apply_thresholds(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add :data:`COUNT_COLUMNS`, ``failed_rules`` (out-of-range metrics, in ``thresholds`` order) and ``kept``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the words covered by
    any trigram that occurs more than once in the text. Null or empty text has counts and ratios of 0, so it fails
    the default thresholds. Each row is evaluated independently on its full text, with no shuffle or Python UDF.
    """
    if unknown := [
        rule.measure
        for rule in thresholds
        if rule.measure not in (*COUNT_COLUMNS, *RATIO_METRICS)
    ]:
        raise ValueError(
            f"unknown measures {unknown}; choose from {[*COUNT_COLUMNS, *RATIO_METRICS]}"
        )

    def add_failed_rules(counts: Column) -> Column:
        violations = [
            when(
                ~_get_metric(counts, rule.measure).between(rule.minimum, rule.maximum),
                rule.measure,
            )
            for rule in thresholds
        ]
        return counts.withField(
            "failed_rules", array_compact(array(*violations).cast("array<string>"))
        )

    result = _evaluate_once(
        _counts(coalesce(col("text").cast("string"), lit("")), stop_words),
        add_failed_rules,
    )
    # Unlike field access, inline() prevents downstream filters and projections from recomputing the struct.
    evaluated_df = docs.select(pack_row(), inline(array(result)))
    return unpack_row(evaluated_df.withColumn("kept", size("failed_rules") == 0))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if it is used repeatedly or in a loop."""
    return transform(array(value), func)[0]


def _get_metric(counts: Column, name: str) -> Column:
    if name in COUNT_COLUMNS:
        return counts[name]
    numerator, denominator = RATIO_METRICS[name]
    return coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting by hash finds a small set of candidates, which are then sorted by text to rule out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    keys = transform(
        first_words,
        lambda _, start: shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start),
    )
    candidates = transform(
        _filter_shared_prefixes(keys, lambda key: shiftright(key, 32)), decode_key
    )
    starts = _filter_shared_prefixes(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _filter_shared_prefixes(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items whose sort key prefix is shared with at least one other item."""

    def filter_adjacent_matches(sorted_items: Column) -> Column:
        def prefix_matches(item: Column, idx: Column) -> Column:
            return get_prefix(item) == get_prefix(get(sorted_items, idx))

        return F.filter(
            sorted_items,
            lambda item, idx: prefix_matches(item, idx - 1)
            | prefix_matches(item, idx + 1),
        )

    return _evaluate_once(sort_array(items), filter_adjacent_matches)
