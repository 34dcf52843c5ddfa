import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    create_corpus_df,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.quality_rules import Threshold, apply_thresholds


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b c A b c",
        "x\nx\nx \n\n \n \nx",
        "ab c d a bc d",
    ]
    texts += [
        "".join(rng.choices("ab# \n\t😀", k=rng.randrange(80))) for _ in range(150)
    ]
    rows = [
        *enumerate(texts + [junk(rng, 90) for _ in range(20)]),
        *make_edge_case_rows(),
    ]
    result_df = apply_thresholds(create_corpus_df(spark, rows))
    counts_df = result_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_keeps_clean_text_and_rejects_low_quality_text(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, junk(rng, 150) if doc_id % 2 else prose(rng, 150))
        for doc_id in range(80)
    ]
    result_df = apply_thresholds(create_corpus_df(spark, rows))
    assert collect_row_counts(result_df.select("doc_id", "kept")) == Counter(
        (doc_id, doc_id % 2 == 0) for doc_id in range(80)
    )


def test_bounds_are_inclusive_and_failed_rules_are_reported(spark):
    thresholds = [
        Threshold("n_words", 2, 3),
        Threshold("ellipsis_line_share", 0, 0.5),
        Threshold("n_bullet_lines", 0, 0),
    ]
    texts = ["one", "one two", "one\ntwo... \nthree…", "• one two three", None]
    result_rows = (
        apply_thresholds(create_corpus_df(spark, enumerate(texts)), thresholds)
        .orderBy("doc_id")
        .collect()
    )
    expected_failures = [
        ["n_words"],
        [],
        ["ellipsis_line_share"],
        ["n_words", "n_bullet_lines"],
        ["n_words"],
    ]
    assert [(row.failed_rules, row.kept) for row in result_rows] == [
        (failed, not failed) for failed in expected_failures
    ]
    assert apply_thresholds(create_corpus_df(spark, [(1, None)]), [], []).first().kept
    with pytest.raises(ValueError, match="unknown measures"):
        apply_thresholds(create_corpus_df(spark, []), [Threshold("charm")])


def test_plan_has_no_udfs_or_shuffles_and_splits_text_once(spark, data_dir):
    filtered_df = (
        apply_thresholds(spark.read.parquet(f"{data_dir}/documents.parquet"))
        .where("kept")
        .select("doc_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert (
        plan.count("split(") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_handles_empty_input_and_column_name_conflicts(spark):
    assert apply_thresholds(create_corpus_df(spark, [])).count() == 0
    row = apply_thresholds(
        with_conflicting_columns(
            create_corpus_df(spark, [(1, "a b")]), "KEPT", "n_words"
        )
    ).first()
    assert (row.n_words, row.kept, row.row, row["dotted.name"]) == (
        2,
        False,
        "mine",
        {1: 2.5},
    )
