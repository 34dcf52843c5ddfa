import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.queries import get_tokenizer_path
from tillwatch.sources.scratch import materialize

# Synthetic email address.
EMAIL_ADDRESS = "kim.doe@example.com"


def create_documents_df(spark, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": lit("test"),
        "n_chars": F.length("text").cast("long"),
    }
    return create_corpus_df(spark, rows).withColumns(metadata_columns)


def iter_stage_results(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, "unused")))


def test_stages_handle_injected_defects_and_preserve_clean_documents(spark):
    rng = random.Random(0)
    clean = {doc_id: prose(rng, rng.randint(150, 500)) for doc_id in range(100)}
    passage = prose(rng, 55)
    injected = {doc_id: junk(rng, 200) for doc_id in range(100, 130)}
    injected |= {
        200: clean[0],
        201: apply_random_edits(rng, clean[1], 1),
        400: f"{prose(rng, 80)} {EMAIL_ADDRESS} {prose(rng, 9)}",
    }
    injected |= {
        doc_id: f"{prose(rng, 150)} {passage} {prose(rng, 150)}"
        for doc_id in (300, 301)
    }
    *stage_dfs, sequences_df = iter_stage_results(
        spark, create_documents_df(spark, (clean | injected).items())
    )
    high_quality, deduplicated, repeats_removed, pseudonymized = (
        {row.doc_id: row.text for row in docs.collect()} for docs in stage_dfs
    )

    assert set(high_quality) == {*clean, 200, 201, 300, 301, 400}
    assert (
        set(deduplicated)
        == set(repeats_removed)
        == set(pseudonymized)
        == {*clean, 300, 301, 400}
    )
    assert passage in deduplicated[300] and not any(
        passage[:100] in text for text in repeats_removed.values()
    )
    assert (
        EMAIL_ADDRESS in repeats_removed[400]
        and EMAIL_ADDRESS not in pseudonymized[400]
        and clean.items() <= pseudonymized.items()
    )
    assert stage_dfs[-1].filter("n_chars != length(text)").count() == 0

    chunks = []
    for row in sequences_df.collect():
        token_ids = iter(row.input_ids)
        for doc_id, start, length in zip(row.doc_ids, row.starts, row.lengths):
            chunks.append((doc_id, start, [next(token_ids) for _ in range(length)]))
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in pseudonymized.items():
        token_ids = [
            token_id
            for chunk_doc_id, _, chunk in sorted(chunks)
            if chunk_doc_id == doc_id
            for token_id in chunk
        ]
        assert tokenizer.decode(token_ids[:-1]) == text and token_ids[-1] == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, stage):
    conflicting_names = ["kept", "quality_score", "spans", "remainder", "pseudonyms"]
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows()), *conflicting_names
    )
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    assert set(result_df.select("given", *conflicting_names).collect()) == {
        ("mine",) * 6
    }


def test_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
