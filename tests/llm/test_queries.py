import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpora import collect_row_counts, split_words
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_matches_sql, assert_same_rows
from tests.test_lost_executors import run_with_executor_losses
from tillwatch.llm import queries, queries_sql


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return queries.read_documents(spark, data_dir).select("doc_id", "text").collect()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rule_verdicts, queries_sql.QUALITY_RULE_VERDICTS_SQL),
        (queries.shingle_classes, queries_sql.SHINGLE_CLASSES_SQL),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
    ],
    ids=["quality rules", "shingle classes", "urls"],
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_quality_classifier_matches_unseen_labels(spark, data_dir):
    labeled_df = queries.quality_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05


def test_language_model_holds_out_one_seventh_of_documents(spark, data_dir, rows):
    scored = queries.language_model_scores(spark, data_dir).collect()
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids and len(
        scored
    ) == len(rows)
    assert scored[0].train_tokens == sum(
        len(split_words(text)) + 1
        for doc_id, text in rows
        if doc_id not in held_out_ids
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_repeat_digests_match_brute_force(spark, data_dir, rows):
    expected = Counter(
        (
            doc_id,
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, spans, remainder in brute_force_repeats(rows, 200)
    )
    assert (
        collect_row_counts(queries.repeated_substrings(spark, data_dir).drop("n_bytes"))
        == expected
    )


def test_remaining_queries_cover_every_input_row(spark, data_dir, rows):
    packed_df = (
        queries.packed_pieces(spark, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("placed"))
    )
    assert packed_df.filter("placed = doc_tokens").count() == len(rows)
    assert queries.sampled_segmentations(spark, data_dir).filter(
        "sample = 1 AND decodes_to_text"
    ).count() == len(rows)
    pseudonymized_df = queries.pseudonymized_documents(spark, data_dir)
    assert pseudonymized_df.filter(
        "text NOT LIKE '%@mail_.example.com%'"
    ).count() == len(rows)
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    assert (
        queries.embedding_duplicates(spark, data_dir).count() == embeddings_df.count()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.shingle_classes,
        queries.repeated_substrings,
        queries.packed_pieces,
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, data_dir, many_partitions, query
):
    assert_same_rows(
        run_with_executor_losses(spark, query, data_dir), query(spark, data_dir)
    )
