"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns and keep ``n_chars`` in sync with the text. Null or empty texts are dropped by
the first stage and passed through by the others. Rows with null or duplicate ids are treated as regular documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.pseudonyms import pseudonymize
from tillwatch.llm.quality_classifier import QualityClassifier
from tillwatch.llm.queries import (
    create_default_packer,
    read_documents,
    get_pseudonym_secret,
)
from tillwatch.llm.repeats import RepeatFinder
from tillwatch.session import configure_session
from tillwatch.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on heuristic labels for the same corpus."""
    return _restore_columns(
        QualityClassifier.fit(docs).transform(_pack_extra_columns(docs)).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster."""
    configure_session(spark)
    return JaccardJoin(width=5, percent=80).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents left empty as a result."""
    deduplicated_df = RepeatFinder(window=200).remove(_pack_extra_columns(docs))
    return _restore_columns(
        deduplicated_df.filter("size(spans) = 0 OR text != ''"), edits="spans"
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with format-preserving pseudonyms."""
    return _restore_columns(
        pseudonymize(_pack_extra_columns(docs), get_pseudonym_secret(spark)),
        edits="pseudonyms",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 1,024 token ids, listing the documents and chunks it contains."""
    return create_default_packer().sequences(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that operator output columns with the same name cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )


def _restore_columns(df: DataFrame, edits: str | None = None) -> DataFrame:
    """Restore the input columns with the updated text. ``edits`` names the array column of each row's changes."""
    columns = {
        name: col("given")[name] for name in df.schema["given"].dataType.names
    } | {"text": col("text")}
    if edits and "n_chars" in columns:
        columns["n_chars"] = when(size(edits) > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))
