"""Predefined queries that run the corpus operators on the tables in a directory. Each takes ``(spark, data_dir)``.

The directory contains ``documents.parquet``, ``embeddings.parquet`` and ``pages.parquet``. Tokenizer files are read
from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.packing import SequencePacker
from tillwatch.llm.pivot_index import PivotIndex
from tillwatch.llm.pseudonyms import pseudonymize
from tillwatch.llm.quality_classifier import QualityClassifier
from tillwatch.llm.quality_rules import apply_thresholds
from tillwatch.llm.repeats import RepeatFinder
from tillwatch.llm.segmentation import Segmenter
from tillwatch.llm.suffix_tree import SuffixTreeModel
from tillwatch.llm.url_filter import ALLOW, BLOCK, UrlFilter, create_rules_df
from tillwatch.session import configure_session

SECRET_CONFIG_KEY = "spark.tillwatch.pseudonyms.secret"
URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)

log = logging.getLogger(__name__)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def create_default_packer() -> SequencePacker:
    return SequencePacker(get_tokenizer_path("byte_bpe_50k.json"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config.

    If it is unset, fall back to a public default that keeps trial runs reproducible but provides no protection.
    """
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    log.warning("%s is not set, so anyone can undo these pseudonyms", SECRET_CONFIG_KEY)
    return "for trial runs only"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag, using a classifier trained on the unlabeled corpus."""
    docs = _read_texts(spark, data_dir)
    return QualityClassifier.fit(docs).transform(docs).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and under its root (unigram) baseline.

    About one seventh of the documents are held out from training.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    )
    model = SuffixTreeModel.fit(docs.filter("NOT held_out"))
    scored_df = model.score(docs, keep_text=False).withColumn(
        "train_tokens", lit(model.training_tokens).cast("long")
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "mean_context"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token IDs."""
    chunks_df = (
        create_default_packer()
        .pieces(_read_texts(spark, data_dir))
        .withColumn("ids_crc32", crc32("ids"))
    )
    return chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at 0.95 cosine similarity, its cluster and whether it is the representative."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return PivotIndex(threshold=0.95).near_duplicates(vectors).drop("embedding")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and failed rules. ``base_failed`` flags text that is too short or repetitive."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["n_words", "repeat_word_share"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_thresholds(_read_texts(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", "failed_rules"
    )


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at 85% Jaccard similarity over four-word shingles."""
    return JaccardJoin(width=4, percent=85).classes(_read_texts(spark, data_dir))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct sampled tokenizations of each document, with their scores and a round-trip decoding check."""
    samples = Segmenter(get_tokenizer_path("piece_bpe_32k.model")).encode(
        _read_texts(spark, data_dir), verify=True
    )
    return samples.withColumn("n_tokens", size("ids"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes per document covered by duplicate 200-byte substrings, and a hash of the rest."""
    n_bytes = octet_length(coalesce("text", lit(""))).cast("long")
    repeats_df = RepeatFinder(window=200).find(_read_texts(spark, data_dir))
    return repeats_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and matching rule in :data:`URL_RULES`. Unmatched pages are allowed."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return UrlFilter.build(create_rules_df(spark, URL_RULES)).judge(pages).drop("url")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the positions of the replacements."""
    pseudonymized_df = pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )
