"""Jobs that run the corpus operators with production settings. Each job is a function of (spark, source_dir).

The source tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.curriculum import (
    MixPlan,
    assign_schedules_round_robin,
    compute_document_sizes,
    mix_sources,
    build_usage_report,
)
from starmart.llm.frames import ensure_parallelism
from starmart.llm.kmeans_tree import nearest_neighbours
from starmart.llm.language import identify_languages, train_language_model
from starmart.llm.learning import held_out
from starmart.llm.mtree import exact_top_k
from starmart.llm.near_duplicates import find_near_duplicate_groups
from starmart.llm.packing import pack_sequences
from starmart.llm.quality import QualityModel, score_quality, train_quality_model
from starmart.llm.repeated_bytes import remove_repeated_bytes
from starmart.llm.repeated_windows import remove_repeated_windows
from starmart.llm.tokens import tokenize_documents
from starmart.llm.words import normalize_whitespace

SEQUENCE_LENGTH = 2048
TOKENIZER_FILENAME = "word_bpe_49k.json"
# Source weights start equal and then diverge, averaging 1, 2 and 3 over the whole run.
SCHEDULES = ((2, 1, 0), (2, 2, 2), (2, 3, 4))

_QUERY_FILTER = "vec_id % 50 = 0"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def fit_quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit on the training split, treating documents of quality 1 as positive and all documents as unlabelled."""
    train_df = docs_df.filter(~held_out()).select("doc_id", "text")
    return train_quality_model(
        train_df, labels_df.filter("quality = 1").filter(~held_out())
    )


def plan_source_mix(sizes_df: DataFrame) -> MixPlan:
    return mix_sources(sizes_df, assign_schedules_round_robin(sizes_df, SCHEDULES))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the documents outside the held-out fold, then predict every document's language."""
    docs_df = read_table(spark, source_dir, "documents")
    predictions_df = identify_languages(
        ensure_parallelism(docs_df), train_language_model(docs_df.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "byte_share"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train with the positive labels outside the held-out fold, then score every document's quality."""
    docs_df = read_table(spark, source_dir, "documents")
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, read_table(spark, source_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def repeated_window_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows, and report word counts and a hash of each document's remaining text."""
    deduped_df = remove_repeated_windows(read_table(spark, source_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 80% similarity over 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), shingle_words=4
    )


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the exact top five matches by integer inner product for every fiftieth embedding."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    return exact_top_k(embeddings_df, embeddings_df.filter(_QUERY_FILTER))


def repeated_byte_report(
    spark: SparkSession, source_dir: str, spill_dir: str | None = None
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report what remains of each document.

    ``spill_dir`` is required when executors cannot open shared storage as a local path, as on HDFS.
    """
    return remove_repeated_bytes(
        read_table(spark, source_dir, "documents"), spill_dir=spill_dir
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth embedding."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings_df, embeddings_df.filter(_QUERY_FILTER))


def source_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan a training run the size of the corpus, and report how much of each document it uses."""
    sizes_df = compute_document_sizes(read_table(spark, source_dir, "documents"))
    return build_usage_report(sizes_df, plan_source_mix(sizes_df)).withColumnRenamed(
        "id", "doc_id"
    )


def packing_report(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and report each chunk's position and checksum."""
    chunks_df = tokenize_documents(
        read_table(spark, source_dir, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
        SEQUENCE_LENGTH,
    )
    return pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
