"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus
tables. Each stage consumes the full output of the previous one, and all but the last preserve
their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.curriculum import compute_document_sizes, apply_training_order
from starmart.llm.frames import apply_preserving_columns, stored
from starmart.llm.jobs import (
    SEQUENCE_LENGTH,
    plan_source_mix,
    fit_quality_model,
    read_table,
    resolve_tokenizer_path,
)
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_sequences
from starmart.llm.quality import score_quality
from starmart.llm.repeated_windows import remove_repeated_windows
from starmart.llm.tokens import tokenize_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on those marked as trusted in ``labels``.

    Documents with no words are also dropped. Each row is scored on its text only, regardless of id.
    If there are no trusted documents, every document with at least one word is kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% similarity on 5-word shingles, keeping the smallest id.

    Documents with no words are all kept. From this stage on, null ids are excluded and duplicate ids count once.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word windows and recompute ``n_chars`` for the shortened texts.

    A document is kept even if all its words are removed. Unaffected documents, including null texts, are unchanged.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return remove_repeated_windows(df).withColumn("n_chars", n_chars)

    return apply_preserving_columns(
        docs, remove_passages, visible=("doc_id", "text", "n_chars")
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets, and sort them into training order.

    A document appears up to three times under its original id, or never if it has no words. Null is its own source.
    """
    source_mix = plan_source_mix(compute_document_sizes(docs))
    return apply_preserving_columns(
        docs, lambda df: apply_training_order(df, source_mix)
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each piece a sequence id and offset.

    Documents are packed with their neighbours in the sorted input files, so sequence ids follow
    the training order. A null or empty text yields only the end token. Columns other than
    the id and the text are ignored.
    """
    docs_with_file = docs.withColumn(
        "file", F.expr("struct(length(input_file_name()), input_file_name())")
    )
    pieces = tokenize_documents(
        docs_with_file, resolve_tokenizer_path(), SEQUENCE_LENGTH, carry=["file"]
    )
    packed = pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_LENGTH,
        order_col="file",
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_curriculum),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
