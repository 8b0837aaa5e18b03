"""Validate the corpus jobs on the sample tables against reference SQL, brute force or held-out labels."""

import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.frames import ensure_parallelism
from starmart.specifications import load_specification
from tests.llm import plain
from tests.llm.corpus import DOCUMENT_SCHEMA, create_df, read_source_rows
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "job",
    [jobs.repeated_window_report, jobs.near_duplicate_report, jobs.top_inner_products],
)
def test_job_matches_reference_sql(spark, small_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    result = job(spark, small_dir)
    expected = connection.sql(load_specification(job.__name__))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_repeated_byte_report(spark, small_dir):
    texts = dict(read_source_rows(small_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, flags in plain.flag_duplicate_bytes(texts, 50).items():
        deduplicated = bytes(plain.drop_flagged((texts[doc_id] or "").encode(), flags))
        expected.append(
            (
                doc_id,
                len(flags),
                sum(flags),
                len(plain.flags_to_spans(flags)),
                plain.digest(deduplicated),
            )
        )
    assert_rows_equal(jobs.repeated_byte_report(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("job", "predicted", "table", "label"),
    [
        (jobs.document_languages, "lang_pred", "documents", "lang"),
        (jobs.document_quality, "predicted", "labels", "quality"),
    ],
)
def test_held_out_accuracy(spark, medium_dir, job, predicted, table, label):
    ground_truth = dict(read_source_rows(medium_dir, table, "doc_id", label))
    rows = job(spark, medium_dir).collect()
    is_correct = [
        row[predicted] == ground_truth[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in ground_truth
    ]
    assert len(rows) == len(read_source_rows(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert sum(is_correct) >= 0.96 * len(is_correct) > 0


def test_ensure_parallelism_repartitions_only_when_needed(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "documents")
    rows = [(None, None), (1, "same"), (1, "same")] * num_cores
    create_df(spark, DOCUMENT_SCHEMA, rows, partitions=1).write.parquet(path)
    repartitioned = ensure_parallelism(spark.read.parquet(path))
    assert_rows_equal(repartitioned, rows)
    assert_rows_equal(
        repartitioned.groupBy(F.spark_partition_id()).count(),
        [(partition_id, 3) for partition_id in range(num_cores)],
    )
    assert ensure_parallelism(repartitioned) is repartitioned
    assert ensure_parallelism(repartitioned.limit(0)).isEmpty()


def test_nearest_embeddings_meet_recall_target(spark, medium_dir):
    vectors = dict(read_source_rows(medium_dir, "embeddings", "vec_id", "embedding"))
    expected = plain.brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5, plain.cosine
    )
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.nearest_embeddings(spark, medium_dir).collect()
    }
    assert len(actual) == len(expected) and sum(
        (query_id, vec_id) in actual for query_id, _, vec_id, _ in expected
    ) >= 0.9 * len(expected)


def test_source_usage_is_within_half_a_document_of_weighted_target(spark, medium_dir):
    source_by_doc_id = dict(
        read_source_rows(medium_dir, "documents", "doc_id", "source")
    )
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(set(source_by_doc_id.values())))
    }
    rows = jobs.source_mix_report(spark, medium_dir).collect()
    words_per_weight = sum(row["size"] for row in rows) / sum(weights.values())
    for source, weight in weights.items():
        source_rows = [row for row in rows if source_by_doc_id[row.doc_id] == source]
        assert all(
            row.target == pytest.approx(weight * words_per_weight)
            and row.taken <= 3 * row["size"]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_packing_wastes_under_one_percent(spark, medium_dir):
    chunks = jobs.packing_report(spark, medium_dir).collect()
    assert max(row.offset + row.length for row in chunks) == 2048
    assert (
        len({row.sequence_id for row in chunks})
        <= 1.01 * sum(row.length for row in chunks) / 2048
    )
