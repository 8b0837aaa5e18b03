"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from starmart.llm.frames import stored
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_source_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    rows = read_source_rows(
        medium_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    long_text = generate_text(1, 50_000).translate(
        str.maketrans("0123456789", "abcdefghij")
    )
    edge_case_rows = [
        (-i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text], start=1)
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENTS_SCHEMA,
            [*rows, *edge_case_rows, rows[0], (None, *rows[1][1:])],
        )
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, medium_dir))
        outputs.append(docs_df.collect())
    filtered, deduplicated, cleaned = (
        {row.doc_id: row.text for row in output if row.doc_id is not None}
        for output in outputs[:3]
    )
    mixed_rows, pieces = outputs[3:]

    labels = read_source_rows(medium_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered) == bool(quality) for doc_id, quality in labels
    ) >= 0.97 * len(labels)
    assert deduplicated == {
        doc_id: filtered[doc_id]
        for doc_id, _, _, is_kept in plain.find_near_duplicates(filtered, 5)
        if is_kept
    }
    assert {doc_id: plain.split_words(text) for doc_id, text in cleaned.items()} == {
        doc_id: plain.drop_flagged(plain.split_words(deduplicated[doc_id]), flags)
        for doc_id, flags in plain.flag_duplicate_words(deduplicated, 35).items()
    }
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    assert {1, 2} <= set(sample_counts.values()) <= {
        1,
        2,
        3,
    } and sample_counts.keys() < cleaned.keys()
    assert all(
        row.text == cleaned[row.doc_id] and row.n_chars in (len(row.text), None)
        for row in mixed_rows
    )
    assert all(
        row[name] == "mine" for row in mixed_rows for name in CONFLICTING_COLUMNS
    )
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == sample_counts


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
