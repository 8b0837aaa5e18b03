"""Tests for mixing data sources according to weight schedules."""

import pytest

from starmart.llm.curriculum import (
    assign_schedules_round_robin,
    compute_document_sizes,
    apply_training_order,
    mix_sources,
    build_usage_report,
)
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    # Sorted by code point with nulls last, the sources get weights 1, 2, 3 and 1 and share a 2,000-word budget.
    doc_counts = {"Z": 161, "a": 3, "é": 26, None: 10}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, generate_text(doc_id, 10))
        for doc_id, source in enumerate(sources)
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], (None, "a", "no id"), (-1, "a", None), (-2, "a", " ")],
    )
    sizes = compute_document_sizes(with_conflicting_columns(docs))
    mix = mix_sources(
        sizes, assign_schedules_round_robin(sizes, [[1], [0, 4], [2, 5, 0]])
    )
    report = build_usage_report(sizes, mix)

    assert_rows_equal(
        mix.targets,
        [("Z", 1610, 830.0), ("a", 30, 90.0), ("é", 260, 780.0), (None, 100, 300.0)],
    )
    assert_rows_equal(
        report.groupBy("source_size").sum("taken"),
        [(1610, 830), (30, 90), (260, 780), (100, 300)],
    )
    assert_rows_equal(
        report.groupBy("size", "taken").count(),
        [(0, 0, 2), (10, 0, 78), (10, 10, 83), (10, 30, 39)],
    )


def test_training_order_follows_weight_schedule(spark):
    rows = [
        (
            doc_id,
            ("fading", "rising")[doc_id % 2],
            generate_text(doc_id, 1 + doc_id % 9),
        )
        for doc_id in range(2_000)
    ]
    schedules = create_df(
        spark, SCHEDULES_SCHEMA, [("fading", [1.0, 0.5, 0.0]), ("rising", [0.0, 1.0])]
    )
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    mix = mix_sources(compute_document_sizes(docs), schedules, share=2)
    ordered_rows = apply_training_order(docs, mix).collect()

    assert [row.position for row in ordered_rows] == list(
        range(1, len(ordered_rows) + 1)
    )
    assert [row.progress for row in ordered_rows] == sorted(
        row.progress for row in ordered_rows
    )
    total_words = sum(len(row.text.split()) for row in ordered_rows)
    for cutoff in (0.25, 0.5, 0.75, 1):
        rising_words = sum(
            len(row.text.split())
            for row in ordered_rows
            if row.source == "rising" and row.progress <= cutoff
        )
        assert rising_words == pytest.approx(total_words * cutoff**2 / 2, abs=10)
    reversed_input_mix = mix_sources(
        compute_document_sizes(
            create_df(spark, DOCUMENTS_SCHEMA, rows[::-1], partitions=1)
        ),
        schedules,
        share=2,
    )
    assert_rows_equal(reversed_input_mix.order, collect_sorted_rows(mix.order))


def test_unweighted_or_empty_source_is_not_sampled(spark):
    rows = [
        (1, "long", generate_text(1, 100_000)),
        (2, "unlisted", "a b"),
        (3, "off", "c"),
        (4, "silent", ""),
    ]
    sizes = compute_document_sizes(create_df(spark, DOCUMENTS_SCHEMA, rows))
    mix = mix_sources(
        sizes,
        create_df(
            spark,
            SCHEDULES_SCHEMA,
            [("long", [0.0, 0.0, 1.0]), ("off", [0.0]), ("silent", [9.0])],
        ),
    )
    expected = [(1, 100_003.0, 100_000), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)]
    assert_rows_equal(
        build_usage_report(sizes, mix).select("id", "target", "taken"), expected
    )
    with pytest.raises(Exception, match="weights must be"):
        mix_sources(sizes, create_df(spark, SCHEDULES_SCHEMA, [("long", [-1.0])]))


def test_empty_input_returns_empty_usage_report(spark):
    sizes = compute_document_sizes(create_df(spark, DOCUMENTS_SCHEMA, []))
    assert build_usage_report(
        sizes, mix_sources(sizes, assign_schedules_round_robin(sizes, [[1]]))
    ).isEmpty()
