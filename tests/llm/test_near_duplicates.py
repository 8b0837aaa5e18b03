"""Tests for near-duplicate grouping and connected components."""

import random

from starmart.llm.components import connected_components
from starmart.llm.lsh_forest import find_candidate_pairs
from starmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmart.llm.shingles import compute_signatures
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    create_dirty_documents,
)
from tests.support import assert_rows_equal


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    hub_text = generate_text(1, 200)
    cluster_text = generate_text(2, 150)
    boilerplate = generate_text(3, 80)
    long_text = generate_text(4, 60_000)
    chain_text = generate_text(5, 400)
    threshold_text = generate_text(6, 11)
    texts = [
        # Most hub variants match only the hub text itself; each cluster variant matches a few others.
        *(apply_random_edits(hub_text, seed, 5) for seed in range(150)),
        hub_text,
        *(
            apply_random_edits(
                apply_random_edits(cluster_text, seed // 3, 4), 1000 + seed, 2
            )
            for seed in range(150)
        ),
        *(f"{boilerplate} {generate_text(seed, 25)}" for seed in range(10, 70)),
        *(
            " ".join(chain_text.split()[start : start + 100])
            for start in range(0, 300, 10)
        ),
        *(
            threshold_text,
            f"{threshold_text} x y",
            f"p q r {threshold_text}",
            long_text,
            apply_random_edits(long_text, 0, 500),
        ),
        *[generate_text(7, 30), generate_text(7, 30).upper()] * 20,
        *(*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É a", "é a", "one two"),
    ]
    texts = dict(zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicate_groups(create_dirty_documents(spark, texts), 4),
        plain.find_near_duplicates(texts, 4),
    )


def test_deduplication_keeps_smallest_id_per_group_and_preserves_columns(spark):
    texts = {
        3: generate_text(1, 100),
        2: apply_random_edits(generate_text(1, 100), 0, 1),
        4: generate_text(2, 100),
        5: None,
        6: None,
    }
    docs = create_dirty_documents(spark, texts)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "kept"),
        [(doc_id, texts[doc_id], "mine") for doc_id in (2, 4, 5, 6)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_lsh_forest_links_isolated_pair_and_large_cluster_with_linear_candidate_count(
    spark,
):
    cluster = [
        apply_random_edits(generate_text(1, 300), seed, 1) for seed in range(500)
    ]
    texts = create_df(
        spark,
        "id long, text string",
        enumerate(
            [
                generate_text(2, 100),
                apply_random_edits(generate_text(2, 100), 0, 2),
                *cluster,
            ]
        ),
    )
    candidate_pairs = (
        find_candidate_pairs(compute_signatures(texts, 5, 8), trees=8, leaf_size=4)
        .filter("b IS NOT NULL")
        .collect()
    )
    groups = plain.components((row.a, row.b) for row in candidate_pairs)
    assert groups == {doc_id: 0 if doc_id < 2 else 2 for doc_id in range(502)}
    assert len(candidate_pairs) < 8 * 3 * 502


def test_connected_components_merge_across_tasks(spark):
    ids = random.Random(0).sample(range(10**6), 900)
    edges = [
        *zip(ids[:400], ids[1:400]),
        *((ids[400], leaf) for leaf in ids[401:700]),
        *zip(ids[700::2], ids[701::2]),
    ]
    edges += [(-1, -1), edges[0]]
    actual = connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task=200
    )
    assert_rows_equal(actual, plain.components(edges).items())
