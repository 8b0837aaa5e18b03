"""Unit tests for the data modelling operators, using hand-written inputs."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.codes import OPEN_END_DATE
from starmart.operators import graph, joins
from starmart.operators.frames import with_unknown_member
from starmart.operators.mutations import Selection, updated, without
from starmart.operators.ranking import (
    add_sequential_key,
    top_one_per_group,
    rank_top_k,
    add_unique_key,
)
from starmart.session import configured, materialize
from tests.support import assert_rows_equal, table


def test_lookup_assigns_unknown_key_when_no_current_member_matches(spark):
    fact_df = table(spark, "id int", (1,), (2,), (None,))
    dim_df = table(
        spark,
        "id int, sk string, is_current int",
        (1, "old", 0),
        (1, "new", 1),
        (2, "gone", 0),
    )
    result_df = joins.lookup_key(fact_df, dim_df, "id", "sk", current_only=True)
    assert_rows_equal(result_df, [(1, "new"), (2, "-1"), (None, "-1")])


def test_unknown_member_leaves_unspecified_columns_null(spark):
    dim_df = table(
        spark, "sk bigint, name string, since date", (1, "a", date(2026, 1, 1))
    )
    result_df = with_unknown_member(dim_df, {"sk": -1, "name": "unknown"})
    assert_rows_equal(result_df, [(1, "a", date(2026, 1, 1)), (-1, "unknown", None)])


def test_join_deduplicated_removes_duplicates_from_both_sides(spark):
    lines_df = table(
        spark,
        "id int, line int, amount int",
        (1, 1, 5),
        (1, 1, 5),
        (1, 2, 5),
        (2, 1, 5),
    )
    orders_df = table(spark, "id int, status string", (1, "paid"), (1, "paid"))
    assert_rows_equal(
        joins.join_deduplicated(lines_df, orders_df, "id", ["line", "amount"]),
        [(1, 1, 5), (1, 2, 5)],
    )


def test_skewed_left_join_matches_standard_left_join(spark):
    left_df = table(
        spark, "id int, a string", (1, "x"), (1, "x"), (2, "y"), (None, "z")
    )
    right_df = table(spark, "id int, b int", (1, 1), (1, 2), (3, 3), (None, 4))
    assert_rows_equal(
        joins.skewed_left_join(left_df, right_df, "id"),
        left_df.join(right_df, "id", "left").collect(),
    )


def test_point_in_time_join_respects_validity_boundaries(spark):
    history_df = table(
        spark,
        "id int, valid_from date, valid_to date, is_current boolean, tier string",
        (1, "2026-03-01", "2026-05-01", False, "bronze"),
        (1, "2026-05-01", OPEN_END_DATE, True, "gold"),
    )
    tiers = {
        "2026-02-28": None,
        "2026-04-30": "bronze",
        "2026-05-01": "gold",
        "9999-12-31": "gold",
        None: None,
    }
    sales_df = table(spark, "id int, day date", *((1, day) for day in tiers))
    assert_rows_equal(
        joins.point_in_time_join(sales_df, history_df, "id", "day").selectExpr(
            "string(day)", "tier"
        ),
        tiers.items(),
    )


def test_drill_across_keeps_spine_keys_and_merge_aggregates_keeps_all_keys(spark):
    carts_df = table(spark, "day int, carts int", (1, 10), (2, 20), (None, 5))
    sales_df = table(spark, "day int, sales int", (2, 3), (3, 4), (None, 1))
    assert_rows_equal(
        joins.drill_across(carts_df, [sales_df], ["day"]),
        [(1, 10, 0), (2, 20, 3), (None, 5, 0)],
    )
    assert_rows_equal(
        joins.merge_aggregates([carts_df, sales_df], ["day"]),
        [(1, 10, None), (2, 20, 3), (3, None, 4), (None, 5, 1)],
    )


def test_sequential_keys_have_no_gaps_across_partitions(spark):
    df = spark.range(5000).selectExpr("string(id * 7919 % 5000) AS code").repartition(5)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = add_sequential_key(df, ["code"], "sk")
    assert result_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_rows_equal(result_df, enumerate(sorted(map(str, range(5000))), start=1))


def test_unique_keys_are_independent_of_row_order_within_partitions(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id DIV 3 AS order_id", "id % 3 AS line_no"
    )
    reversed_df = materialize(
        df.sortWithinPartitions("order_id", "line_no", ascending=False)
    )
    keyed_rows = add_unique_key(df, df.columns, "sk").collect()
    assert len({row.sk for row in keyed_rows}) == 100
    assert_rows_equal(
        add_unique_key(reversed_df, df.columns, "sk").hint("rebalance", "line_no"),
        keyed_rows,
    )


def test_ranking_breaks_ties_by_last_sort_column(spark):
    df = table(
        spark,
        "team string, score int, id int",
        ("a", 1, 3),
        ("a", 2, 1),
        ("a", 2, 2),
        (None, None, 4),
    )
    assert_rows_equal(
        top_one_per_group(df, ["team"], ["score", "id"]), [("a", 2, 2), (None, None, 4)]
    )
    assert_rows_equal(
        rank_top_k(df.dropna(), [-F.col("score"), "id"], 2, "rank"),
        [(1, "a", 2, 1), (2, "a", 2, 2)],
    )


def test_updates_and_deletes_skip_null_conditions_and_tolerate_duplicate_keys(spark):
    df = table(
        spark,
        "id int, a int, b int",
        (1, 1, 9),
        (1, 1, 9),
        (2, None, 9),
        (3, 1, 9),
        (None, 1, 9),
    )
    selection = Selection(
        F.expr("a > 0"), keys=table(spark, "id int", (1,), (1,), (2,), (None,))
    )
    unchanged_rows = [(2, None, 9), (3, 1, 9), (None, 1, 9)]
    assert_rows_equal(without(df, selection), unchanged_rows)
    assert_rows_equal(
        updated(df, selection, {"a": F.col("b"), "b": F.col("a")}),
        [(1, 9, 1), (1, 9, 1), *unchanged_rows],
    )


def distances(edges, origins):
    """Return the minimum hop count to each node reachable from the origins, using breadth-first search."""
    hops_by_node, frontier, hops = {}, set(origins), 0
    while frontier:
        hops += 1
        frontier = {dst for src, dst in edges if src in frontier} - hops_by_node.keys()
        hops_by_node.update(dict.fromkeys(frontier, hops))
    return hops_by_node


def generate_random_edges(num_nodes, num_edges):
    rng = random.Random(3)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


GRAPHS = {
    "diamond with a loop and a repeated edge": [
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 3),
        (2, 3),
        (3, 3),
    ],
    "long ring": [(n, (n + 1) % 130) for n in range(130)],
    "hub too wide to jump over": [(n, 100) for n in range(50)]
    + [(100, n) for n in range(50, 100)]
    + [(99, 0)],
    "random": generate_random_edges(60, 80),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_reachability_matches_reference_bfs(spark, edges):
    seeds = [0, 3, 999]
    graphs = {
        graph.DOWNSTREAM: edges,
        graph.UPSTREAM: [(dst, src) for src, dst in edges],
    }
    expected = [
        (direction, seed, *item)
        for direction in graphs
        for seed in seeds
        for item in distances(graphs[direction], [seed]).items()
    ]
    edges_df = table(spark, "src int, dst int", *edges)
    seeds_df = table(spark, "origin int", *zip(seeds))

    assert_rows_equal(graph.find_reachable(edges_df, seeds_df), expected)
    assert_rows_equal(
        graph.find_reachable_from_any(edges_df, seeds_df, graph.DOWNSTREAM),
        distances(edges, seeds).items(),
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_reachable_counts_match_reference_bfs(spark, edges):
    reversed_edges = [(dst, src) for src, dst in edges]
    nodes = {node for edge in edges for node in edge}
    expected = [
        (node, len(distances(reversed_edges, [node])), len(distances(edges, [node])))
        for node in nodes
    ]
    assert_rows_equal(
        graph.count_reachable(table(spark, "src int, dst int", *edges)), expected
    )
