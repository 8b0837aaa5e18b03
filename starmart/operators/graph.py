"""Graph reachability over an edge table with ``src`` and ``dst`` columns. Supports cycles and any depth.

Node state is propagated along *jumps* until it converges. Jumps start as the edges and double in
length each iteration (path doubling), so a depth of d takes about log2(d) iterations. Every
iteration is checkpointed. A node is reachable from itself only through a cycle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.operators.frames import union_all
from starmart.operators.joins import drill_across
from starmart.operators.ranking import add_sequential_key
from starmart.session import materialize, run_concurrently

DOWNSTREAM = "downstream"
UPSTREAM = "upstream"

_ORIENTATIONS = {DOWNSTREAM: ("src", "dst"), UPSTREAM: ("dst", "src")}

# Doubling through a high-degree node needs a huge self-join, so it is deferred until the traversal has done
# comparable work on short jumps: each iteration raises the join budget by this many rows per edge.
_JUMP_GROWTH_LIMIT = 8

_MASK_BITS = 64


@dataclass(frozen=True)
class _JumpTable:
    """The ``origin, node`` pairs connected by a walk of exactly ``length`` edges, per ``direction``."""

    pairs: DataFrame
    length: int

    @cached_property
    def doubling_cost(self) -> float:
        """Row count of the self-join of ``pairs``, computed from node degrees without running the join."""
        endpoints = self.pairs.unpivot(
            "direction", ["origin", "node"], "side", "via"
        ).groupBy("direction", "via")
        degrees = endpoints.agg(
            *sql_exprs(
                "count_if(side = 'node') AS arriving",
                "count_if(side = 'origin') AS leaving",
            )
        )
        return degrees.selectExpr("sum(double(arriving) * leaving)").first()[0] or 0

    def doubled_within(self, row_budget: int) -> _JumpTable:
        if not 0 < self.doubling_cost <= row_budget:
            return self
        return _JumpTable(
            materialize(self.follow(self.pairs).distinct()), 2 * self.length
        )

    def follow(self, df: DataFrame) -> DataFrame:
        """Advance each row's ``node`` by one jump."""
        outgoing = self.pairs.withColumnRenamed("origin", "via")
        return (
            df.withColumnRenamed("node", "via")
            .join(outgoing, ["direction", "via"])
            .drop("via")
        )


@dataclass(frozen=True)
class _MessageSpec:
    """A message sent from an origin, with SQL to update it after a jump, merge messages and detect convergence."""

    column: str
    after_jump: str
    merged: str
    progress: str


_DISTANCE = _MessageSpec("hops", "hops + {length}", "min(hops)", "count(*)")
_MEMBERSHIP = _MessageSpec("mask", "mask", "bit_or(mask)", "sum(bit_count(mask))")


def find_reachable(
    edges: DataFrame,
    seeds: DataFrame,
    directions: Sequence[str] = (DOWNSTREAM, UPSTREAM),
) -> DataFrame:
    """Return every ``node`` reachable from each ``origin`` in ``seeds``, per ``direction``, with minimum ``hops``."""
    oriented = _orient_edges(edges, directions)
    return _propagate_until_converged(
        oriented.join(seeds, "origin", "left_semi").withColumn("hops", F.lit(1)),
        oriented,
        _DISTANCE,
    )


def find_reachable_from_any(
    edges: DataFrame, seeds: DataFrame, direction: str
) -> DataFrame:
    """Return every ``node`` reachable from any seed, with the ``hops`` from the nearest one.

    The seeds are treated as a single origin, so the result is never larger than the graph.
    """
    oriented = _orient_edges(edges, [direction])
    first_hop = oriented.join(seeds, "origin", "left_semi").withColumns(
        {"origin": F.lit(0), "hops": F.lit(1)}
    )
    return _propagate_until_converged(first_hop, oriented, _DISTANCE).select(
        "node", "hops"
    )


def count_reachable(edges: DataFrame) -> DataFrame:
    """Compute the exact ``upstream_count`` and ``downstream_count`` of each ``node`` that has an edge.

    Summing the set bits of the ancestor masks by node gives the upstream count; by bit, the downstream count.
    """
    nodes, ancestors = _build_ancestor_masks(edges)
    upstream = ancestors.groupBy("node").agg(
        F.expr("sum(bit_count(mask)) AS upstream_count")
    )
    downstream = (
        ancestors.groupBy("origin", "mask")
        .agg(F.expr("count(*) AS holders"))
        .selectExpr("*", f"explode(sequence(0, {_MASK_BITS - 1})) AS bit")
        .filter("bit_get(mask, bit) = 1")
        .groupBy(F.expr(f"origin * {_MASK_BITS} + bit AS number"))
        .agg(F.expr("sum(holders) AS downstream_count"))
    )
    return drill_across(
        drill_across(nodes, [upstream], ["node"]), [downstream], ["number"]
    ).drop("number")


def find_cyclic_core(edges: DataFrame) -> DataFrame:
    """Return the edges among nodes that lie on a cycle or on a path between cycles.

    A node on a cycle has both incoming and outgoing jumps of every length. Nodes that do not are
    pruned iteratively, and path doubling removes long chains in few iterations.
    """
    jumps = _JumpTable(_orient_edges(edges, [DOWNSTREAM]), length=1)
    previous_count = None
    row_budget = _JUMP_GROWTH_LIMIT * jumps.pairs.count()
    for iteration in count(1):
        endpoints = jumps.pairs.unpivot([], ["origin", "node"], "side", "via").groupBy(
            "via"
        )
        inner_nodes = materialize(
            endpoints.agg(F.expr("min(side) != max(side) AS is_inner"))
            .filter("is_inner")
            .select("via")
        )
        if (node_count := inner_nodes.count()) in (0, previous_count):
            return _filter_pairs_by_nodes(edges, inner_nodes, "src", "dst")
        pairs = materialize(
            _filter_pairs_by_nodes(jumps.pairs, inner_nodes, "origin", "node")
        )
        previous_count = node_count
        jumps = _JumpTable(pairs, jumps.length).doubled_within(row_budget * iteration)


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` that is its own ancestor. Only the subgraph from ``find_cyclic_core`` is searched."""
    nodes, ancestors = _build_ancestor_masks(find_cyclic_core(edges))
    node_bits = nodes.selectExpr(
        "node",
        f"number DIV {_MASK_BITS} AS origin",
        f"int(number % {_MASK_BITS}) AS bit",
    )
    return (
        node_bits.join(ancestors, ["node", "origin"])
        .filter("bit_get(mask, bit) = 1")
        .select("node")
    )


def _build_ancestor_masks(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``node`` with its ``number``, and the ancestor bitmasks, without enumerating connected pairs.

    Ancestors are stored as one bit ``mask`` per block (``origin``) of 64 node numbers. Nodes are numbered
    in ID order because related IDs tend to sort together and therefore share a block.
    """
    oriented = _orient_edges(edges, [DOWNSTREAM])
    nodes = add_sequential_key(
        oriented.selectExpr("explode(array(origin, node)) AS node").distinct(),
        ["node"],
        "number",
    )
    parent_masks = oriented.join(
        nodes.withColumnRenamed("node", "origin"), "origin"
    ).selectExpr(
        "direction",
        f"number DIV {_MASK_BITS} AS origin",
        "node",
        f"shiftleft(1L, int(number % {_MASK_BITS})) AS mask",
    )
    return nodes, _propagate_until_converged(parent_masks, oriented, _MEMBERSHIP)


def _filter_pairs_by_nodes(
    pairs: DataFrame, nodes: DataFrame, *endpoint_columns: str
) -> DataFrame:
    for column in endpoint_columns:
        pairs = pairs.join(nodes.toDF(column), column, "left_semi")
    return pairs


def _orient_edges(edges: DataFrame, directions: Sequence[str]) -> DataFrame:
    oriented = (
        edges.select(F.lit(direction), *_ORIENTATIONS[direction]).toDF(
            "direction", "origin", "node"
        )
        for direction in directions
    )
    return materialize(union_all(oriented).distinct())


def _propagate_until_converged(
    reached: DataFrame, oriented_edges: DataFrame, payload: _MessageSpec
) -> DataFrame:
    """Expand ``reached``, which starts one hop from its origins, until an iteration adds nothing."""
    edge_count = oriented_edges.count()
    jumps = _JumpTable(oriented_edges, length=1)
    progress = None
    for iteration in count(1):
        row_budget = _JUMP_GROWTH_LIMIT * edge_count * iteration
        actions = [
            partial(_propagate_once, reached, jumps, payload),
            partial(jumps.doubled_within, row_budget),
        ]
        (reached, new_progress), jumps = run_concurrently(
            oriented_edges.sparkSession, *actions
        )
        if new_progress == progress:
            return reached
        progress = new_progress


def _propagate_once(
    reached: DataFrame, jumps: _JumpTable, payload: _MessageSpec
) -> tuple[DataFrame, int | None]:
    messages = jumps.follow(reached).withColumn(
        payload.column, F.expr(payload.after_jump.format(length=jumps.length))
    )
    grouped = reached.unionByName(messages).groupBy("direction", "origin", "node")
    reached = materialize(grouped.agg(F.expr(payload.merged).alias(payload.column)))
    return reached, reached.selectExpr(payload.progress).first()[0]
