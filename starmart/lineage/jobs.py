"""Jobs over the lineage graph, whose edges point from parent to child model."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import graph
from starmart.operators.frames import union_all
from starmart.operators.joins import drill_across, select_distinct_keys
from starmart.sources.reader import Sources


def lineage_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all upstream and downstream nodes of each modified model, with their distance in hops."""
    nodes = Sources(spark, source_dir).read("lineage_nodes")
    reachable = graph.find_reachable(_edges(nodes), _get_modified_nodes(nodes))
    return reachable.selectExpr(
        "origin AS seed_id", "direction", "node AS node_id", "hops"
    )


def lineage_impact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each model's upstream and downstream nodes, and flag leaves, which have no downstream impact."""
    nodes = Sources(spark, source_dir).read("lineage_nodes")
    counts = graph.count_reachable(_edges(nodes)).withColumnRenamed("node", "node_id")
    impact = drill_across(nodes.select("node_id", "layer"), [counts], ["node_id"])
    return impact.selectExpr("*", "downstream_count = 0 AS is_leaf")


def lineage_rebuild_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct models an incremental build must run: modified models and their descendants.

    ``hops`` is the distance from the nearest modified node. Sources and ephemeral models propagate
    changes but are not built themselves.
    """
    nodes = Sources(spark, source_dir).read("lineage_nodes")
    affected = graph.find_reachable_from_any(
        _edges(nodes), _get_modified_nodes(nodes), graph.DOWNSTREAM
    )
    return (
        nodes.join(affected.withColumnRenamed("node", "node_id"), "node_id", "left")
        .filter(
            "(is_modified OR hops IS NOT NULL) AND materialized_as NOT IN ('source', 'ephemeral')"
        )
        .selectExpr(
            "node_id",
            "layer",
            "materialized_as",
            "is_modified",
            "if(is_modified, 0, hops) AS hops",
        )
    )


def lineage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find models that are part of a cycle, reference a missing parent, or are unused.

    Marts and snapshots are expected to be leaves, so only upstream layers can be ``unused``.
    """
    nodes = Sources(spark, source_dir).read("lineage_nodes")
    declared_edges = _get_declared_edges(nodes)
    dangling_edges = declared_edges.join(
        _get_node_ids(nodes), "src", "left_anti"
    ).distinct()
    unused = _get_node_ids(nodes.filter("layer NOT IN ('marts', 'snapshot')")).join(
        select_distinct_keys(declared_edges, "src"), "src", "left_anti"
    )
    findings = [
        graph.find_cycle_nodes(_edges(nodes)).selectExpr(
            "node AS node_id", "'cycle' AS problem"
        ),
        unused.selectExpr("src AS node_id", "'unused' AS problem"),
        dangling_edges.selectExpr(
            "dst AS node_id", "'missing_parent' AS problem", "src AS parent_id"
        ),
    ]
    return union_all(findings, fill_missing=True)


def _get_declared_edges(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("explode(parents) AS src", "node_id AS dst").dropna()


def _edges(nodes: DataFrame) -> DataFrame:
    """Return the declared edges, excluding those whose parent node does not exist."""
    return _get_declared_edges(nodes).join(_get_node_ids(nodes), "src", "left_semi")


def _get_node_ids(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("node_id AS src")


def _get_modified_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("is_modified").selectExpr("node_id AS origin")
