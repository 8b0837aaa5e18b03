"""MinHash near-duplicate detection with an LSH forest.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. The forest generates candidate pairs, and bit sketches prune most that cannot reach the threshold.
   Each document's best lower-id and higher-id candidates are verified on the full sets, which
   connects a group of n near duplicates with 2n comparisons.
3. Some documents remain unresolved: those in oversized regions, and those with an unverified
   candidate in another component. An exact prefix filter finds every remaining edge among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import quoted
from starmart.llm.components import connected_components
from starmart.llm.frames import deduplicate_by_id, hint_shuffle_hash, stored
from starmart.llm.lsh_forest import find_candidate_pairs
from starmart.llm.shingles import (
    are_similar,
    may_be_similar,
    explode_shingles,
    compute_signatures,
)
from starmart.operators.joins import prepare_for_skew_join


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    *,
    trees: int = 28,
    leaf_size: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``threshold_pct`` percent. There are no false positives. A pair is missed only if it shares no region
    in any tree: at similarity s the probability is (1 - s ** 4) ** trees, or 4 in 10 million at 0.8 with 28 trees.

    Returns one row per document: the id, ``n_shingles``, ``component_id`` (the smallest id in its
    group) and ``kept`` (whether the document has that id). Other input columns are ignored.

    Texts that are null or have no words match nothing, and long texts are not truncated. Rows with
    a null id are dropped, and the rest are deduplicated by id, keeping the greatest text. Empty
    input gives an empty result.
    """
    if shingle_words < 1 or trees < 1 or leaf_size < 2 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "need shingle_words >= 1, trees >= 1, leaf_size >= 2 and a percent from 1 to 100"
        )
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    texts = deduplicate_by_id(texts, "id", "text")
    signatures = stored(compute_signatures(texts, shingle_words, trees))
    agg_exprs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    )
    representatives = stored(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *agg_exprs)
    )

    lsh_pairs = stored(find_candidate_pairs(representatives, trees, leaf_size))
    sketches = representatives.select("id", "n_shingles", "sketch").join(
        _get_endpoint_ids(lsh_pairs), "id", "left_semi"
    )
    groups = _group_candidates(
        lsh_pairs,
        stored(texts.join(hint_shuffle_hash(sketches), "id")),
        shingle_words,
        threshold_pct,
    )

    component_by_digest = representatives.join(groups, "id", "left").selectExpr(
        "digest", "coalesce(component, id) AS component"
    )
    doc_id = F.col("id")
    component = F.coalesce("component", "id")
    return signatures.join(component_by_digest, "digest", "left").select(
        doc_id.alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (component == doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    groups = find_near_duplicate_groups(
        docs, id_col=id_col, text_col=text_col, **options
    )
    return docs.join(
        hint_shuffle_hash(groups.filter("NOT kept")), id_col, "left_anti"
    ).select(*map(quoted, docs.columns))


def _group_candidates(
    lsh_pairs: DataFrame,
    candidate_docs: DataFrame,
    shingle_words: int,
    threshold_pct: int,
) -> DataFrame:
    """Return (id, component) for ``candidate_docs``, the documents that appear in ``lsh_pairs``."""
    texts = candidate_docs.select("id", "text")
    sketches = candidate_docs.select("id", "n_shingles", "sketch")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.join(texts.toDF("b", "text_b"), "b").join(
            texts.toDF("a", "text_a"), "a"
        )
        return text_pairs.filter(
            are_similar("text_a", "text_b", shingle_words, threshold_pct)
        )

    scored_pairs = (
        lsh_pairs.filter("b IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("depth"))
    )
    for side in "ab":
        scored_pairs = scored_pairs.join(
            sketches.toDF(side, f"n_{side}", f"sketch_{side}"), side
        )
    candidates = stored(
        scored_pairs.filter(may_be_similar(threshold_pct)).select(*lsh_pairs.columns)
    )
    rank_key = F.struct("depth", F.xxhash64("a", "b"))
    best_lower = candidates.groupBy("b").agg(F.max_by("a", rank_key).alias("a"))
    best_higher = candidates.groupBy("a").agg(F.max_by("b", rank_key).alias("b"))
    best_pairs = stored(best_higher.unionByName(best_lower).distinct())
    components = connected_components(verify_pairs(best_pairs))
    groups = stored(
        texts.join(components, "id", "left").selectExpr(
            "id", "coalesce(component, id) AS component"
        )
    )

    unverified = candidates.join(best_pairs, ["a", "b"], "left_anti")
    cross_pairs = (
        unverified.join(groups.toDF("a", "of_a"), "a")
        .join(groups.toDF("b", "of_b"), "b")
        .filter("of_a != of_b")
    )
    unresolved_ids = _get_endpoint_ids(
        lsh_pairs.filter("b IS NULL").unionByName(
            cross_pairs.select(*lsh_pairs.columns)
        )
    )
    shingles = explode_shingles(
        texts.join(groups.join(unresolved_ids, "id", "left_semi"), "id"), shingle_words
    )
    cross_edges = verify_pairs(
        _find_cross_component_candidates(
            stored(shingles), sketches.drop("n_shingles"), threshold_pct
        )
    )
    merged = connected_components(
        cross_edges.selectExpr("of_a AS a", "of_b AS b").distinct()
    ).toDF("component", "merged")
    return groups.join(merged, "component", "left").selectExpr(
        "id", "coalesce(merged, component) AS component"
    )


def _get_endpoint_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) AS id").distinct()


def _find_cross_component_candidates(
    shingles: DataFrame, sketches: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return all pairs (a, of_a, b, of_b) of documents in different components that could reach the threshold.

    Applies prefix filtering to the shingles that occur in multiple components. With each document's
    shingles sorted rarest first, a pair's overlap is bounded by ``rest``, the number either has left from
    their first common shingle onwards. Common passages sort last, where too few remain to generate a pair.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("shared"),
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("holders"), "shingle")
    prefixes = stored(
        shingles.join(
            prepare_for_skew_join(shingle_stats.filter("shared"), "shingle"), "shingle"
        )
        .select(
            "shingle",
            "id",
            "component",
            "n_shingles",
            F.row_number().over(frequency_window).alias("rest"),
        )
        .filter(f"100L * rest >= {threshold_pct} * n_shingles")
        .join(sketches, "id")
    )

    # Every pair has a document outside the shingle's largest component, so skip that component's self-join.
    component_counts = prefixes.groupBy("shingle", "component").count()
    largest = component_counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    non_largest = prefixes.join(
        prepare_for_skew_join(largest, "shingle"), "shingle"
    ).filter("component != largest")

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        projected = prepare_for_skew_join(df, "shingle").select(
            "shingle", "id", "component", "n_shingles", "rest", "sketch"
        )
        return projected.toDF(
            "shingle", side, f"of_{side}", f"n_{side}", f"rest_{side}", f"sketch_{side}"
        )

    def join_prefixes(left: DataFrame, right: DataFrame) -> DataFrame:
        overlap_filter = f"of_a != of_b AND {100 + threshold_pct}L * least(rest_a, rest_b) >= {threshold_pct} * (n_a + n_b)"
        candidates = (
            prepare_join_side(left, "a")
            .join(prepare_join_side(right, "b"), "shingle")
            .filter(F.expr(overlap_filter) & may_be_similar(threshold_pct))
        )
        return candidates.select("a", "of_a", "b", "of_b")

    smaller_doc_filter = (
        f"{100 + threshold_pct}L * rest >= {2 * threshold_pct} * n_shingles"
    )
    return (
        join_prefixes(non_largest.filter(smaller_doc_filter), prefixes)
        .union(join_prefixes(non_largest, prefixes.filter(smaller_doc_filter)))
        .distinct()
    )
