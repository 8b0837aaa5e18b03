"""Mix data sources using weights that vary over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training to the
end, with linear interpolation between them. The total integral sets the source's share of all
words, and the cumulative integral sets how much of that share is consumed by each point. Each
source cycles through its documents in a fixed shuffled order. Inverting the cumulative integral at
a document's word offset gives its training progress, and a range sort by progress gives the
training order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import (
    deduplicate_by_id,
    temp_column_name,
    stored,
    with_struct_fields,
    with_lookup,
)
from starmart.llm.words import word_count
from starmart.operators.ranking import add_sequential_key

# Each source is split into 2 ** 12 hash-range buckets, so no task computes a running sum over a whole source.
_RANGE_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``targets`` has one (source, source_size, target) row per source.

    ``order`` has one (position, id, epoch, size, progress) row per document occurrence, giving its
    1-based training position, its 0-based epoch, and the training progress from 0 to 1.
    """

    targets: DataFrame
    order: DataFrame


def compute_document_sizes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return (id, source, size) per document, where size is the full text's word count. Other columns are ignored.

    A null or empty text has size 0. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the row with the greatest text.
    """
    word_counts = deduplicate_by_id(docs, id_col, text_col).select(
        id_col, source_col, word_count(F.col(text_col))
    )
    return stored(word_counts.toDF("id", "source", "size"))


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return (source, weights), assigning schedules round-robin to sources in code point order, nulls last."""
    sources = (
        sizes.select("source")
        .distinct()
        .withColumn("unnamed", F.col("source").isNull())
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((F.col("no") - 1) % len(schedules)).cast("int")
    return add_sequential_key(sources, ["unnamed", "source"], "no").select(
        "source", schedule_array[schedule_index].alias("weights")
    )


def mix_sources(
    sizes: DataFrame,
    schedules: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a training run of ``share`` times the words in ``sizes``, the output of ``compute_document_sizes``.

    ``schedules`` has one (source, weights) row per source, with one or more non-negative weights.
    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed by weight.
    Documents are never split, so a source misses its target by at most half a document.

    A null source is treated as a regular source. Sources with no schedule or zero weight are not
    sampled, nor are documents of size 0. Ties in progress are broken by id, so the result is
    deterministic regardless of partitioning. Empty input gives an empty plan.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        _join_source(totals, _integrate_schedules(schedules), "left").fillna(
            0.0, "weight"
        )
    )
    targets = sources.withColumn(
        "target", _compute_capped_targets(sources, share, max_epochs)
    )

    candidates = _join_source(
        _with_word_offsets(sizes.filter("size > 0"), seed), targets
    ).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
    samples = candidates.withColumn(
        "middle", F.expr("epoch * source_size + words_before + size / 2")
    ).filter("middle < target")
    scheduled = _with_progress(
        samples.withColumn("demand", F.expr("weight * middle / target"))
    )
    order = add_sequential_key(
        scheduled.select("id", "epoch", "size", "progress"),
        ["progress", "id", "epoch"],
        "position",
    )
    return MixPlan(targets.select("source", "source_size", "target"), order)


def build_usage_report(sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Report each document's id, size, source size and target, words sampled (``taken``) and ``first_position``."""
    usage = plan.order.groupBy("id").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    report = (
        _join_source(sizes, plan.targets).join(usage, "id", "left").fillna(0, "taken")
    )
    return report.select(
        "id", "size", "source_size", "target", "taken", "first_position"
    )


def apply_training_order(
    docs: DataFrame, plan: MixPlan, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document occurrence in the plan, range-sorted by position.

    ``position``, ``epoch`` and ``progress`` are added, replacing any input columns with those names.
    """
    order_col = temp_column_name()
    sampled_docs = with_lookup(
        deduplicate_by_id(docs, id_col, text_col), id_col, plan.order, order_col
    ).filter(F.col(order_col).isNotNull())
    return (
        with_struct_fields(
            sampled_docs, F.col(order_col), ("position", "epoch", "progress")
        )
        .drop(order_col)
        .orderBy("position")
    )


def _join_source(df: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "its_source")
    return df.join(lookup, F.expr("source <=> its_source"), how).drop("its_source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative integral of the weights at each schedule point, and ``weight``, the total."""
    is_valid_expr = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    weights_expr = f"if({is_valid_expr}, CAST(weights AS ARRAY<DOUBLE>), raise_error('weights must be finite and 0 or above'))"
    trapezoid_expr = "(weights[i - 1] + weights[i]) / 2 / (size(weights) - 1)"
    areas_expr = f"aggregate(sequence(1, size(weights) - 1), array(0D), (a, i) -> array_append(a, a[i - 1] + {trapezoid_expr}))"
    return (
        schedules.selectExpr("source", f"{weights_expr} AS weights")
        .withColumn(
            "weights",
            F.expr("if(size(weights) = 1, concat(weights, weights), weights)"),
        )
        .withColumn("areas", F.expr(areas_expr))
        .withColumn("weight", F.element_at("areas", -1))
    )


def _with_progress(samples: DataFrame) -> DataFrame:
    """Add ``progress``, where the weight integral reaches ``demand``, by solving a quadratic on the linear segment."""
    return (
        samples.withColumn("legs", F.size("weights") - 1)
        .withColumn(
            "leg", F.expr("least(size(filter(areas, area -> area < demand)), legs) - 1")
        )
        .withColumn("rest", F.expr("(demand - areas[leg]) * legs"))
        .withColumn(
            "squared",
            F.expr(
                "pow(weights[leg], 2) + 2 * rest * (weights[leg + 1] - weights[leg])"
            ),
        )
        .withColumn(
            "progress",
            F.expr(
                "(leg + 2 * rest / (weights[leg] + sqrt(greatest(squared, 0)))) / legs"
            ),
        )
    )


def _compute_capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until no further source reaches its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(
                remaining_words,
                F.sum(F.when(~is_capped, weight.cast("decimal(38,15)"))),
            )
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return F.least(weight * scale, cap)
        scale = next_scale


def _with_word_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, each document's word offset within one epoch of its source's shuffled order."""
    shuffled = sizes.withColumn("lot", F.xxhash64("id", F.lit(seed)))
    shuffled = shuffled.withColumn(
        "stretch",
        F.struct("source", F.shiftright("lot", 64 - _RANGE_BUCKET_BITS).alias("no")),
    )

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    bucket_sizes = shuffled.groupBy("stretch").agg(F.sum("size").alias("size"))
    bucket_start = sum_preceding_sizes(
        Window.partitionBy("stretch.source").orderBy("stretch.no")
    )
    bucket_offsets = bucket_sizes.select("stretch", bucket_start.alias("start"))
    offset_in_bucket = sum_preceding_sizes(
        Window.partitionBy("stretch").orderBy("lot", "id")
    )
    return shuffled.join(bucket_offsets, "stretch").withColumn(
        "words_before", F.col("start") + offset_in_bucket
    )
