"""Build the conformed warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.codes import UNKNOWN_KEY
from starmart.metrics.definitions import DEFINITIONS_TABLE, build_definitions_df
from starmart.operators.frames import add_label_columns, union_all
from starmart.plans.conformed.dimensions import DIMENSIONS
from starmart.plans.conformed.facts import FACTS
from starmart.plans.conformed.star import MARTS, ConformedStar
from starmart.plans.conformed.views import VIEWS
from starmart.quality.publish import validate_staged_tables
from starmart.quality.suite import CONFORMED_CHECKS
from starmart.session import map_concurrently, run_concurrently


def build(star: ConformedStar) -> None:
    """Stage the dimensions and facts, validate the facts, stage the marts and metric definitions, and publish.

    Sequential surrogate keys shift when a member is added or removed, so new dimensions must not be
    joined to old facts. All tables are published in one atomic commit, so readers never see mixed versions.
    """
    stage_dimensions_and_facts(star)
    validate_staged_tables(star.stored, CONFORMED_CHECKS)
    definitions = build_definitions_df(star.spark)
    run_concurrently(
        star.spark,
        lambda: star.stage(*MARTS),
        lambda: star.stored.stage(DEFINITIONS_TABLE, definitions),
    )
    star.stored.publish()


def stage_dimensions_and_facts(star: ConformedStar) -> None:
    star.stage(*(dimension.table for dimension in DIMENSIONS))
    star.stage(*(fact.table for fact in FACTS))


def register_serving_views(star: ConformedStar) -> dict[str, DataFrame]:
    """Register the five serving views and the metric definitions as temporary views, and return them by name."""
    definitions = (
        star.stored.read(DEFINITIONS_TABLE)
        if star.stored
        else build_definitions_df(star.spark)
    )
    views = map_concurrently(
        star.spark, lambda view: (view.name, view.read(star)), VIEWS
    )
    views_by_name = {**dict(views), DEFINITIONS_TABLE: definitions}
    for name, df in views_by_name.items():
        df.createOrReplaceTempView(name)
    return views_by_name


def build_object_report(objects: dict[str, DataFrame]) -> DataFrame:
    """Report the ``row_count`` of each table or view and, for facts, how many rows have an unknown dimension key."""
    unknown_count_exprs = {
        fact.table: f"count_if({UNKNOWN_KEY} IN ({', '.join(fact.dimension_keys)}))"
        for fact in FACTS
    }
    return union_all(
        add_label_columns(
            df.selectExpr(
                "count(*) AS row_count",
                f"{unknown_count_exprs.get(name, 'bigint(NULL)')} AS unknown_rows",
            ),
            object_name=name,
        )
        for name, df in objects.items()
    )
