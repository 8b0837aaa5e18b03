"""Full and partial builds of the layered warehouse, and checks on the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import to_money, money_sum_or_zero
from starmart.operators.frames import add_label_columns, union_all
from starmart.plans.layered.star import DEPENDS_ON, LAYERS, TABLES, LayeredStar
from starmart.quality.checks import Check
from starmart.quality.runner import CheckResult, run_checks
from starmart.quality.suite import ALL_CHECKS, GENERIC_CHECKS
from starmart.session import run_concurrently

# The amount column summed for each fact's or mart's control total.
_CONTROL_COLUMNS = {
    "fct_order_items": "net_amount",
    "fct_transactions": "attempt_amount",
    "fct_carts": "cart_value",
    "mart_merchant_daily": "net_revenue",
    "mart_hourly_transactions": "approved_amount",
    "mart_funnel_daily": "net_revenue",
}


def select_tables(
    names: Collection[str], upstream: bool = False, downstream: bool = False
) -> list[str]:
    """Return the named tables in build order, optionally with all their upstream or downstream tables."""
    unknown = sorted(set(names) - set(TABLES))
    if unknown:
        raise ValueError(
            f"no such table: {', '.join(unknown)}; choose from {', '.join(TABLES)}"
        )
    upstream_tables = set(names)
    downstream_tables = set(names)
    if upstream:
        for table in reversed(TABLES):
            if table in upstream_tables:
                upstream_tables.update(DEPENDS_ON.get(table, ()))
    if downstream:
        for table in TABLES:
            if downstream_tables.intersection(DEPENDS_ON.get(table, ())):
                downstream_tables.add(table)
    return [table for table in TABLES if table in upstream_tables | downstream_tables]


def select_checks(
    generic_only: bool = False, warn: Collection[str] = ()
) -> list[Check]:
    """Return the checks, downgrading to warnings those whose name matches a ``warn`` pattern such as ``raw_*``."""
    return [
        (
            check.as_warning()
            if any(fnmatchcase(check.name, pattern) for pattern in warn)
            else check
        )
        for check in (GENERIC_CHECKS if generic_only else ALL_CHECKS)
    ]


def build(star: LayeredStar, tables: Collection[str] = TABLES) -> None:
    """Stage ``tables`` layer by layer, each reading the previous layer's written output, then publish them all.

    Every table is fully overwritten and its keys are deterministic, so an interrupted build
    is safe to rerun.
    """
    stage(star, tables)
    star.stored.publish()


def stage(star: LayeredStar, tables: Collection[str] = TABLES) -> None:
    for layer in LAYERS:
        star.stage(*(name for name in layer if name in tables))


def rebuild_with_checks(
    rebuild: Callable[[], None], star: LayeredStar, checks: Sequence[Check]
) -> list[CheckResult]:
    """Check the sources and staging concurrently with ``rebuild``, and the built tables once it finishes."""

    def check_sources() -> list[CheckResult]:
        return run_checks(
            star.spark,
            star.table,
            [check for check in checks if check.table not in TABLES],
        )

    def rebuild_and_check_tables() -> list[CheckResult]:
        rebuild()
        return run_checks(
            star.spark, star.table, [check for check in checks if check.table in TABLES]
        )

    source_results, table_results = run_concurrently(
        star.spark, check_sources, rebuild_and_check_tables
    )
    return [*source_results, *table_results]


def compute_control_totals(
    star: LayeredStar, tables: Collection[str] = TABLES
) -> DataFrame:
    """Return the ``row_count`` of each table and, for facts and marts, the sum of its main amount column."""

    def compute_table_totals(name: str) -> DataFrame:
        total = (
            money_sum_or_zero(_CONTROL_COLUMNS[name])
            if name in _CONTROL_COLUMNS
            else to_money(F.lit(None))
        )
        return star.table(name).agg(
            F.count("*").alias("row_count"), total.alias("control_total")
        )

    return union_all(
        add_label_columns(compute_table_totals(name), table_name=name)
        for name in tables
    )
