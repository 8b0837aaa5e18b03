"""Jobs that build or check a whole warehouse. Without ``warehouse_dir`` they use a new, empty one."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.builds import conformed, gated, layered, scheduled
from starmart.history.snapshots import validate_extract_date
from starmart.ingest.validation import validate_sources
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.layered.star import TABLES, LayeredStar
from starmart.plans.staging import Staging
from starmart.quality import suite
from starmart.quality.checks import Check
from starmart.quality.runner import CHECK_COLUMNS, results_to_df, run_checks
from starmart.settings import DEFAULTS, Settings
from starmart.sources.warehouse import Warehouse


def build_layered_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    tables: Collection[str] = TABLES,
) -> DataFrame:
    """Rebuild the layered dimensions, facts and marts, and report control totals from the stored tables.

    This build has no quality gate. Use ``tables`` to build a subset, such as ``layered.select_tables(...)``.
    """
    star = LayeredStar(
        spark, source_dir, Warehouse(spark, warehouse_dir).folder, settings
    )
    star.staging.expose()
    layered.build(star, tables)
    return layered.compute_control_totals(star, tables)


def run_check_suite(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    checks: Sequence[Check] = suite.ALL_CHECKS,
) -> DataFrame:
    """Run the 100 checks on the sources, staging and the stored layered tables, and store the report.

    If ``warehouse_dir`` is given, that warehouse is checked as is. Otherwise a new one is built first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star = LayeredStar(spark, source_dir, warehouse.folder, settings)
    if warehouse_dir is None:
        results = layered.rebuild_with_checks(lambda: layered.build(star), star, checks)
    else:
        results = run_checks(spark, star.table, checks)
    report = warehouse.zone("reports").store(
        "check_suite", results_to_df(spark, results)
    )
    return report.select(*CHECK_COLUMNS, "kind", "failing_rows", "status")


def build_snapshot_and_check(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_date: date | None = None,
    checks: Sequence[Check] = suite.ALL_CHECKS,
) -> DataFrame:
    """Rebuild the layered warehouse, snapshot the merchants and run all checks, reporting every step.

    The current merchants are used as the extract for ``run_date`` (default: ``as_of``), which must not precede
    the latest date in the history. Check failures are non-blocking. The report is stored in ``reports/last_run``.
    """
    warehouse, run_date = Warehouse(spark, warehouse_dir), run_date or settings.as_of
    star = LayeredStar(spark, source_dir, warehouse.folder, settings)
    history = warehouse.table("history/merchants")
    star.staging.expose()
    validate_extract_date(history, run_date)
    results = layered.rebuild_with_checks(
        lambda: scheduled.build_and_snapshot(star, history, run_date), star, checks
    )
    return warehouse.zone("reports").store(
        "last_run", scheduled.build_step_report(star, history, run_date, results)
    )


def build_gated_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine invalid source rows, then build the layered tables, publishing only those that pass their checks.

    The run is recorded in ``reports/gated_tables``, which is returned, and ``reports/gated_checks``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_staging = Staging(spark, source_dir)
    validated_sources = validate_sources(raw_staging.sources, warehouse)
    star = LayeredStar(spark, validated_sources.folder, warehouse.folder, settings)
    outcomes = gated.build(star)
    results = [
        result for outcome in outcomes.values() for result in outcome.results
    ] + gated.run_warning_checks(star, raw_staging)
    reports = warehouse.zone("reports")
    reports.table("gated_checks").replace(results_to_df(spark, results))
    return reports.store("gated_tables", gated.build_table_report(spark, outcomes))


def build_conformed_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the conformed star schema and its marts, register the serving views, and report their row counts."""
    star = ConformedStar(
        spark, source_dir, Warehouse(spark, warehouse_dir).folder, settings
    )
    conformed.build(star)
    serving_views = conformed.register_serving_views(star)
    return conformed.build_object_report(
        {**{name: star.table(name) for name in star.definitions()}, **serving_views}
    )
