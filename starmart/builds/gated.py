"""Layered build with a quality gate on every table (write-audit-publish), so readers never see unvalidated data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import create_literal_df
from starmart.operators.profile import count_table_rows
from starmart.plans.layered.star import DEPENDS_ON, LAYERS, TABLES, LayeredStar
from starmart.plans.staging import Staging
from starmart.quality.publish import CandidateResult, offer
from starmart.quality.runner import CheckResult, get_blocking_failures, run_checks
from starmart.quality.suite import (
    ASSERTIONS,
    SOURCE_CHECKS,
    STAGING_CHECKS,
    get_publish_checks,
)
from starmart.session import map_concurrently


def build(star: LayeredStar) -> dict[str, CandidateResult]:
    """Stage, validate and publish each table whose dependencies were all published in this run; skip the rest.

    A failed or skipped table keeps its previous version and blocks only its downstream tables.
    """

    def write_audit_publish(name: str) -> CandidateResult:
        star.stage(name)
        return offer(star.stored, name, get_publish_checks(name))

    outcomes: dict[str, CandidateResult] = {}
    for layer in LAYERS:
        published = {name for name, outcome in outcomes.items() if outcome.is_published}
        ready = [
            name for name in layer if published.issuperset(DEPENDS_ON.get(name, ()))
        ]
        outcomes.update(
            zip(ready, map_concurrently(star.spark, write_audit_publish, ready))
        )
    return outcomes


def run_warning_checks(star: LayeredStar, raw_staging: Staging) -> list[CheckResult]:
    """Run the rest of the suite as warnings. Sources are checked as delivered, before quarantine."""
    checks = [
        check.as_warning() for check in (*SOURCE_CHECKS, *STAGING_CHECKS, *ASSERTIONS)
    ]
    return run_checks(
        star.spark,
        lambda name: star.table(name) if name in TABLES else raw_staging.table(name),
        checks,
    )


def build_table_report(
    spark: SparkSession, outcomes: Mapping[str, CandidateResult]
) -> DataFrame:
    """Report each table's ``status``, plus ``failed_checks`` and ``row_count`` for those that were built."""

    def build_status_row(name: str) -> dict[str, object]:
        if name not in outcomes:
            return {"table_name": name, "status": "skipped"}
        failure_count = len(get_blocking_failures(outcomes[name].results))
        return {
            "table_name": name,
            "status": "failed" if failure_count else "published",
            "failed_checks": failure_count,
        }

    statuses = create_literal_df(
        spark,
        map(build_status_row, TABLES),
        "table_name string, status string, failed_checks int",
    )
    return statuses.join(
        count_table_rows({name: outcome.rows for name, outcome in outcomes.items()}),
        "table_name",
        "left",
    )
