"""Batched, concurrent execution of data quality checks.

The checks on a table that ``count_violations`` supports are batched into one query, and every other
assertion has its own. The queries run concurrently.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import concat_key_fields
from starmart.operators.frames import create_literal_df, add_label_columns, union_all
from starmart.operators.joins import find_orphan_keys
from starmart.quality.checks import ERROR, Check, Relationship, TableLoader, ValueCheck
from starmart.quality.tally import (
    MAX_CHECKS_PER_BATCH,
    BATCHABLE_CHECK_TYPES,
    count_violations,
)
from starmart.session import map_concurrently
from starmart.sources.reader import MissingColumnError
from starmart.sources.store import MissingTableError

CHECK_COLUMNS = ("table_name", "column_name", "check_type")

_LABEL_SCHEMA = "table_name string, column_name string, check_type string, kind string, severity string"
_CHECK_EXECUTION_ERRORS = (
    PySparkException,
    Py4JJavaError,
    MissingTableError,
    MissingColumnError,
)
_LOG = logging.getLogger(__name__)


class CheckError(ValueError):
    """A check could not be evaluated."""


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. A check that could not run has an ``error`` and no count, and does not pass."""

    check: Check
    failing_rows: int | None
    error: str | None = None

    @property
    def status(self) -> str:
        if self.failing_rows == 0:
            return "pass"
        return "fail" if self.check.severity == ERROR else "warn"


def get_blocking_failures(results: Iterable[CheckResult]) -> list[CheckResult]:
    """Return the results that should stop a run."""
    return [result for result in results if result.status == "fail"]


def run_checks(
    spark: SparkSession, load_table: TableLoader, checks: Sequence[Check]
) -> list[CheckResult]:
    """Run all checks eagerly. Execution errors are logged and reported per check, without affecting the others."""
    check_lookup = {replace(check, severity=ERROR): check for check in checks}
    canonical_checks = {
        check: check_lookup.get(
            replace(check, table=check.copied_from, copied_from=None, severity=ERROR),
            check,
        )
        for check in checks
    }
    groups = group_checks_by_query(dict.fromkeys(canonical_checks.values()))
    grouped_results = map_concurrently(
        spark, lambda group: _run_isolating_errors(load_table, group), groups
    )
    results_by_check = {
        result.check: result for results in grouped_results for result in results
    }
    return [
        replace(results_by_check[canonical_checks[check]], check=check)
        for check in checks
    ]


def group_checks_by_query(checks: Iterable[Check]) -> list[list[Check]]:
    """Group the checks that share a query, with the most expensive groups first."""
    standalone_groups = []
    checks_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, BATCHABLE_CHECK_TYPES):
            checks_by_table[check.table].append(check)
        else:
            standalone_groups.append([check])
    batches = [
        group[i : i + MAX_CHECKS_PER_BATCH]
        for group in checks_by_table.values()
        for i in range(0, len(group), MAX_CHECKS_PER_BATCH)
    ]
    return [*standalone_groups, *sorted(batches, key=len, reverse=True)]


def count_group_violations(
    load_table: TableLoader, group: Sequence[Check]
) -> DataFrame:
    """Return one row with the violation count of each check in a group from ``group_checks_by_query``."""
    if isinstance(group[0], BATCHABLE_CHECK_TYPES):
        return count_violations(load_table, group)
    return group[0].violations(load_table).selectExpr("count(*)")


def results_to_df(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Convert results to a DataFrame with one row per check."""
    rows = (
        {
            **_get_check_labels(result.check),
            "failing_rows": result.failing_rows,
            "status": result.status,
            "error": result.error,
        }
        for result in results
    )
    return create_literal_df(
        spark,
        rows,
        f"{_LABEL_SCHEMA}, failing_rows bigint, status string, error string",
    )


def build_check_report(
    spark: SparkSession, load_table: TableLoader, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks eagerly and return ``failing_rows`` and ``status`` for each. Raises if any cannot run."""
    results = run_checks(spark, load_table, checks)
    if errored := [result for result in results if result.error]:
        raise CheckError(
            f"{len(errored)} check(s) could not run, such as {errored[0].check.name}: {errored[0].error}"
        )
    return results_to_df(spark, results).select(
        *CHECK_COLUMNS, "failing_rows", "status"
    )


def find_failing_values(load_table: TableLoader, checks: Sequence[Check]) -> DataFrame:
    """Return every ``failing_value`` of each generic check as a string, with its row count (``n_records``).

    All foreign keys to the same parent key are counted in one shuffle, except those whose data type differs from it.
    """

    def select_failing_values(check: Check) -> DataFrame:
        record_count = F.expr(
            "n_records" if isinstance(check, ValueCheck) else "1 AS n_records"
        )
        values = check.violations(load_table).select(
            concat_key_fields(*check.columns).alias("failing_value"), record_count
        )
        return add_label_columns(
            values,
            table_name=check.table,
            column_name=check.column,
            check_type=check.check_type,
        )

    standalone_checks = []
    checks_by_parent = defaultdict(list)
    for check in checks:
        if (
            isinstance(check, Relationship)
            and _select_child_keys(load_table, check).dtypes
            == check.parent_keys(load_table).dtypes
        ):
            checks_by_parent[check.parent, check.parent_column or check.column].append(
                check
            )
        else:
            standalone_checks.append(check)
    failures = union_all(
        [
            *map(select_failing_values, standalone_checks),
            *(
                _find_orphan_values(load_table, group)
                for group in checks_by_parent.values()
            ),
        ]
    )
    return failures.groupBy(*CHECK_COLUMNS, "failing_value").agg(
        F.expr("sum(n_records) AS n_records")
    )


def _select_child_keys(load_table: TableLoader, check: Relationship) -> DataFrame:
    return load_table(check.table).select(check.column)


def _find_orphan_values(
    load_table: TableLoader, checks: Sequence[Relationship]
) -> DataFrame:
    """Return the ``find_failing_values`` rows for relationship checks that share a parent key."""
    orphan_keys = find_orphan_keys(
        checks[0].parent_keys(load_table),
        [_select_child_keys(load_table, check) for check in checks],
    )
    check_labels = (
        [F.lit(_get_check_labels(check)[name]).alias(name) for name in CHECK_COLUMNS]
        for check in checks
    )
    check_structs = (
        F.struct(*labels, F.col("n_records")[i].alias("n_records"))
        for i, labels in enumerate(check_labels)
    )
    return orphan_keys.select(
        concat_key_fields("value").alias("failing_value"),
        F.inline(F.array(*check_structs)),
    ).filter("n_records > 0")


def _run_isolating_errors(
    load_table: TableLoader, checks: Sequence[Check]
) -> list[CheckResult]:
    """Run a group of checks as one query; on error, retry them individually to isolate the cause."""
    try:
        (counts,) = count_group_violations(load_table, checks).collect()
        return [
            CheckResult(check, count or 0)
            for check, count in zip(checks, counts, strict=True)
        ]
    except _CHECK_EXECUTION_ERRORS as error:
        if len(checks) == 1:
            error_message = str(error).strip().partition("\n")[0]
            _LOG.warning(
                "the check %s could not run: %s", checks[0].name, error_message
            )
            return [CheckResult(checks[0], None, error_message)]
    return [
        result
        for check in checks
        for result in _run_isolating_errors(load_table, [check])
    ]


def _get_check_labels(check: Check) -> dict[str, str]:
    return {
        "table_name": check.table,
        "column_name": check.column,
        "check_type": check.check_type,
        "kind": check.kind,
        "severity": check.severity,
    }
