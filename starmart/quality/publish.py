"""Write-audit-publish: a rebuilt table becomes visible to readers only after its checks pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import TRANSACTION_STATUSES
from starmart.functions.money import money_sum_or_zero
from starmart.operators.frames import create_literal_df, union_all
from starmart.operators.joins import merge_aggregates
from starmart.quality.checks import WARN, AcceptedValues, Check, Unique
from starmart.quality.runner import (
    CheckResult,
    get_blocking_failures,
    results_to_df,
    run_checks,
)
from starmart.sources.warehouse import ZoneTransaction, Warehouse

PAYMENTS = "payments"
PAYMENT_CHECKS = (
    Unique(PAYMENTS, "txn_id"),
    AcceptedValues(PAYMENTS, "status", TRANSACTION_STATUSES, severity=WARN),
)


class RefusedTableError(RuntimeError):
    """A rebuilt table failed its checks and was not published."""


@dataclass(frozen=True)
class CandidateResult:
    """A candidate table's written rows and its check results."""

    rows: DataFrame
    results: Sequence[CheckResult]

    @property
    def is_published(self) -> bool:
        return not get_blocking_failures(self.results)


def offer(
    transaction: ZoneTransaction, table_name: str, checks: Sequence[Check]
) -> CandidateResult:
    """Validate a staged table and publish it, or discard it if an error-level check fails.

    The checks read the candidate's written files, so readers see exactly the data that was validated.
    """
    candidate_result = CandidateResult(
        transaction.read(table_name),
        run_checks(transaction.zone.spark, transaction.read, checks),
    )
    if candidate_result.is_published:
        transaction.publish(table_name)
    else:
        transaction.discard(table_name)
    return candidate_result


def validate_staged_tables(
    transaction: ZoneTransaction, checks: Sequence[Check]
) -> None:
    """Raise ``RefusedTableError`` if a staged table fails an error-level check."""
    failures = get_blocking_failures(
        run_checks(transaction.zone.spark, transaction.read, checks)
    )
    if failures:
        raise RefusedTableError(
            f"nothing was published; failed: {', '.join(r.check.name for r in failures)}"
        )


def publish_payments(
    warehouse: Warehouse, candidates: Sequence[DataFrame]
) -> DataFrame:
    """Try to publish each candidate in turn as the payments table, and log its check results.

    A duplicate ``txn_id`` blocks a candidate, while an undeclared status only warns. Returns one
    row per candidate, with the row count and amount visible to readers right after that attempt.
    """
    spark = warehouse.spark
    zone = warehouse.zone("published")
    audit_log = warehouse.zone("reports").table("payment_offers")
    status_rows = []
    candidate_counts = []
    published_totals = []
    for candidate_no, candidate in enumerate(candidates, start=1):
        transaction = ZoneTransaction(zone)
        transaction.stage(PAYMENTS, candidate)
        candidate_result = offer(transaction, PAYMENTS, PAYMENT_CHECKS)
        attempt_no = (audit_log.mark() or 0) + 1
        audit_log.append(
            results_to_df(spark, candidate_result.results).withColumn(
                "offer_no", F.lit(attempt_no)
            ),
            mark=attempt_no,
        )

        error_count, warning_count = (
            result.failing_rows for result in candidate_result.results
        )
        status_rows.append(
            {
                "candidate_no": candidate_no,
                "error_failures": error_count,
                "warn_failures": warning_count,
                "is_published": candidate_result.is_published,
            }
        )
        label = F.lit(candidate_no).alias("candidate_no")
        candidate_counts.append(
            candidate_result.rows.agg(label, F.count("*").alias("candidate_rows"))
        )
        published_df = (
            zone.read(PAYMENTS)
            if zone.table(PAYMENTS).exists()
            else candidate_result.rows.filter("false")
        )
        published_totals.append(
            published_df.agg(
                label,
                F.count("*").alias("visible_rows"),
                money_sum_or_zero("amount").alias("visible_amount"),
            )
        )
    schema = "candidate_no int, error_failures bigint, warn_failures bigint, is_published boolean"
    summary_dfs = [
        union_all(candidate_counts),
        create_literal_df(spark, status_rows, schema),
        union_all(published_totals),
    ]
    return merge_aggregates(summary_dfs, ["candidate_no"])
