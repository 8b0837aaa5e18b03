"""Scheduled run: rebuild the layered warehouse, update the merchant history and run all checks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.builds import layered
from starmart.history.snapshots import (
    MERCHANT_TRACKED_COLUMNS,
    get_applied_dates,
    apply_extracts,
)
from starmart.operators.frames import add_label_columns, union_all
from starmart.operators.profile import count_table_rows
from starmart.plans.layered.star import TABLES, LayeredStar
from starmart.plans.staging import STAGING_VIEWS, Staging, stage_merchants
from starmart.quality.runner import CHECK_COLUMNS, CheckResult, results_to_df
from starmart.session import run_concurrently
from starmart.sources.store import MissingTableError, Table


def build_and_snapshot(star: LayeredStar, history: Table, run_date: date) -> None:
    """Write the twelve tables and the daily snapshot concurrently. If the snapshot is rejected, no table changes."""
    extracts = _get_pending_extracts(star.staging, history, run_date)
    apply_snapshot = partial(
        apply_extracts, history, extracts, "merchant_id", MERCHANT_TRACKED_COLUMNS
    )
    run_concurrently(star.spark, partial(layered.stage, star), apply_snapshot)
    star.stored.publish()


def build_step_report(
    star: LayeredStar, history: Table, run_date: date, results: Iterable[CheckResult]
) -> DataFrame:
    """Return one row per view, table, snapshot and check, with counts taken from the stored data."""
    object_steps = (
        add_label_columns(
            count_table_rows({name: star.table(name) for name in names}).toDF(
                "step_name", "row_count"
            ),
            step_type=step_type,
        )
        for step_type, names in (("view", STAGING_VIEWS), ("table", TABLES))
    )
    version_counts = history.read().selectExpr(
        "count(*) AS row_count",
        f"count_if(valid_from = DATE '{run_date}') AS versions_opened",
        f"count_if(valid_to = DATE '{run_date}') AS versions_closed",
    )
    check_steps = results_to_df(star.spark, results).select(
        F.concat_ws("|", *CHECK_COLUMNS).alias("step_name"),
        F.col("failing_rows").alias("row_count"),
        "status",
    )
    snapshot_step = add_label_columns(
        version_counts, step_type="snapshot", step_name="merchants_snapshot"
    )
    steps = union_all(
        [
            *object_steps,
            add_label_columns(check_steps, step_type="check"),
            snapshot_step,
        ],
        fill_missing=True,
    )
    return steps.fillna("success", "status")


def _get_pending_extracts(
    staging: Staging, history: Table, run_date: date
) -> DataFrame:
    """Return any earlier extracts not yet applied to the history, plus the current merchants dated ``run_date``."""
    current_extract = staging.merchants.withColumn("extracted_on", F.lit(run_date))
    try:
        extracts = stage_merchants(staging.table("merchant_extracts"))
    except MissingTableError:
        return current_extract
    extract_date = F.col("extracted_on")
    return extracts.filter(
        (extract_date < run_date) & ~extract_date.isin(get_applied_dates(history))
    ).unionByName(current_extract)
