"""Streaming results are independent of arrival order, batch boundaries and duplicate delivery."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starmart.catalog import JOBS
from starmart.sources.store import Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.feeds import FollowFeed, ReplayFeed
from starmart.streaming.jobs import (
    stream_cart_conversion,
    stream_decline_alerts,
    stream_hourly_transactions,
)
from starmart.streaming.lookup import RangeLookup
from tests import awkward
from tests.support import (
    SimulatedJobFailure,
    build_arrow_table,
    assert_matches_specification,
    assert_rows_equal,
    table,
)


def append_source_file(source_dir: Path, table_name: str, rows) -> None:
    """Write the rows to a new Parquet file in the source table's directory."""
    (source_dir / table_name).mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        source_dir
        / table_name
        / f"part-{len(list((source_dir / table_name).iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    "name", ["stream_hourly_transactions", "stream_order_payment_state"]
)
def test_handles_out_of_order_and_duplicate_payment_attempts(
    spark, awkward_dir, tmp_path, warehouse_dir, name
):
    attempts = sorted(
        awkward.generate_marketplace(seed=1)["raw_transactions"],
        key=lambda row: row[2],
        reverse=True,
    )
    for batch in (attempts[:300], attempts[300:], attempts):
        append_source_file(tmp_path, "raw_transactions", batch)
        result_df = JOBS[name](spark, str(tmp_path), warehouse_dir, feed=FollowFeed())
    assert_matches_specification(result_df, name, awkward_dir)


@pytest.mark.parametrize(
    "sides", [("raw_orders", "raw_carts"), ("raw_carts", "raw_orders")]
)
def test_cart_conversion_is_independent_of_source_arrival_order(
    spark, awkward_dir, tmp_path, warehouse_dir, sides
):
    tables = awkward.generate_marketplace(seed=1)
    append_source_file(tmp_path, sides[1], [])
    for table_name in sides:
        append_source_file(tmp_path, table_name, tables[table_name])
        result_df = stream_cart_conversion(
            spark, str(tmp_path), warehouse_dir, FollowFeed()
        )
    assert_matches_specification(result_df, "stream_cart_conversion", awkward_dir)


def test_batch_written_before_failure_is_applied_exactly_once(
    spark, awkward_dir, warehouse_dir
):
    original_upsert = Table.upsert

    def upsert_then_fail(target_table, *args, mark):
        original_upsert(target_table, *args, mark=mark)
        if mark == 1:
            raise SimulatedJobFailure("stopped on purpose")

    with mock.patch.object(Table, "upsert", upsert_then_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        stream_hourly_transactions(
            spark, awkward_dir, warehouse_dir, ReplayFeed(batches=5)
        )

    result_df = stream_hourly_transactions(
        spark, awkward_dir, warehouse_dir, ReplayFeed(batches=5)
    )
    assert_matches_specification(result_df, "stream_hourly_transactions", awkward_dir)
    assert (
        Warehouse(spark, warehouse_dir).table("streams/hourly_transactions").mark() == 4
    )


def test_table_ahead_of_checkpoint_is_rejected(spark, tidy_dir, warehouse_dir):
    Warehouse(spark, warehouse_dir).table("streams/hourly_transactions").replace(
        spark.range(1), mark=7
    )
    with pytest.raises(
        Exception, match="holds batch 7, but the stream's checkpoint is at batch 0"
    ):
        stream_hourly_transactions(spark, tidy_dir, warehouse_dir)


def test_payment_incident_triggers_decline_alerts(spark, medium_dir):
    alerts_df = stream_decline_alerts(spark, medium_dir)
    assert_matches_specification(alerts_df, "stream_decline_alerts", medium_dir)
    assert not alerts_df.filter(
        "is_alert AND date(period_start) = '2026-06-10'"
    ).isEmpty()


def test_range_lookup_prunes_files_by_batch_keys(spark):
    orders_df = spark.range(2_000).selectExpr(
        "(id DIV 2) * 1000003 AS order_id", "id DIV 2 AS user_id"
    )
    lookup = RangeLookup(orders_df, "order_id", rows_per_range=200)
    matched_df = lookup.named_by(
        table(spark, "order_id bigint", (550 * 1000003,), (550 * 1000003 + 1,), (None,))
    )
    assert_rows_equal(matched_df, [(550 * 1000003, 550)])
    assert (
        len(matched_df.inputFiles()) == 1
        and len(lookup.named_by(orders_df).inputFiles()) == 10
    )
