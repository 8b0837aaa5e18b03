"""Tests for the SCD Type 2 merchant history across snapshot runs."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.codes import OPEN_END_DATE
from starmart.history.jobs import snapshot_merchants
from starmart.history.snapshots import InvalidExtractError
from starmart.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_specification,
    assert_rows_equal,
    stopping_before_commit,
    write_sources,
)

MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))


def extracts(output_dir, *rows):
    extract_rows = [
        (key, day, "Shop", "toys", country, tier, Decimal("0.1"), MARCH)
        for key, day, country, tier in rows
    ]
    return write_sources(output_dir, {"merchant_extracts": extract_rows})


def test_type2_changes_create_versions_and_type1_changes_overwrite(spark, tmp_path):
    source_dir = extracts(
        tmp_path,
        ("A", MARCH, "XA", None),
        ("A", APRIL, "XB", None),
        ("A", MAY, "XC", "gold"),
        ("A", JUNE, "XC", None),
        ("B", APRIL, "XA", "gold"),
    )
    history_df = snapshot_merchants(spark, source_dir)
    assert_rows_equal(
        history_df.select(
            "merchant_id",
            "valid_from",
            "valid_to",
            "is_current",
            "merchant_country",
            "merchant_tier",
        ),
        [
            ("A", MARCH, MAY, False, "XB", None),
            ("A", MAY, JUNE, False, "XC", "gold"),
            ("A", JUNE, OPEN_END_DATE, True, "XC", None),
            ("B", APRIL, OPEN_END_DATE, True, "XA", "gold"),
        ],
    )


def test_rejects_stale_conflicting_and_missing_extracts(spark, tmp_path, warehouse_dir):
    rows = [
        ("A", MARCH, "XA", "gold"),
        ("A", APRIL, "XA", "gold"),
        ("A", MAY, "XA", "gold"),
        ("A", MAY, "XB", "gold"),
    ]
    source_dir = extracts(tmp_path, *rows)
    expected = snapshot_merchants(spark, source_dir, warehouse_dir, APRIL).collect()
    for day, message in (
        (MARCH, "older"),
        (MAY, "different rows for merchant_id A"),
        (JUNE, "no extract"),
    ):
        with pytest.raises(InvalidExtractError, match=message):
            snapshot_merchants(spark, source_dir, warehouse_dir, day)
    with pytest.raises(
        InvalidExtractError, match="differs from the one already applied"
    ):
        snapshot_merchants(
            spark,
            extracts(tmp_path / "redone", ("A", APRIL, "XA", None)),
            warehouse_dir,
            APRIL,
        )
    assert_rows_equal(
        snapshot_merchants(spark, source_dir, warehouse_dir, APRIL), expected
    )


def test_default_run_applies_new_extracts_and_rejects_late_or_modified_ones(
    spark, tmp_path, warehouse_dir
):
    rows = [("A", MARCH, "XA", "gold"), ("A", MAY, "XA", "silver")]
    snapshot_merchants(spark, extracts(tmp_path / "first", *rows), warehouse_dir)
    for day, message in ((APRIL, "2026-04-01 is older"), (MARCH, "2026-03-01 differs")):
        with pytest.raises(InvalidExtractError, match=message):
            snapshot_merchants(
                spark,
                extracts(tmp_path / str(day), *rows, ("B", day, "XA", None)),
                warehouse_dir,
            )
    extended_dir = extracts(tmp_path / "grown", *rows, *rows, ("A", JUNE, "XA", "gold"))
    assert_matches_specification(
        snapshot_merchants(spark, extended_dir, warehouse_dir),
        "snapshot_merchants",
        extended_dir,
    )


def test_interrupted_run_resumes_from_next_extract(spark, awkward_dir, warehouse_dir):
    history_table = Warehouse(spark, warehouse_dir).table("history/merchants")
    with stopping_before_commit("merchants", after=2):
        snapshot_merchants(spark, awkward_dir, warehouse_dir)
    closed_partitions = {
        path
        for path in history_table.used_folders()
        if path.endswith("is_current=false")
    }

    assert_matches_specification(
        snapshot_merchants(spark, awkward_dir, warehouse_dir),
        "snapshot_merchants",
        awkward_dir,
    )
    assert history_table.current().number == 4
    assert closed_partitions and closed_partitions < set(history_table.used_folders())


def test_from_current_uses_merchant_table_as_extract(
    spark, tidy_dir, tmp_path, warehouse_dir
):
    snapshot_merchants(
        spark, extracts(tmp_path, ("M0", MARCH, "XA", "bronze")), warehouse_dir
    )
    history_df = snapshot_merchants(
        spark, tidy_dir, warehouse_dir, JUNE, from_current=True
    )
    expected = [
        ("M0", MARCH, "bronze"),
        *((key, JUNE, "gold") for key in ("M0", "M1", "M2")),
    ]
    assert_rows_equal(
        history_df.select("merchant_id", "valid_from", "merchant_tier"), expected
    )
