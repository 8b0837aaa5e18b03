"""Tests for CSV loading, delivered-file ingestion and source validation. All CSV data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.ingest.jobs import (
    load_raw_sources,
    load_typed_exports,
    validate_and_quarantine_sources,
)
from starmart.ingest.raw_layer import load_raw_layer
from starmart.session import configured
from starmart.sources.csv_files import (
    infer_types,
    read_csv_text,
    cast_columns,
    write_csv,
)
from starmart.sources.reader import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.store import MissingTableError
from starmart.sources.warehouse import Warehouse
from tests import tidy
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, table, collect_sorted_rows, write_sources


def write_and_read_csv(spark, tmp_path, content):
    (tmp_path / "table.csv").write_bytes(content.encode())
    return read_csv_text(spark, str(tmp_path / "table.csv"))


def test_export_and_load_round_trip_preserves_values(spark, awkward_dir, warehouse_dir):
    report_df = load_raw_sources(spark, awkward_dir, warehouse_dir)
    expected_report = []
    for name, schema in RAW_TABLES.items():
        source_rows = collect_sorted_rows(Sources(spark, awkward_dir).read(name))
        rows = [
            [None if value == "" else value for value in row] for row in source_rows
        ]
        assert_rows_equal(Sources(spark, f"{warehouse_dir}/raw").read(name), rows)
        for column, values in zip(schema.columns, zip(*rows)):
            expected_report.append((name, column, len(rows), values.count(None)))
    assert_rows_equal(report_df.drop("inferred_type"), expected_report)
    assert_rows_equal(
        load_raw_sources(spark, awkward_dir, warehouse_dir), report_df.collect()
    )


def test_csv_round_trip_preserves_concatenated_edge_case_strings(spark, tmp_path):
    fragments = [
        *EDGE_CASE_TEXTS,
        '"',
        "\\",
        "\r",
        "\n",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
    ]
    rows = [
        (first + second or None, "x") for first in fragments for second in fragments
    ]
    write_csv(table(spark, "a string, b string", *rows), str(tmp_path / "out"))
    assert_rows_equal(read_csv_text(spark, str(tmp_path / "out")), rows)


def test_reads_spreadsheet_export_with_bom_and_multiline_values(spark, tmp_path):
    raw_df = write_and_read_csv(spark, tmp_path, '\ufeffa,b\r\n"x\r\ny",1\r\nz,"2"\r\n')
    assert raw_df.columns == ["a", "b"]
    assert_rows_equal(raw_df, [("x\r\ny", "1"), ("z", "2")])


def test_csv_with_one_record_per_line_is_splittable(spark, tmp_path):
    rows = [(str(i), f'say "{i}", \\ ') for i in range(2_000)]
    (tmp_path / "table.csv").write_text(
        "a,b\r\n" + "".join(f'{a},"say ""{a}"", \\ "\r\n' for a, _ in rows)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        raw_df = read_csv_text(
            spark, str(tmp_path / "table.csv"), one_record_per_line=True
        )
        assert raw_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert_rows_equal(raw_df, rows)


def test_type_inference_is_lossless(spark, tmp_path):
    expected_types = {
        ("1", "-20"): "bigint",
        ("1", "2.50"): "decimal(18,2)",
        ("9" * 19, "1"): "decimal(19,0)",
        ("007", "8"): "string",
        ("1", " 2"): "string",
        ("true", ""): "boolean",
        ("2026-02-28", ""): "date",
        ("2026-02-28", "2026-02-30"): "string",
        ("2026-02-28", "1"): "string",
        ("2026-03-08 02:30:00.25", "2026-03-09"): "timestamp_ntz",
        ("", ""): "string",
    }
    lines = [[f"c.{i}" for i in range(len(expected_types))], *zip(*expected_types)]
    raw_df = write_and_read_csv(
        spark, tmp_path, "".join(",".join(line) + "\r\n" for line in lines)
    )
    assert [
        dtype for _, dtype in cast_columns(raw_df, infer_types(raw_df)).dtypes
    ] == list(expected_types.values())


def test_cast_columns_matches_by_name_and_defaults_only_missing_columns(
    spark, tmp_path
):
    raw_df = write_and_read_csv(spark, tmp_path, "b,extra,a\n,x,1\n")
    types = {"a": "int", "b": "string", "c": "string", "d": "date"}
    defaults = {"b": "unused", "c": "SGD"}
    assert_rows_equal(cast_columns(raw_df, types, defaults), [(1, None, "SGD", None)])
    with pytest.raises(Exception, match="extra is not a valid int: x"):
        cast_columns(raw_df, {"extra": "int"}).collect()


def test_missing_export_raises_with_table_name_and_loads_nothing(
    spark, tmp_path, warehouse_dir
):
    (tmp_path / "users.csv").write_text("user_id\n1\n")
    warehouse = Warehouse(spark, warehouse_dir)
    with pytest.raises(MissingTableError, match="raw_merchants"):
        load_raw_layer(warehouse, str(tmp_path))
    assert warehouse.table_names() == []


def test_quarantine_records_rejection_reasons_and_is_idempotent(
    spark, tmp_path, warehouse_dir
):
    day = date(2026, 7, 6)
    rejected = {
        '1,"2': "broken quoting",
        "1,2,3": "wrong field count",
        "1.234,2": "invalid unit_price",
    }
    csv_lines = ["unit_price,order_id", "1.5,", "", *rejected]
    export_rows = [
        ("a.csv", line_no, "raw_order_items", day, line)
        for line_no, line in enumerate(csv_lines, start=1)
    ]
    source_dir = write_sources(tmp_path, {"export_lines": export_rows})
    warehouse = Warehouse(spark, warehouse_dir)

    for _ in range(2):
        report_df = load_typed_exports(spark, source_dir, warehouse_dir)

    assert_rows_equal(
        report_df, [("a.csv", "raw_order_items", 1, 3, 5, 1, Decimal("1.5"))]
    )
    loaded_df = warehouse.read("delivered/raw_order_items").select(
        "order_id", "unit_price", "discount_amt"
    )
    assert_rows_equal(loaded_df, [(None, Decimal("1.5"), 0)])
    quarantine_df = warehouse.read("quarantine/delivered_raw_order_items").select(
        "file_name", "line_text", "reason"
    )
    assert_rows_equal(quarantine_df, [("a.csv", *entry) for entry in rejected.items()])


def test_quarantining_user_cascades_to_dependent_rows(
    spark, tmp_path, tidy_dir, warehouse_dir
):
    tables = tidy.build_marketplace_tables()
    tables["raw_users"][1] = (*tables["raw_users"][1][:-1], 2)
    tables["raw_orders"] += [tables["raw_orders"][0]] * 2
    warehouse = Warehouse(spark, warehouse_dir)

    validate_and_quarantine_sources(
        spark, write_sources(tmp_path, tables), warehouse_dir
    )

    orphaned_rows = [(order_id, "reference", 1) for order_id in (1, 11, 16, 26)]
    columns = ("order_id", "outcome", "row_count")
    assert_rows_equal(
        warehouse.read("quarantine/raw_users").select("user_id", "outcome"),
        [(1, "check")],
    )
    assert_rows_equal(
        warehouse.read("quarantine/raw_orders").select(*columns),
        [*orphaned_rows, (1, "repeat", 2)],
    )
    assert_rows_equal(
        warehouse.read("quarantine/raw_transactions").select(*columns), orphaned_rows
    )
    assert_rows_equal(
        warehouse.read("accepted/raw_orders"),
        [row for row in tables["raw_orders"] if row[1] != 1],
    )

    outcomes_df = validate_and_quarantine_sources(spark, tidy_dir, warehouse_dir)
    assert_rows_equal(
        outcomes_df,
        [
            (name, "accepted", len(rows))
            for name, rows in tidy.build_marketplace_tables().items()
        ],
    )
