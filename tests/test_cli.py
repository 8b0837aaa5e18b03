"""End-to-end CLI tests, from CSV ingestion to warehouse validation."""

import pyarrow.csv
import pytest

from starmart.analysis.adhoc import run_script
from starmart.catalog import JOBS
from starmart.cli import FAILED_CHECKS, OK, REFUSED, main
from starmart.maintenance.corrections import update_rows
from starmart.operators.mutations import Selection
from starmart.sources.warehouse import Warehouse
from tests import tidy
from tests.support import (
    build_arrow_table,
    assert_matches_specification,
    assert_rows_equal,
)


@pytest.mark.parametrize(
    "typing", [[], ["--declared-types"]], ids=["inferred", "declared"]
)
def test_csv_load_build_and_query_end_to_end(
    spark, tidy_dir, tmp_path, warehouse_dir, capsys, typing
):
    for name, rows in tidy.build_marketplace_tables().items():
        arrow_table = build_arrow_table(name, rows)
        arrow_table = arrow_table.select(
            [column for column in arrow_table.column_names if column != "landed_on"]
        )
        pyarrow.csv.write_csv(
            arrow_table, tmp_path / f"{name.removeprefix('raw_')}.csv"
        )
    path_args = ["--source", f"{warehouse_dir}/raw", "--warehouse", warehouse_dir]

    assert (
        main(
            [
                "load",
                "--csv",
                str(tmp_path),
                "--warehouse",
                warehouse_dir,
                "--rows",
                *typing,
            ]
        )
        == OK
    )
    assert "|raw_cart_items|60|" in capsys.readouterr().out.replace(" ", "")
    assert (
        main(["build", *path_args, "--select", "mart_merchant_daily", "--upstream"])
        == OK
    )
    assert (
        main(["run", "merchant_drop", *path_args, "--output", str(tmp_path / "answer")])
        == OK
    )
    assert_matches_specification(
        spark.read.parquet(str(tmp_path / "answer")), "merchant_drop", tidy_dir
    )


def test_check_validates_stored_tables_and_sets_exit_code(
    spark, tidy_dir, warehouse_dir, capsys
):
    path_args = ["--source", tidy_dir, "--warehouse", warehouse_dir]
    warehouse = Warehouse(spark, warehouse_dir)
    assert main(["build", *path_args]) == OK
    update_rows(
        warehouse.table("layered/mart_merchant_daily"), Selection(), {"net_revenue": 1}
    )

    assert main(["check", *path_args]) == FAILED_CHECKS
    assert (
        main(["violations", "fct_order_items.mart_agreement", *path_args])
        == FAILED_CHECKS
    )
    assert main(["check", *path_args, "--generic-only"]) == OK
    assert main(["check", *path_args, "--warn", "*.mart_agreement"]) == OK
    assert_rows_equal(
        warehouse.read("reports/check_suite").groupBy("status").count(),
        [("pass", 99), ("warn", 1)],
    )

    capsys.readouterr()
    assert main(["tables", "--warehouse", warehouse_dir]) == OK
    assert len(capsys.readouterr().out.splitlines()) == 13


@pytest.mark.parametrize("words", [["build-gated"], ["run", "build_gated_warehouse"]])
def test_failed_quality_gate_sets_exit_code(spark, tidy_dir, warehouse_dir, words):
    command = [*words, "--source", tidy_dir, "--warehouse", warehouse_dir]
    assert main([*command, "--set", "calendar_end=2026-06-20"]) == FAILED_CHECKS


@pytest.mark.parametrize(
    "name", ["check_sources", "check_source_reconciliation", "check_conversion_flag"]
)
def test_run_check_by_name_sets_exit_code(spark, tidy_dir, awkward_dir, name):
    assert [
        main(["run", name, "--source", source_dir])
        for source_dir in (tidy_dir, awkward_dir)
    ] == [OK, FAILED_CHECKS]


def test_check_reports_missing_source_table(spark, tmp_path, capsys):
    assert main(["run", "check_sources", "--source", str(tmp_path)]) == REFUSED
    assert "source table raw_users is missing" in capsys.readouterr().err


def test_build_all_runs_build_snapshot_and_checks(spark, awkward_dir, warehouse_dir):
    command = ["build-all", "--source", awkward_dir, "--warehouse", warehouse_dir]
    assert main([*command, "--date", "2026-06-29"]) == FAILED_CHECKS
    assert main([*command, "--date", "2026-06-28"]) == REFUSED
    assert (
        main(
            [
                "sql",
                "FROM merchants_snapshot JOIN dim_merchants USING (merchant_id)",
                *command[1:],
            ]
        )
        == OK
    )


def test_sql_and_metrics_commands_return_same_rows(
    spark, tidy_dir, tmp_path, warehouse_dir
):
    path_args = ["--source", tidy_dir, "--warehouse", warehouse_dir]
    script = """
        CREATE OR REPLACE TEMP VIEW paid AS SELECT * FROM v_sales_line WHERE is_paid = 1 AND user_id > 1;
        SELECT merchant_id, sum(units) FROM paid GROUP BY ALL;
    """
    metric_args = ["units", "--by", "merchant_id", "--where", "user_id > 1"]
    assert main(["build-conformed", *path_args]) == OK
    assert (
        main(
            [
                "sql",
                script,
                "--conformed",
                *path_args,
                "--output",
                str(tmp_path / "sql"),
            ]
        )
        == OK
    )
    assert (
        main(
            ["metrics", *metric_args, *path_args, "--output", str(tmp_path / "metrics")]
        )
        == OK
    )
    sql_rows = spark.read.parquet(str(tmp_path / "sql")).collect()
    assert len(sql_rows) == 3
    assert_rows_equal(spark.read.parquet(str(tmp_path / "metrics")), sql_rows)


def test_semicolons_in_quotes_and_comments_do_not_split_statements(spark):
    script = (
        "SELECT 0; -- it's; a note\nSELECT ';' AS `a;b`, /* ; */ 'x\\';' ; -- the end;"
    )
    assert_rows_equal(run_script(spark, script), [(";", "x';")])


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["metrics", "profit"], "unknown metric"),
        (["sql", "SELECT * FROM fct_returns"], "fct_returns"),
        (["run", "check_sources", "--follow"], "takes no feed"),
        (["run", "stream_land_payments", "--follow"], "plain folder of Parquet files"),
        (["run", "merchant_drop", "--set", "colour=red"], "no setting colour"),
    ],
)
def test_invalid_commands_fail_with_error_message(
    spark, tidy_dir, capsys, command, message
):
    assert main([*command, "--source", tidy_dir]) == REFUSED
    assert message in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == OK
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
