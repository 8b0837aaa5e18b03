"""Load delivered files into typed tables and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.functions.money import money_sum_or_zero
from starmart.operators.frames import add_label_columns, union_all
from starmart.session import map_concurrently
from starmart.sources.deliveries import ORIGIN, QUARANTINE_COLUMNS, parse_records
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.warehouse import Warehouse

# A table's control total sums whichever of these columns it has.
_MONEY_COLUMNS = ("list_price", "unit_price", "amount")
_COUNT_COLUMNS = ("loaded_rows", "rejected_rows", "null_cells", "defaulted_cells")


def load_typed_tables(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``delivered/<table>`` and ``quarantine/delivered_<table>`` for each table in ``lines``.

    Returns control totals per file, computed from the stored data. The load is idempotent:
    reloading the same files produces the same rows.
    """
    table_names = [
        row.table_name for row in lines.select("table_name").distinct().collect()
    ]
    undeclared = sorted(set(table_names) - set(RAW_TABLES))
    if undeclared:
        raise ValueError(
            f"files were delivered for undeclared tables: {', '.join(undeclared)}"
        )

    table_metrics = map_concurrently(
        warehouse.spark, lambda name: _load_table(lines, name, warehouse), table_names
    )
    zero_exprs = (f"0 AS {name}" for name in (*_COUNT_COLUMNS, "money"))
    all_files = lines.filter("line_no = 1").selectExpr(
        "file_name", "table_name", *zero_exprs
    )
    return (
        union_all([all_files, *table_metrics], fill_missing=True)
        .groupBy("file_name", "table_name")
        .agg(
            *sql_exprs(*(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)),
            money_sum_or_zero("money").alias("money_total"),
        )
    )


def _load_table(lines: DataFrame, name: str, warehouse: Warehouse) -> DataFrame:
    """Write one table and its quarantined records, and return per-record metrics for the control totals."""
    columns = list(RAW_TABLES[name].exported)
    records = parse_records(lines.filter(F.col("table_name") == name), RAW_TABLES[name])
    records = records.withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )

    table = warehouse.zone("delivered").table(name)
    version, rejected = table.stage_passing(
        records, F.isnull("reason"), [*columns, *ORIGIN, "defaulted_cells"]
    )
    quarantined = warehouse.zone("quarantine").store(
        f"delivered_{name}", rejected.select(*QUARANTINE_COLUMNS)
    )
    table.publish(version)

    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in columns)
    money_exprs = [
        f"{column} AS money" for column in _MONEY_COLUMNS if column in columns
    ]
    loaded = table.read(version).selectExpr(
        "file_name",
        "1 AS loaded_rows",
        f"{null_count_expr} AS null_cells",
        "defaulted_cells",
        *money_exprs,
    )
    metrics = union_all(
        [loaded, quarantined.selectExpr("file_name", "1 AS rejected_rows")],
        fill_missing=True,
    )
    return add_label_columns(metrics, table_name=name)
