"""Jobs that load or validate source data. Without ``warehouse_dir`` they use a new, empty warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.ingest.raw_layer import export_raw_tables, load_raw_layer
from starmart.ingest.typed_load import load_typed_tables
from starmart.ingest.validation import count_outcomes, validate_sources
from starmart.operators.profile import profile_columns, count_table_rows
from starmart.session import new_intermediate_path
from starmart.sources.deliveries import read_delivered_files, write_delivered_files
from starmart.sources.reader import Sources
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.warehouse import Warehouse


def load_raw_sources(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the eight source tables to CSV, load them with inferred types, and profile the result.

    To load existing exports, use ``load_raw_layer`` or the ``load`` command.
    """
    csv_dir = new_intermediate_path(spark)
    export_raw_tables(Sources(spark, source_dir), csv_dir)
    profile = profile_columns(load_raw_layer(Warehouse(spark, warehouse_dir), csv_dir))
    return profile.selectExpr(
        "table_name",
        "column_name",
        "data_type AS inferred_type",
        "row_count",
        "null_count",
    )


def load_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each raw table for reconciliation with the source system."""
    sources = Sources(spark, source_dir)
    return count_table_rows({name: sources.read(name) for name in RAW_TABLES})


def load_typed_exports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the delivered lines to files, load them with declared schemas, and return control totals per file."""
    delivery_dir = new_intermediate_path(spark)
    write_delivered_files(Sources(spark, source_dir).read("export_lines"), delivery_dir)
    return load_typed_tables(
        read_delivered_files(spark, delivery_dir), Warehouse(spark, warehouse_dir)
    )


def validate_and_quarantine_sources(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each raw table's valid rows, quarantine the rest with the reason, and count the outcomes."""
    warehouse = Warehouse(spark, warehouse_dir)
    validate_sources(Sources(spark, source_dir), warehouse)
    return count_outcomes(warehouse)
