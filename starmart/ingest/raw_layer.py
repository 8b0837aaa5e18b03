"""Export the eight raw tables to CSV and load CSV exports into a warehouse's raw zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starmart.session import map_concurrently, spool
from starmart.sources.csv_files import (
    find_export,
    infer_types,
    read_csv_text,
    cast_columns,
    write_csv,
)
from starmart.sources.reader import Sources
from starmart.sources.schemas import RAW_TABLES, TIMESTAMP
from starmart.sources.warehouse import ZoneTransaction, Warehouse


def export_raw_tables(sources: Sources, csv_dir: str) -> None:
    """Write each table to its own directory as CSV with a header row."""
    map_concurrently(
        sources.spark,
        lambda name: write_csv(sources.read(name), f"{csv_dir}/{name}"),
        RAW_TABLES,
    )


def load_raw_layer(
    warehouse: Warehouse,
    csv_dir: str,
    use_declared_types: bool = False,
    landed_on: date | None = None,
    one_record_per_line: bool = False,
) -> dict[str, DataFrame]:
    """Create or replace the eight raw tables from their CSV exports, and return the stored tables.

    Types are inferred unless ``use_declared_types`` is set, which applies the declared columns and
    their defaults. If an export lacks ``landed_on``, it is filled from that argument (default: today).
    Nothing is published until all eight tables have been staged.

    Each export is parsed once. Set ``one_record_per_line`` if no value contains a line break, so
    that large files can be split across tasks.
    """
    spark = warehouse.spark
    transaction = ZoneTransaction(warehouse.zone("raw"))
    paths = {name: find_export(spark, csv_dir, name) for name in RAW_TABLES}
    audit_defaults = {"landed_on": landed_on or date.today()}

    def stage_table(name: str) -> None:
        schema = RAW_TABLES[name]
        text_df = read_csv_text(spark, paths[name], one_record_per_line)
        text_df = text_df if use_declared_types else spool(text_df)
        types = dict(schema.columns) if use_declared_types else infer_types(text_df)
        if "landed_on" in schema.columns:
            types.setdefault("landed_on", "date")
        partition_by = (
            schema.partition_by
            if types.get(schema.dated_by) in ("date", TIMESTAMP)
            else None
        )
        transaction.stage(
            name,
            cast_columns(text_df, types, {**schema.defaults, **audit_defaults}),
            partition_by,
        )

    map_concurrently(spark, stage_table, paths)
    transaction.publish()
    return {name: transaction.read(name) for name in paths}
