"""Read input tables and enforce their declared schemas."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starmart.session import warn_if_skew_options_missing
from starmart.sources.files import Location
from starmart.sources.schemas import SCHEMAS
from starmart.sources.store import MissingTableError, Table


class MissingColumnError(ValueError):
    """Raised when an input table is missing a column declared in its schema."""


class Sources:
    """Reader for the input tables in a directory.

    Each table is either a Parquet file or directory at ``<name>.parquet`` or ``<name>``, or a
    versioned ``Table``. A warehouse's ``raw`` and ``accepted`` zones are therefore valid sources too.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        warn_if_skew_options_missing(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table with exactly its declared columns and types."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def locate(self, name: str) -> Location:
        for candidate in (f"{name}.parquet", name):
            location = Location(self.spark, f"{self.folder}/{candidate}")
            if location.exists():
                return location
        raise MissingTableError(f"source table {name} is missing from {self.folder}")

    def read_new(
        self, name: str, seen: Collection[str]
    ) -> tuple[DataFrame | None, list[str]]:
        """Incrementally read a versioned table or single file, skipping the parts in ``seen``.

        Return the new rows (None if there are no new parts) and the identifiers of all current
        parts, to pass as ``seen`` on the next call. A rewritten part is read again in full.
        """
        location = self.locate(name)
        table = Table(self.spark, location.path)
        if (version := table.current()) is None:
            fingerprint = location.stamp()
            return None if fingerprint in seen else self.read(name), [fingerprint]
        folders, upserts = (
            sorted(set(parts).difference(seen))
            for parts in (version.folders, version.upserts)
        )
        df = table.read(dataclasses.replace(version, folders=folders, upserts=upserts))
        return _cast_to_declared_schema(df, name) if folders or upserts else None, [
            *version.folders,
            *version.upserts,
        ]

    def _open(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        location = self.locate(name)
        table = Table(self.spark, location.path)
        if table.exists():
            return _cast_to_declared_schema(table.read(), name)
        # Check a Parquet footer first, because Spark would silently fill missing declared columns with nulls.
        file_columns = location.parquet_columns()
        if file_columns is None or set(file_columns) >= set(schema.columns):
            return (
                self.spark.read.schema(schema.ddl)
                .parquet(location.path)
                .selectExpr(*schema.columns)
            )
        return _cast_to_declared_schema(self.spark.read.parquet(location.path), name)


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    declared_types = SCHEMAS[name].columns
    missing = [column for column in declared_types if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{name} lacks the declared column(s) {', '.join(missing)}"
        )
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in declared_types.items()
        )
    )
