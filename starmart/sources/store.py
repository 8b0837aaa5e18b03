"""Warehouse tables stored as Parquet folders, with a small commit file listing the current ones.

Overwriting Parquet in place exposes partial writes to readers and loses the old table if the job
fails. Here every write goes to a new folder and becomes visible atomically with its commit file::

    <table>/data/write=<id>/part-*.parquet
    <table>/_commits/<number>.json

A commit can include a marker (``mark``), such as a batch ID or delivery date. Data and marker are
committed together, so an incremental job can restart without skipping or reprocessing an input.
A table supports one writer at a time, and older folders are retained for in-flight readers.

A table can be partitioned by a column or a SQL expression, in which case a change rewrites only
the affected partitions. The ``HIDDEN_PARTITION`` column is never exposed to readers.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.columns import named_sql_exprs
from starmart.operators.frames import create_literal_df
from starmart.operators.ranking import top_one_per_group
from starmart.sources.files import Location

CommitMarker = int | str | Sequence[str] | Mapping[str, int]
Transform = Callable[[DataFrame], DataFrame]

# At most this many upserts are merged on read; the next one triggers compaction.
MAX_PENDING_UPSERTS = 16

HIDDEN_PARTITION = "table_partition"

_CHANGE_NO_COLUMN = "_change_no"
# The commit file already signals a complete write, so no _SUCCESS file is needed.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Snappy only compresses repeated sequences, leaving hashed keys at twice the necessary size.
_CODEC = "zstd"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a required table has not been delivered or built."""


@dataclasses.dataclass(frozen=True)
class Version:
    """Table version metadata, as stored in a commit file.

    Attributes:
        number: Version number, starting at 1.
        schema: The table schema, in Spark's JSON format.
        folders: The Parquet data folders, relative to ``data``.
        partition_by: The partition column or expression, if any.
        mark: Commit marker identifying the input processed so far.
        upserts: Folders of changed rows that are not yet compacted into ``folders``.
        key: The merge key columns for upserts.
        combine: SQL aggregates that merge rows with the same key. If omitted, the latest row is kept.
    """

    number: int
    schema: Mapping[str, object]
    folders: Sequence[str]
    partition_by: str | None = None
    mark: CommitMarker | None = None
    upserts: Sequence[str] = ()
    key: Sequence[str] = ()
    combine: Mapping[str, str] | None = None

    def followed_by(self, **changes: object) -> Version:
        """Return the next version. Publishing it fails if a concurrent writer commits first."""
        return dataclasses.replace(self, number=self.number + 1, **changes)

    @property
    def partitions(self) -> list[str]:
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def only(self, partitions: Collection[str]) -> Version:
        """Return this version pruned to ``partitions``, avoiding file listing for the others."""
        folders = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]
        return dataclasses.replace(self, folders=folders)


class Table:
    """A versioned Parquet table with atomic commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._commits = Location(spark, f"{path}/_commits")
        self._data = f"{path}/data"

    def current(self) -> Version | None:
        commit = self._commits.last_matching("*.json")
        return Version(**json.loads(commit.read_text())) if commit else None

    def exists(self) -> bool:
        return self.current() is not None

    def mark(self) -> CommitMarker | None:
        version = self.current()
        return version.mark if version else None

    def has_applied(self, mark: int | str) -> bool:
        """Return whether the input with this marker, or a later one, has been committed."""
        last_mark = self.mark()
        return last_mark is not None and mark <= last_mark

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the published table, or the given staged ``version``."""
        version = version or self.current()
        if version is None:
            raise MissingTableError(f"no table has been published at {self.path}")
        return self._rows(version).drop(HIDDEN_PARTITION)

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> Version:
        """Write a full replacement of the table without publishing it."""
        version = self._successor(rows.schema)
        return dataclasses.replace(
            version, folders=self._write(rows, partition_by), partition_by=partition_by
        )

    def stage_passing(
        self, rows: DataFrame, condition: Column, columns: Sequence[str]
    ) -> tuple[Version, DataFrame]:
        """Stage ``columns`` of the rows matching ``condition``; return the version and the rejected rows.

        ``rows`` is computed once: a single partitioned write separates valid and rejected rows.
        """
        version = self._successor(rows.select(*columns).schema)
        write_dir = self._new_folder()
        flagged_df = rows.withColumn("passes", condition.eqNullSafe(True))
        flagged_df.write.partitionBy("passes").parquet(
            f"{self._data}/{write_dir}", compression=_CODEC
        )
        folders = self._subfolders(write_dir)
        valid_folders = [
            folder for folder in folders if _parse_partition_value(folder) == "true"
        ]
        rejected_folders = [folder for folder in folders if folder not in valid_folders]
        return dataclasses.replace(version, folders=valid_folders), self._scan(
            rejected_folders, rows.schema
        )

    def publish(self, version: Version, mark: CommitMarker | None = None) -> None:
        """Commit a staged version. Fails if another version was published since it was staged."""
        self._commit(
            version if mark is None else dataclasses.replace(version, mark=mark)
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        mark: CommitMarker | None = None,
    ) -> None:
        """Create the table, or overwrite its data and commit marker."""
        self.publish(self.stage(rows, partition_by), mark)

    def append(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        mark: CommitMarker | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append rows, creating the table if needed. Existing files are not read or rewritten.

        Existing rows in the ``replacing`` partitions are removed in the same commit.
        """
        version = self.current()
        if version is None:
            self.replace(rows, partition_by, mark)
        else:
            self.publish(
                self._exchanged(self._merged(version), replacing, rows).followed_by(),
                mark,
            )

    def rewrite(self, transform: Transform, affected: Transform) -> None:
        """Overwrite only the partitions containing ``affected(rows)`` with ``transform(rows)``.

        If no row is affected, nothing is written.
        """
        version = self.current()
        if version is None:
            raise MissingTableError(f"no table has been published at {self.path}")
        if version.upserts and affected(self._rows(version)).isEmpty():
            return
        version = self._merged(version)
        if partitions := self._partitions_with(version, affected):
            self.publish(
                self._exchanged(
                    version, partitions, transform(self._rows(version.only(partitions)))
                ).followed_by()
            )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        combine: Mapping[str, str] | None = None,
        partition_by: str | None = None,
        mark: CommitMarker | None = None,
    ) -> None:
        """Insert or update by a non-null ``key``. The cost scales with ``rows``, not the table size.

        By default ``rows`` has one row per key, which replaces the existing one. Alternatively,
        ``combine`` maps every non-key column to a SQL aggregate over a key's existing and new rows,
        such as ``sum(units)`` for a running total.
        """
        self.publish(self.stage_upsert(rows, key, combine, partition_by), mark)

    def stage_upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        combine: Mapping[str, str] | None = None,
        partition_by: str | None = None,
    ) -> Version:
        """Write an ``upsert`` without publishing it."""
        if combine:
            rows = rows.groupBy(*key).agg(*named_sql_exprs(combine))
        version = self.current()
        if version is None:
            return self.stage(rows, partition_by)
        same_merge_rule = list(version.key) == list(key) and version.combine == combine
        if len(version.upserts) >= MAX_PENDING_UPSERTS or not same_merge_rule:
            version = self._merged(version)
        new_folders = self._write(
            _align_to_schema(rows, version).withColumn(
                _CHANGE_NO_COLUMN, F.lit(version.number)
            )
        )
        return version.followed_by(
            upserts=[*version.upserts, *new_folders], key=key, combine=combine
        )

    def compact(self) -> Version | None:
        """Merge pending upserts into the base files and return the current version."""
        version = self.current()
        if version is not None and version.upserts:
            version = self._merged(version).followed_by()
            self.publish(version)
        return version

    def used_folders(self) -> list[str]:
        """List the Parquet folders referenced by the current version."""
        version = self.current()
        folders = [*version.folders, *version.upserts] if version else []
        return [f"{self._data}/{folder}" for folder in folders]

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference: superseded, rejected or interrupted writes."""
        active_folders = self.used_folders()
        write_dirs = (
            f"{self._data}/{name}" for name in Location(self.spark, self._data).names()
        )
        return [
            path
            for path in write_dirs
            if not any(folder.startswith(path) for folder in active_folders)
        ]

    def size_in_bytes(self) -> int:
        return sum(
            Location(self.spark, folder).size_in_bytes()
            for folder in self.used_folders()
        )

    def _commit(self, version: Version) -> None:
        self._commits.add_file(
            f"{version.number:010d}.json", json.dumps(dataclasses.asdict(version))
        )

    def _rows(self, version: Version) -> DataFrame:
        rows = self._scan(
            version.folders, StructType.fromJson(version.schema), version.partition_by
        )
        return self._with_upserts(rows, version) if version.upserts else rows

    def _partitions_with(
        self, version: Version, row_filter: Transform
    ) -> Collection[str]:
        """Return the partitions containing ``row_filter(rows)``. If unpartitioned, return all folders or none."""
        rows = row_filter(self._rows(version))
        if version.partition_by is None:
            return () if rows.isEmpty() else version.partitions
        return get_partition_values(rows, version.partition_by)

    def _exchanged(
        self, version: Version, partitions: Collection[str], rows: DataFrame
    ) -> Version:
        """Write ``rows`` and return ``version`` with them added and the old data in ``partitions`` removed."""
        retained_folders = [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) not in partitions
        ]
        return dataclasses.replace(
            version,
            folders=[
                *retained_folders,
                *self._write(_align_to_schema(rows, version), version.partition_by),
            ],
        )

    def _merged(self, version: Version) -> Version:
        """Compact pending upserts, rewriting only the partitions that contain a changed key."""
        if not version.upserts:
            return version
        base = dataclasses.replace(version, upserts=())
        changes_df = self._changes(version)
        affected_partitions = self._partitions_with(
            base, lambda rows: rows.join(changes_df, list(version.key), "left_semi")
        )
        return self._exchanged(
            base, affected_partitions, self._rows(version.only(affected_partitions))
        )

    def _successor(self, schema: StructType) -> Version:
        """Return an empty next version, numbered before the write so that concurrent commits are detected."""
        version = self.current()
        return Version(
            version.number + 1 if version else 1,
            schema.toNullable().jsonValue(),
            folders=(),
        )

    def _new_folder(self) -> str:
        return f"write=w{uuid.uuid4().hex}"

    def _subfolders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in Location(self.spark, f"{self._data}/{write_dir}").names()
        ]

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> list[str]:
        write_dir = self._new_folder()
        if partition_by is None:
            rows.write.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(
                f"{self._data}/{write_dir}", compression=_CODEC
            )
            return [write_dir]
        # A boolean column has only two partitions and a hidden column few, so a shuffle is not worthwhile.
        is_low_cardinality = (
            partition_by == HIDDEN_PARTITION
            or dict(rows.dtypes).get(partition_by) == "boolean"
        )
        if partition_by not in rows.columns:
            rows = rows.withColumn(HIDDEN_PARTITION, F.expr(partition_by))
            partition_by = HIDDEN_PARTITION
        if not is_low_cardinality:
            # Rebalance to avoid small files and to spread large partitions across many tasks.
            rows = rows.hint("rebalance", partition_by)
        rows.write.options(**_NO_SUCCESS_FILE_OPTIONS).partitionBy(
            partition_by
        ).parquet(f"{self._data}/{write_dir}", compression=_CODEC)
        return self._subfolders(write_dir)

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType,
        partition_by: str | None = None,
    ) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = [f"{self._data}/{folder}" for folder in folders]
        if partition_by not in schema.names:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._data).parquet(*paths).select(*schema.names)
        )

    def _changes(self, version: Version) -> DataFrame:
        return self._scan(
            version.upserts,
            StructType.fromJson(version.schema).add(_CHANGE_NO_COLUMN, "integer"),
        )

    def _with_upserts(self, rows: DataFrame, version: Version) -> DataFrame:
        """Merge pending upserts on read. Only changed keys are grouped; other rows pass through unchanged."""
        key = list(version.key)
        changes_df = self._changes(version)
        if version.combine:
            unioned_df = rows.join(changes_df, key, "left_semi").unionByName(
                changes_df.drop(_CHANGE_NO_COLUMN)
            )
            merged_df = unioned_df.groupBy(*key).agg(*named_sql_exprs(version.combine))
        else:
            merged_df = top_one_per_group(changes_df, key, [_CHANGE_NO_COLUMN])
        return merged_df.select(*rows.columns).unionByName(
            rows.join(changes_df, key, "left_anti")
        )


def weekly_partition_expr(time_col: str) -> str:
    """Return a ``partition_by`` expression for the week of a date or timestamp column."""
    return f"trunc(date({time_col}), 'week')"


def get_partition_values(rows: DataFrame, partition_by: str) -> set[str]:
    """Return the distinct partition values of ``rows``."""
    value_expr = f"coalesce(nullif(string({partition_by}), ''), '{_NULL_PARTITION}')"
    return {row[0] for row in rows.selectExpr(value_expr).distinct().collect()}


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _align_to_schema(rows: DataFrame, version: Version) -> DataFrame:
    """Align ``rows`` to the table's column order and types. Raise on mismatched columns or incompatible types."""
    schema = StructType.fromJson(version.schema)
    if rows.schema.simpleString() != schema.simpleString() and set(rows.columns) == set(
        schema.names
    ):
        rows = create_literal_df(rows.sparkSession, [], schema).unionByName(rows)
    if rows.schema.simpleString() != schema.simpleString():
        raise ValueError(
            f"the table's columns {schema.simpleString()} cannot hold {rows.schema.simpleString()}"
        )
    return rows
