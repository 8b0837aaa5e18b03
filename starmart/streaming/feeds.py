"""Read a source table as a stream, using its declared schema and bounded micro-batches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from starmart.session import configured
from starmart.sources.files import Location
from starmart.sources.reader import Sources
from starmart.sources.store import Table
from starmart.sources.warehouse import Warehouse

MAX_FILES_PER_BATCH = 2_000

# Spark ignores files much older than the newest it has seen. Use a high limit so that none are skipped.
_MAX_FILE_AGE = "36500d"


class Feed(Protocol):
    def open(self, sources: Sources, name: str, warehouse: Warehouse) -> DataFrame:
        """Return the source table ``name`` as a streaming DataFrame."""


@dataclass(frozen=True)
class FollowFeed:
    """Stream a source folder in place. Each run reads the Parquet files added since the previous run."""

    files_per_batch: int = MAX_FILES_PER_BATCH

    def open(self, sources: Sources, name: str, warehouse: Warehouse) -> DataFrame:
        folder = sources.locate(name)
        if not _is_plain_folder(folder):
            raise ValueError(
                f"{name} can be followed only as a plain folder of Parquet files"
            )
        return _read_file_stream(sources, name, folder.path, self.files_per_batch)


@dataclass(frozen=True)
class ReplayFeed:
    """Replay any source table in roughly ``batches`` micro-batches. Later runs read only new data.

    A folder, partitioned or not, is streamed in place. Spark cannot stream a single file or a
    versioned table, so their new rows are first appended to a staging table in the warehouse. A row
    may be staged twice, which is safe because every stream deduplicates its input.
    """

    batches: int = 3

    def open(self, sources: Sources, name: str, warehouse: Warehouse) -> DataFrame:
        location = sources.locate(name)
        staging_table = warehouse.zone("replay").table(name)
        if not _is_plain_folder(location):
            path, num_files = self._fill(staging_table, sources, name)
        elif staging_table.exists():
            raise ValueError(
                f"{name} has become a plain folder since it was last streamed into this warehouse"
            )
        else:
            path = location.path
            num_files = location.file_count()
        return _read_file_stream(
            sources,
            name,
            path,
            min(max(round(num_files / self.batches), 1), MAX_FILES_PER_BATCH),
        )

    def _fill(
        self, staging_table: Table, sources: Sources, name: str
    ) -> tuple[str, int]:
        """Append new rows to the staging table; return a glob of its folders and the latest one's data file count."""
        df, source_parts = sources.read_new(name, seen=staging_table.mark() or ())
        if df is None and not staging_table.exists():
            df = sources.read(name)
        if df is not None:
            rows_per_file = max(math.ceil(df.count() / self.batches), 1)
            with configured(
                sources.spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
            ):
                staging_table.append(df, mark=source_parts)
        latest_folder = staging_table.used_folders()[-1]
        return f"{latest_folder.rpartition('/')[0]}/*", len(
            Location(sources.spark, latest_folder).names()
        )


def _is_plain_folder(location: Location) -> bool:
    return location.is_folder() and not Table(location.spark, location.path).exists()


def _read_file_stream(
    sources: Sources, name: str, folder: str, files_per_batch: int
) -> DataFrame:
    reader = sources.spark.readStream.schema(sources.read(name).schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(folder)


REPLAY_FEED = ReplayFeed()
