"""Warehouse layout and multi-table transactions."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.session import map_concurrently, new_scratch_path
from starmart.sources.files import Location
from starmart.sources.store import MissingTableError, Table, Version

# Keys in these zones must be consistent across tables, so a single commit file records all table versions.
ATOMIC_ZONES = ("conformed", "sales_star")


@dataclasses.dataclass(frozen=True)
class ZoneCommit:
    """A commit recording the version of every table in an atomic zone."""

    commits: Location
    number: int
    versions: Mapping[str, Version]

    @classmethod
    def latest(cls, commits: Location) -> ZoneCommit:
        commit = commits.last_matching("*.json")
        content = (
            json.loads(commit.read_text()) if commit else {"number": 0, "tables": {}}
        )
        return cls(
            commits,
            content["number"],
            {name: Version(**fields) for name, fields in content["tables"].items()},
        )

    def publish(self, new_versions: Mapping[str, Version]) -> ZoneCommit:
        """Write the next zone commit. Fails if a concurrent writer has committed first."""
        commit = ZoneCommit(
            self.commits, self.number + 1, {**self.versions, **new_versions}
        )
        tables = {
            name: dataclasses.asdict(version)
            for name, version in commit.versions.items()
        }
        self.commits.add_file(
            f"{commit.number:010d}.json",
            json.dumps({"number": commit.number, "tables": tables}),
        )
        return commit


class Warehouse:
    """A folder of tables, divided into zones such as ``raw``, ``layered`` and ``quarantine``.

    If no folder is given, a new, empty scratch path in the cluster's shared folder is used.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, is_joint: bool = False
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self.is_joint = is_joint

    def zone(self, name: str) -> Warehouse:
        return Warehouse(
            self.spark, f"{self.folder}/{name}", is_joint=name in ATOMIC_ZONES
        )

    def release(self) -> ZoneCommit | None:
        """Return the latest zone commit, or None if this is not an atomic zone."""
        return (
            ZoneCommit.latest(Location(self.spark, f"{self.folder}/_commits"))
            if self.is_joint
            else None
        )

    def table(self, name: str) -> Table:
        zone, _, table_name = name.partition("/")
        if table_name:
            return self.zone(zone).table(table_name)
        return (
            _AtomicZoneTable(self, name)
            if self.is_joint
            else Table(self.spark, f"{self.folder}/{name}")
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table and return it as read back from storage."""
        table = self.table(name)
        version = table.stage(df, partition_by)
        table.publish(version)
        return table.read(version)

    def table_names(self) -> list[str]:
        """List the published tables as ``zone/name``."""
        root = Location(self.spark, self.folder)
        names = (
            f"{zone}/{name}" for zone in root.names() for name in (root / zone).names()
        )
        return [name for name in names if self.table(name).exists()]


class _AtomicZoneTable(Table):
    """A table whose versions are tracked in its zone's commit log."""

    def __init__(self, zone: Warehouse, name: str) -> None:
        super().__init__(zone.spark, f"{zone.folder}/{name}")
        self._zone, self._name = zone, name

    def current(self) -> Version | None:
        return self._zone.release().versions.get(self._name)

    def _commit(self, version: Version) -> None:
        commit = self._zone.release()
        if (
            self._name in commit.versions
            and commit.versions[self._name].number >= version.number
        ):
            raise FileExistsError(f"{self.path} was changed by another writer")
        commit.publish({self._name: version})


class ZoneTransaction:
    """A run's view of a zone, with its staged versions overlaid on the published tables.

    Downstream tables can be built from staged ones, and a run that fails before ``publish`` leaves
    the published tables unchanged. An atomic zone's commit is resolved once, so all its tables are
    read from one snapshot and published in one commit.
    """

    def __init__(self, zone: Warehouse) -> None:
        self.zone = zone
        self._release = zone.release()
        self._staged: dict[str, Version] = {}
        self._opened: dict[str, DataFrame] = {}

    def version(self, name: str) -> Version:
        version = self._staged.get(name)
        if version is None:
            version = (
                self._release.versions.get(name)
                if self._release
                else self.zone.table(name).current()
            )
        if version is None:
            raise MissingTableError(
                f"no table has been published at {self.zone.folder}/{name}"
            )
        return version

    def read(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.zone.table(name).read(self.version(name))
        return self._opened[name]

    def read_at_least(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, or the whole table if it is unpartitioned."""
        version = self.version(name)
        return self.zone.table(name).read(
            version.only(partitions) if version.partition_by else version
        )

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        self.add(name, self.zone.table(name).stage(df, partition_by))

    def add(self, name: str, version: Version) -> None:
        """Register a version that was staged directly on the table."""
        self._staged[name] = version
        self._opened.pop(name, None)

    def discard(self, name: str) -> None:
        """Roll a staged table back to its published version."""
        del self._staged[name]
        self._opened.pop(name, None)

    def publish(self, *names: str) -> None:
        """Publish the named staged tables, or all of them by default. Only commit files are written."""
        versions = {
            name: self._staged.pop(name) for name in names or list(self._staged)
        }
        if self._release:
            self._release = self._release.publish(versions)
        else:
            map_concurrently(
                self.zone.spark,
                lambda name: self.zone.table(name).publish(versions[name]),
                versions,
            )
