"""Base class for the two star schemas, providing table lookup by name and warehouse writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.staging import Staging
from starmart.session import map_concurrently
from starmart.settings import DEFAULTS, Settings
from starmart.sources.store import HIDDEN_PARTITION
from starmart.sources.warehouse import ZoneTransaction, Warehouse


class Star(ABC):
    """A star schema backed by a source directory.

    If ``warehouse_dir`` is given, tables are read from that warehouse. Otherwise they are derived
    from the sources on demand, so any report can also run before a warehouse exists.
    """

    zone_name: ClassVar[str]
    single_table_zone: ClassVar[str]

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.staging = Staging(spark, source_dir)
        self.stored = (
            ZoneTransaction(Warehouse(spark, warehouse_dir).zone(self.zone_name))
            if warehouse_dir
            else None
        )
        self._derived: dict[str, DataFrame] = {}

    @abstractmethod
    def definitions(self) -> Mapping[str, Callable[[], DataFrame]]:
        """Map each table name to a function that builds the table from its upstream layers.

        Fact tables also include their month as a hidden partition column.
        """

    def define(self, name: str) -> DataFrame:
        return self.definitions()[name]().drop(HIDDEN_PARTITION)

    def table(self, name: str) -> DataFrame:
        """Return a star schema table, staging view or source table by name."""
        if name not in self.definitions():
            return self.staging.table(name)
        if self.stored is not None:
            return self.stored.read(name)
        if name not in self._derived:
            self._derived[name] = self.define(name)
        return self._derived[name]

    def stage(self, *names: str) -> None:
        """Write independent tables concurrently. They are visible only to this instance until published."""
        map_concurrently(
            self.spark,
            lambda name: self.stored.stage(name, *self._as_stored(name)),
            names,
        )

    def store(self, name: str, warehouse_dir: str | None) -> DataFrame:
        """Create or replace one table in a warehouse, then read it back and return it."""
        return (
            Warehouse(self.spark, warehouse_dir)
            .zone(self.single_table_zone)
            .store(name, *self._as_stored(name))
        )

    def _as_stored(self, name: str) -> tuple[DataFrame, str | None]:
        df = self.definitions()[name]()
        return df, HIDDEN_PARTITION if HIDDEN_PARTITION in df.columns else None
