"""Data quality check types. A check passes when it has no violations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import quoted
from starmart.operators.joins import select_distinct_keys

# Loads a table by name, e.g. ``LayeredStar.table`` or a dictionary's ``__getitem__``.
TableLoader = Callable[[str], DataFrame]

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check(ABC):
    """A rule on one ``column`` of a ``table``, or on a comma-separated list of columns.

    Only a failure at ``ERROR`` severity blocks a run. ``copied_from`` names a table with the
    same rows and the same values in that column, so the check only needs to run on one of them.
    """

    table: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)
    copied_from: str | None = field(default=None, kw_only=True)

    kind: ClassVar[str] = "generic"
    check_type: ClassVar[str]

    @property
    def name(self) -> str:
        return ".".join(
            part for part in (self.table, self.column, self.check_type) if part
        )

    @property
    def columns(self) -> list[str]:
        return self.column.split(",")

    def as_warning(self) -> Check:
        return replace(self, severity=WARN)

    @abstractmethod
    def violations(self, load_table: TableLoader) -> DataFrame:
        """Return one row per violation."""


class RowCheck(Check):
    """Reports one violation per row matching a condition. All of a table's row checks can share one scan."""

    @property
    @abstractmethod
    def broken_when(self) -> str:
        """The SQL predicate that matches violating rows."""

    def violations(self, load_table: TableLoader) -> DataFrame:
        return load_table(self.table).filter(self.broken_when)


class NotNull(RowCheck):
    check_type = "not_null"

    @property
    def broken_when(self) -> str:
        return f"{quoted(self.column)} IS NULL"


class PositiveValue(RowCheck):
    check_type = "positive_value"

    @property
    def broken_when(self) -> str:
        return f"{quoted(self.column)} IS NULL OR {quoted(self.column)} <= 0"


class BinaryFlag(RowCheck):
    """Every non-null value must be 0 or 1."""

    check_type = "flag"

    @property
    def broken_when(self) -> str:
        return f"{quoted(self.column)} NOT IN (0, 1)"


@dataclass(frozen=True)
class Satisfies(RowCheck):
    """A SQL ``rule`` that must hold. As in a CHECK constraint, a null result passes."""

    rule: str

    check_type = "check"

    @property
    def broken_when(self) -> str:
        return f"NOT ({self.rule})"


class ValueCheck(Check):
    """Reports one violation per invalid value, regardless of its row count (``n_records``)."""

    def _records_per_value(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.columns).agg(F.expr("count(*) AS n_records"))


class Unique(ValueCheck):
    """Non-null values must be unique."""

    check_type = "unique"

    def violations(self, load_table: TableLoader) -> DataFrame:
        return self._records_per_value(
            load_table(self.table).dropna(subset=self.columns)
        ).filter("n_records > 1")


class PrimaryKey(Unique):
    check_type = "primary_key"


class UniqueCombination(ValueCheck):
    """The combination of columns must be unique. Nulls are treated as equal."""

    check_type = "unique_combination"

    def violations(self, load_table: TableLoader) -> DataFrame:
        return self._records_per_value(load_table(self.table)).filter("n_records > 1")


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Every non-null value must be in ``values``."""

    values: tuple[object, ...]

    check_type = "accepted_values"

    def violations(self, load_table: TableLoader) -> DataFrame:
        return self._records_per_value(
            load_table(self.table).filter(~F.col(self.column).isin(*self.values))
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Reports each row whose non-null foreign key is missing from the parent. ``parent_column`` defaults to ``column``."""

    parent: str
    parent_column: str | None = None

    check_type = "relationships"

    def parent_keys(self, load_table: TableLoader) -> DataFrame:
        return (
            load_table(self.parent)
            .select(self.parent_column or self.column)
            .toDF(self.column)
        )

    def violations(self, load_table: TableLoader) -> DataFrame:
        child_df = load_table(self.table).filter(F.isnotnull(self.column))
        return child_df.join(
            select_distinct_keys(self.parent_keys(load_table), self.column),
            self.column,
            "left_anti",
        )


@dataclass(frozen=True)
class Assertion(Check):
    """A check with a custom query, for issues that column-level checks cannot detect."""

    title: str
    query: Callable[[TableLoader], DataFrame]

    kind = "singular"

    @property
    def check_type(self) -> str:
        return self.title

    def violations(self, load_table: TableLoader) -> DataFrame:
        return self.query(load_table)


@dataclass(frozen=True)
class RowAssertion(Assertion):
    """An assertion that can be batched with the row checks by counting the rows matching ``condition``.

    Each matching row is a violation. With ``max_share``, there is one violation if they exceed that share of all rows.
    """

    condition: Callable[[], Column]
    max_share: float | None = None


def unique_not_null_checks(
    table: str, *columns: str, copied_from: str | None = None
) -> list[Check]:
    """Return a ``Unique`` and a ``NotNull`` check for each of ``columns``."""
    return [
        check_cls(table, column, copied_from=copied_from)
        for column in columns
        for check_cls in (Unique, NotNull)
    ]
