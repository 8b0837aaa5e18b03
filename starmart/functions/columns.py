"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use as a SQL identifier."""
    return "`{}`".format(name.replace("`", "``"))


def fill_null(column: ColumnOrName, default: object) -> Column:
    """Replace nulls in ``column`` with the literal ``default``."""
    return F.coalesce(column, F.lit(default))


def sql_exprs(*exprs: str) -> list[Column]:
    """Parse SQL expressions into columns, for methods such as ``agg`` that have no ``selectExpr`` equivalent."""
    return [F.expr(expr) for expr in exprs]


def named_sql_exprs(exprs: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output name to SQL expression."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def translate(column: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Look up codes in a small literal map, returning ``default`` for unmapped or null codes."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return fill_null(F.try_element_at(lookup_map, as_column(column)), default)
