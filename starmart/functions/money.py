"""Exact decimal arithmetic for monetary amounts. Only ratios use floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column, fill_null

MONEY_TYPE = "decimal(18,2)"
CENT = Decimal("0.01")


def to_money(amount: ColumnOrName) -> Column:
    """Cast to ``MONEY_TYPE``, rounding to the nearest cent with ties away from zero."""
    return as_column(amount).cast(MONEY_TYPE)


def money_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply a quantity by a price, or an amount by a rate, and round to the nearest cent."""
    return to_money(as_column(left) * as_column(right))


def money_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    return to_money(as_column(left) - as_column(right))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none.

    Summing integer cents is still exact, has a wider range than ``MONEY_TYPE``, and avoids the
    arbitrary-precision buffer that makes Spark's decimal sums slow.
    """
    return to_money(F.sum((as_column(amount) * 100).cast("bigint")) * CENT)


def money_sum_sql(amount: str) -> str:
    """Return ``money_sum`` as a SQL expression, for aggregates stored with a table."""
    return f"CAST(sum(bigint({amount} * 100)) * {CENT} AS {MONEY_TYPE})"


def money_sum_or_zero(
    amount: ColumnOrName, where: ColumnOrName | None = None
) -> Column:
    """Sum the non-null amounts in rows matching ``where``, returning 0 if there are none."""
    if where is not None:
        amount = F.when(as_column(where), as_column(amount))
    return fill_null(money_sum(amount), 0)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """A floating-point quotient, null on a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
