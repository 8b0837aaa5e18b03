"""UPDATE and DELETE as DataFrame transformations. As in SQL, a row does not match if its condition is null."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import flag_members, select_distinct_keys

_SELECTED_COLUMN = "_is_selected"


@dataclass(frozen=True)
class Selection:
    """A filter for rows that satisfy ``condition`` and whose key is in ``keys``. Both are optional.

    ``keys`` has a single column, named after the column it matches. It may be large and contain duplicates.
    """

    condition: Column | None = None
    keys: DataFrame | None = None

    def flag(self, df: DataFrame) -> DataFrame:
        predicate = (
            F.lit(True) if self.condition is None else self.condition.eqNullSafe(True)
        )
        if self.keys is None:
            return df.withColumn(_SELECTED_COLUMN, predicate)
        (key,) = self.keys.columns
        flagged = flag_members(
            df, select_distinct_keys(self.keys, key), key, _SELECTED_COLUMN
        )
        return flagged.withColumn(_SELECTED_COLUMN, F.col(_SELECTED_COLUMN) & predicate)

    def of(self, df: DataFrame) -> DataFrame:
        return self.flag(df).filter(_SELECTED_COLUMN).drop(_SELECTED_COLUMN)


def updated(
    df: DataFrame, selection: Selection, assignments: Mapping[str, object]
) -> DataFrame:
    """Return all rows, updating the selected ones with literals or expressions over their original values."""
    column_types = dict(df.dtypes)
    updated_columns = {
        name: F.when(
            F.col(_SELECTED_COLUMN), F.lit(value).cast(column_types[name])
        ).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return selection.flag(df).withColumns(updated_columns).drop(_SELECTED_COLUMN)


def without(df: DataFrame, selection: Selection) -> DataFrame:
    """Return the rows that do not match ``selection``."""
    return selection.flag(df).filter(f"NOT {_SELECTED_COLUMN}").drop(_SELECTED_COLUMN)
