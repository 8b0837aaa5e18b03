"""Bucket numeric values into labelled ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Bucket labels with ascending, exclusive upper bounds, plus a default label."""

    below: Mapping[str, int]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*self.below, self.otherwise)

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the first bucket whose upper bound exceeds ``value``. Nulls get the default label."""
        value = as_column(value)
        (first_label, first_bound), *remaining_bands = self.below.items()
        label_expr = F.when(value < first_bound, first_label)
        for label, bound in remaining_bands:
            label_expr = label_expr.when(value < bound, label)
        return label_expr.otherwise(self.otherwise)


# Business-defined buckets for list price, days since signup and hour of day.
PRICE_TIERS = Bands({"budget": 25, "mid": 80}, otherwise="premium")
TENURE_BUCKETS = Bands({"new": 90, "3-12m": 365}, otherwise="1y+")
DAYPARTS = Bands(
    {"overnight": 6, "morning": 11, "lunch": 14, "afternoon": 18, "evening": 23},
    otherwise="late",
)
