"""Look up a micro-batch's keys in a large static table without a full scan per batch."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from starmart.operators.joins import named_by
from starmart.sources.store import Table, Version, get_partition_values
from starmart.sources.warehouse import Warehouse

ROWS_PER_RANGE = 5_000_000

_RANGE_COLUMN = "key_range"


class RangeLookup:
    """A lookup table of distinct ``rows``, range-partitioned by a numeric ``key``.

    IDs are issued sequentially, so a batch spans few ranges. Range bounds are quantiles, which
    handles any ID distribution. The table is written once per run, lazily on the first lookup.
    """

    def __init__(
        self, rows: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> None:
        self._rows = rows.dropna(subset=key)
        self._key = key
        self._rows_per_range = rows_per_range

    def named_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch_df``, reading only the matching range partitions."""
        table, version = self._stored
        partitions = get_partition_values(
            self._with_range(batch_df.select(self._key).dropna()), _RANGE_COLUMN
        )
        return named_by(
            table.read(version.only(partitions)).drop(_RANGE_COLUMN),
            batch_df,
            self._key,
        )

    @cached_property
    def _bounds(self) -> list[float]:
        num_ranges = max(math.ceil(self._rows.count() / self._rows_per_range), 1)
        lower_bounds = self._rows.approxQuantile(
            self._key, [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
        )
        return [-math.inf, *sorted(set(lower_bounds) or {0.0}), math.inf]

    @cached_property
    def _stored(self) -> tuple[Table, Version]:
        table = Warehouse(self._rows.sparkSession).table("lookup")
        return table, table.stage(
            self._with_range(self._rows.distinct()), _RANGE_COLUMN
        )

    def _with_range(self, rows: DataFrame) -> DataFrame:
        bucketed_df = Bucketizer(
            splits=self._bounds, inputCol=self._key, outputCol=_RANGE_COLUMN
        ).transform(rows)
        return bucketed_df.withColumn(
            _RANGE_COLUMN, bucketed_df[_RANGE_COLUMN].cast("int")
        )
