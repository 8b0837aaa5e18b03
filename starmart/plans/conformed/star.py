"""Conformed table definitions by name, and facts denormalized with only the dimensions a caller needs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import fill_null
from starmart.operators.ranking import add_unique_key
from starmart.operators.sizing import apply_join_strategy, repartition_by_keys
from starmart.plans import marts
from starmart.plans.conformed.dimensions import (
    DATE,
    DIMENSIONS,
    HOUR,
    MERCHANT,
    PAYMENT_METHOD,
    Dimension,
)
from starmart.plans.conformed.facts import (
    CARTS,
    FACTS,
    MONTH_PARTITION_EXPR,
    PAYMENTS,
    PRICED_MEASURES,
    SALES,
    Fact,
)
from starmart.plans.star import Star
from starmart.session import map_concurrently
from starmart.sources.store import HIDDEN_PARTITION

MARTS = (
    "mart_merchant_daily",
    "mart_hourly_transactions",
    "mart_funnel_daily",
    "mart_payment_health_daily",
)

PAYMENT_MEASURES = (
    "is_approved",
    "is_declined",
    "is_refund",
    "approved_amount",
    "declined_amount",
)

_SALES_MEASURES = (
    "units",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "commission_amount",
    "margin_amount",
)


class ConformedStar(Star):
    """The conformed star schema over a source directory and, optionally, the warehouse built from it."""

    zone_name = "conformed"
    # Surrogate keys depend on row position, so standalone tables must never be mixed with those of a full build.
    single_table_zone = "conformed_tables"

    def definitions(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            **{
                dimension.table: partial(dimension.build, self.staging, self.settings)
                for dimension in DIMENSIONS
            },
            **{fact.table: partial(self._fact_table, fact) for fact in FACTS},
            "mart_merchant_daily": self._merchant_daily,
            "mart_hourly_transactions": self._hourly_transactions,
            "mart_funnel_daily": self._funnel_daily,
            "mart_payment_health_daily": self._payment_health_daily,
        }

    def flat(self, fact: Fact, *columns: str) -> DataFrame:
        """Return one row per fact row, with the requested fact columns and dimension attributes.

        Only dimensions that supply one of ``columns`` are joined. Without a warehouse they are
        joined on business keys, so surrogate keys do not have to be assigned first.
        """
        if self.stored is None:
            return self._from_staging(fact, columns)
        alias_exprs = (f"{column} AS {name}" for name, column in fact.columns.items())
        stored_fact = self.table(fact.table).selectExpr(
            *fact.dimension_keys, *alias_exprs
        )
        dimensions = _get_required_dimensions(
            fact.dimensions, set(columns) - set(stored_fact.columns)
        )
        return self._describe(stored_fact, dimensions, columns, by_key=True).select(
            *columns
        )

    def _from_staging(
        self, fact: Fact, columns: Sequence[str], is_large: bool = False
    ) -> DataFrame:
        """Deduplicate only the source columns needed for ``columns``, then add keys, attributes and priced measures."""
        priced_measures = {
            name: PRICED_MEASURES[name] for name in columns if name in PRICED_MEASURES
        }
        required_columns = {
            *columns,
            *(name for measure in priced_measures.values() for name in measure.inputs),
        } - set(priced_measures)
        business_keys = [
            dimension.business_key
            for dimension in _get_required_dimensions(fact.dimensions, required_columns)
        ]
        fact_columns = [
            *business_keys,
            *(name for name in fact.columns if name in required_columns),
        ]
        if is_large:
            df = self._described_at_source(fact, fact_columns, required_columns)
        else:
            df = self._describe(
                fact.rows(self.staging, *fact_columns),
                fact.dimensions,
                required_columns,
                by_key=False,
            )
        measure_exprs = {
            name: measure.formula(*measure.inputs)
            for name, measure in priced_measures.items()
        }
        return df.withColumns(measure_exprs).select(*columns)

    def _described_at_source(
        self, fact: Fact, fact_columns: Sequence[str], required_columns: Collection[str]
    ) -> DataFrame:
        """Enrich a large fact's ``fact_columns`` like ``_describe``, avoiding lookup joins that sort the rows.

        A dimension that grows with the data is joined to the source that references it, where rows are
        fewer and narrower. Only the remaining dimensions are joined to the final fact rows.
        """
        dimensions = _get_required_dimensions(fact.dimensions, required_columns)
        source_dimensions = [
            dimension for dimension in dimensions if dimension in fact.named_by_sources
        ]

        def build_lookup(dimension: Dimension) -> tuple[str, DataFrame]:
            members = self._lookup(dimension, required_columns, by_key=False)
            return dimension.table, (
                members if dimension.fixed_size else apply_join_strategy(members)
            )

        lookups = dict(map_concurrently(self.spark, build_lookup, dimensions))

        def enrich_source(source: DataFrame) -> DataFrame:
            for dimension in source_dimensions:
                if (join_key := dimension.business_key) in source.columns:
                    source = source.join(
                        lookups[dimension.table].withColumnRenamed("member", join_key),
                        join_key,
                        "left",
                    )
            return source

        dimension_columns = (
            name
            for dimension in source_dimensions
            for name in _get_requested_columns(dimension, required_columns)
        )
        df = fact.rows(
            self.staging, *fact_columns, *dimension_columns, described=enrich_source
        )
        for dimension in dimensions:
            if dimension not in source_dimensions:
                df = _join_dimension_lookup(
                    df, dimension.business_key, lookups[dimension.table]
                )
        return _fill_unknown_members(df, dimensions, required_columns)

    def _describe(
        self,
        df: DataFrame,
        dimensions: Sequence[Dimension],
        required_columns: Collection[str],
        by_key: bool,
    ) -> DataFrame:
        """Join the required dimension keys and attributes. Unmatched rows get the unknown member's values."""
        dimensions = _get_required_dimensions(dimensions, required_columns)
        lookups = map_concurrently(
            self.spark,
            lambda dimension: self._lookup(dimension, required_columns, by_key),
            dimensions,
        )
        for dimension, lookup in zip(dimensions, lookups):
            df = _join_dimension_lookup(
                df, dimension.key if by_key else dimension.business_key, lookup
            )
        return _fill_unknown_members(df, dimensions, required_columns)

    def _lookup(
        self, dimension: Dimension, required_columns: Collection[str], by_key: bool
    ) -> DataFrame:
        """Return the dimension's known members, with its required columns and the join key aliased as ``member``."""
        column_mapping = _get_requested_columns(dimension, required_columns)
        join_key = (
            dimension.key if by_key else dimension.attributes[dimension.business_key]
        )
        if self.stored is not None:
            members = self.table(dimension.table).filter(f"{dimension.key} >= 0")
        else:
            members = dimension.members(self.staging, self.settings)
            if dimension.key in required_columns:
                lookup_columns = {join_key, *column_mapping.values()}
                members = dimension.keyed(
                    members.select(
                        *(name for name in members.columns if name in lookup_columns)
                    )
                )
        lookup = members.selectExpr(
            f"{join_key} AS member",
            *(f"{column} AS {alias}" for alias, column in column_mapping.items()),
        )
        return F.broadcast(lookup) if dimension.fixed_size else lookup

    def _fact_table(self, fact: Fact) -> DataFrame:
        tasks = fact.tasks(self.staging)
        df = self._from_staging(
            fact, [*fact.dimension_keys, *fact.columns], is_large=tasks is not None
        )
        df = df.selectExpr(
            *fact.stored_columns, f"{MONTH_PARTITION_EXPR} AS {HIDDEN_PARTITION}"
        )
        # Undo the skew a late non-broadcast join causes for a top seller. Without such a join this adds no shuffle.
        return add_unique_key(
            repartition_by_keys(df, tasks, fact.dealt_by), fact.grain, fact.key
        )

    def _merchant_daily(self) -> DataFrame:
        has_warehouse = self.stored is not None
        merchant_key = MERCHANT.key if has_warehouse else MERCHANT.business_key
        grain = ["activity_date", "date_key", merchant_key]
        sales = self.flat(SALES, *grain, "order_id", "is_settled", *_SALES_MEASURES)
        totals = marts.aggregate_settled_sales(sales, grain)
        return self._describe(
            totals, [MERCHANT], marts.MERCHANT_ATTRIBUTES, by_key=has_warehouse
        ).select(
            "activity_date",
            "date_key",
            *marts.MERCHANT_ATTRIBUTES,
            *marts.MERCHANT_MEASURES,
        )

    def _hourly_transactions(self) -> DataFrame:
        grain = ["activity_date", "time_key"]
        totals = marts.aggregate_payments(
            self.flat(PAYMENTS, *grain, "order_id", *PAYMENT_MEASURES), grain
        )
        return self._describe(
            totals, [DATE, HOUR], marts.HOURLY_COLUMNS, by_key=False
        ).select(*marts.HOURLY_COLUMNS)

    def _funnel_daily(self) -> DataFrame:
        return marts.build_daily_funnel(
            self.flat(
                CARTS, "activity_date", "is_converted", "cart_value", "abandoned_value"
            ),
            self.flat(
                SALES, "activity_date", "is_settled", "order_id", "net_amount", "units"
            ),
            self.flat(PAYMENTS, "activity_date", "is_declined", "declined_amount"),
        )

    def _payment_health_daily(self) -> DataFrame:
        grain = ["activity_date", *PAYMENT_METHOD.attributes]
        return marts.aggregate_payment_health(
            self.flat(PAYMENTS, *grain, "decline_reason", *PAYMENT_MEASURES), grain
        )


def _join_dimension_lookup(
    df: DataFrame, join_key: str, lookup: DataFrame
) -> DataFrame:
    return (
        df.withColumnRenamed(join_key, "member")
        .join(lookup, "member", "left")
        .drop("member")
    )


def _fill_unknown_members(
    df: DataFrame, dimensions: Sequence[Dimension], required_columns: Collection[str]
) -> DataFrame:
    fill_exprs = {
        name: fill_null(name, dimension.unknown.get(column))
        for dimension in dimensions
        for name, column in _get_requested_columns(dimension, required_columns).items()
    }
    return df.withColumns(fill_exprs)


def _get_requested_columns(
    dimension: Dimension, required_columns: Collection[str]
) -> dict[str, str]:
    available_columns = {dimension.key: dimension.key, **dimension.attributes}
    return {
        name: column
        for name, column in available_columns.items()
        if name in required_columns
    }


def _get_required_dimensions(
    dimensions: Sequence[Dimension], required_columns: Collection[str]
) -> list[Dimension]:
    """Return the dimensions to join. Broadcast dimensions come last, so their attributes are not shuffled."""
    return sorted(
        (d for d in dimensions if _get_requested_columns(d, required_columns)),
        key=lambda dimension: dimension.fixed_size,
    )
