"""Cart conversion and decline risk models. To avoid leakage, predictors use no data from after the event."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.estimates.classifier import Classifier
from starmart.functions.bands import DAYPARTS
from starmart.functions.columns import sql_exprs
from starmart.functions.times import as_date
from starmart.operators.joins import flag_members, prepare_for_skew_join
from starmart.plans.staging import Staging
from starmart.session import materialize
from starmart.sources.store import Table
from starmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ModelSpec:
    """A model definition. ``examples`` returns one row per ``key``, with its ``day``, ``label`` and ``predictors``."""

    name: str
    examples: Callable[[Staging], DataFrame]
    key: str
    label: str
    predictors: tuple[str, ...]

    def train_and_score(
        self,
        staging: Staging,
        warehouse: Warehouse,
        cutoff: date,
        left_out: Collection[date] = (),
    ) -> DataFrame:
        """Train on dates before ``cutoff`` except ``left_out``, save the model, and score from ``cutoff`` onward."""
        examples_df = materialize(self.examples(staging))
        training_df = examples_df.filter(
            (F.col("day") < cutoff) & ~F.col("day").isin(*left_out)
        )
        classifier = Classifier.fit(training_df, self.predictors, self.label)
        classifier.save(self._table(warehouse))
        return self._scores(classifier, examples_df, cutoff)

    def score(
        self, staging: Staging, warehouse: Warehouse, start_date: date
    ) -> DataFrame:
        """Score examples on or after ``start_date`` with the saved model, without retraining."""
        return self._scores(
            Classifier.load(self._table(warehouse)), self.examples(staging), start_date
        )

    def _scores(
        self, classifier: Classifier, examples_df: DataFrame, start_date: date
    ) -> DataFrame:
        return classifier.score(examples_df.filter(F.col("day") >= start_date)).select(
            self.key, self.label, "probability"
        )

    def _table(self, warehouse: Warehouse) -> Table:
        return warehouse.zone("estimates").table(self.name)


def cart_examples(staging: Staging) -> DataFrame:
    """Build one example per non-empty cart. Orders are used only for the label, and cart status is ignored."""
    lines_df = staging.cart_items.join(
        staging.products, "product_id", "left"
    ).selectExpr(
        "cart_id",
        "product_id",
        "quantity * list_price AS worth",
        "product_status != 'active' AS is_unavailable",
    )
    cart_totals_df = (
        lines_df.distinct()
        .groupBy("cart_id")
        .agg(
            *sql_exprs(
                "count(*) AS lines",
                "sum(worth) AS value",
                "count_if(is_unavailable) AS unavailable",
            )
        )
    )
    carts_df = staging.carts.select("cart_id", "user_id", "created_at").dropDuplicates(
        ["cart_id"]
    )
    converted_carts_df = staging.orders.select("cart_id").distinct()
    labelled_df = flag_members(
        carts_df.join(cart_totals_df, "cart_id"),
        converted_carts_df,
        "cart_id",
        "is_converted",
    )
    return labelled_df.join(staging.users, "user_id", "left").select(
        "cart_id",
        as_date("created_at").alias("day"),
        "is_converted",
        _quantized_log("value").alias("log_value"),
        _quantized_log("lines").alias("log_lines"),
        *sql_exprs(
            "coalesce(value, 0) <= 0 AS is_unpriced",
            "unavailable > 0 AS has_unavailable_product",
        ),
        DAYPARTS.of(F.hour("created_at")).alias("daypart"),
        F.expr("weekday(date(created_at)) >= 5 AS is_weekend"),
        "acquisition_channel",
        "is_guest",
    )


def decline_examples(staging: Staging) -> DataFrame:
    """Build one example per approved or declined attempt. An attempt's own status is used only for its label.

    Prior-attempt features come from each order's first decline and first approval timestamps. This
    uses an aggregate and a join because a window would send all rows of a skewed order to one task.
    """
    attempts_df = staging.transactions.filter("is_approved = 1 OR is_declined = 1")
    first_attempts_df = attempts_df.groupBy("order_id").agg(
        *sql_exprs(
            "min(attempted_at) FILTER (WHERE is_declined = 1) AS first_declined_at",
            "min(attempted_at) FILTER (WHERE is_approved = 1) AS first_approved_at",
        )
    )
    buyer_features_df = (
        staging.orders.join(staging.users, "user_id")
        .selectExpr(
            "order_id", "ship_country != user_country AS ships_abroad", "is_guest"
        )
        .dropDuplicates(["order_id"])
    )
    order_features_df = prepare_for_skew_join(
        first_attempts_df.join(buyer_features_df, "order_id", "left"), "order_id"
    )
    examples_df = attempts_df.join(order_features_df, "order_id").select(
        "txn_id",
        "order_id",
        as_date("attempted_at").alias("day"),
        F.expr("is_declined = 1 AS is_declined"),
        _quantized_log("amount").alias("log_amount"),
        "payment_method",
        DAYPARTS.of(F.hour("attempted_at")).alias("daypart"),
        "ships_abroad",
        "is_guest",
        *sql_exprs(
            "(first_declined_at < attempted_at) IS TRUE AS follows_decline",
            "(first_approved_at < attempted_at) IS TRUE AS follows_approval",
        ),
    )
    return examples_df.distinct()


def _quantized_log(column: str) -> Column:
    """Return ``log1p`` rounded down to a multiple of 0.25, to limit the number of distinct examples."""
    return F.expr(f"floor(4 * log1p(greatest(double({column}), 0))) / 4")


CART_CONVERSION = ModelSpec(
    name="cart_conversion_model",
    examples=cart_examples,
    key="cart_id",
    label="is_converted",
    predictors=(
        "log_value",
        "log_lines",
        "is_unpriced",
        "has_unavailable_product",
        "daypart",
        "is_weekend",
        "acquisition_channel",
        "is_guest",
    ),
)

DECLINE_RISK = ModelSpec(
    name="decline_risk_model",
    examples=decline_examples,
    key="txn_id",
    label="is_declined",
    predictors=(
        "log_amount",
        "payment_method",
        "daypart",
        "ships_abroad",
        "is_guest",
        "follows_decline",
        "follows_approval",
    ),
)

MODELS = {model.name: model for model in (CART_CONVERSION, DECLINE_RISK)}
