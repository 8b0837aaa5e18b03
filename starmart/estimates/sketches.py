"""Mergeable, bounded-size sketches for aggregates that would need a full rescan to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import UNKNOWN
from starmart.functions.columns import sql_exprs, fill_null
from starmart.functions.money import money_sum, safe_divide

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
_HLL_LOG_SIZE = 14

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# At this size, the frequent-items sketch's error is below 0.035% of the row count.
_TRACKED_ITEMS = 10_000


def build_daily_sketches(
    paid_lines_df: DataFrame, merchants_df: DataFrame
) -> DataFrame:
    """Build exact line counts and HLL sketches of orders and buyers per day and merchant category."""
    return (
        paid_lines_df.join(merchants_df, "merchant_id", "left")
        .groupBy(
            "activity_date",
            fill_null("merchant_category", UNKNOWN).alias("merchant_category"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("order_id", _HLL_LOG_SIZE).alias("orders"),
            F.hll_sketch_agg("user_id", _HLL_LOG_SIZE).alias("buyers"),
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct orders and buyers overall, by month and by category from ``build_daily_sketches`` output."""
    measures = ["line_count", "orders", "buyers"]
    grains = [
        "'all' AS total",
        "date_format(activity_date, 'yyyy-MM') AS month",
        "merchant_category",
    ]
    return (
        sketches_df.selectExpr(*measures, *grains)
        .unpivot(measures, None, "grain", "member")
        .groupBy("grain", "member")
        .agg(
            *sql_exprs(
                "sum(line_count) AS line_count",
                "hll_sketch_estimate(hll_union_agg(orders)) AS approx_orders",
                "hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers",
            )
        )
    )


def estimate_order_value_quantiles(paid_lines_df: DataFrame) -> DataFrame:
    """Compute the exact count, exact mean and approximate quantiles of order values per shipping country."""
    orders_df = paid_lines_df.groupBy("order_id", "ship_country").agg(
        money_sum("net_amount").alias("value")
    )
    country_stats_df = orders_df.groupBy("ship_country").agg(
        F.count("*").alias("orders"),
        safe_divide(F.sum("value"), F.count("*")).alias("aov"),
        F.percentile_approx(
            "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return country_stats_df.selectExpr("ship_country", "orders", "aov", *quantile_exprs)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return each ``value`` estimated at ``min_share`` of rows or more, with its ``estimate`` and the exact ``total``.

    Runs in a single pass with one fixed-size sketch per task, regardless of cardinality.
    """
    top_k = min(int(2 / min_share), _TRACKED_ITEMS)
    top_k_df = df.selectExpr(
        "count(*) AS total", f"approx_top_k({column}, {top_k}, {_TRACKED_ITEMS}) AS top"
    )
    frequencies_df = top_k_df.selectExpr("inline(top) AS (value, estimate)", "total")
    return frequencies_df.filter(F.col("estimate") >= F.col("total") * min_share)
