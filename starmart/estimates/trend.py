"""Least-squares revenue trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_sum_or_zero
from starmart.settings import DateRange


def fit_revenue_trends(
    paid_lines_df: DataFrame, baseline: DateRange, recent: DateRange
) -> DataFrame:
    """Fit a linear trend to each merchant's daily revenue over ``baseline``, and compare ``recent`` revenue to it.

    Days without sales count as 0, so all merchants share the same date range. The fit then reduces
    to two exact sums over the order lines, with no need to generate rows for missing dates.
    """
    num_days = baseline.days
    if num_days < 2:
        raise ValueError("a trend needs a baseline of at least two days")
    mean_day = (num_days - 1) / 2
    sum_squared_deviations = num_days * (num_days**2 - 1) / 12
    mean_recent_day = (recent.first - baseline.first).days + (recent.days - 1) / 2

    in_baseline = baseline.contains("activity_date")
    in_recent = recent.contains("activity_date")
    # Doubling the offset from the mean day makes it an integer, so the sum stays an exact decimal.
    doubled_offset = 2 * F.datediff("activity_date", F.lit(baseline.first)) - (
        num_days - 1
    )
    sums_df = (
        paid_lines_df.filter(in_baseline | in_recent)
        .groupBy("merchant_id")
        .agg(
            F.sum(F.when(in_baseline, F.col("net_amount")))
            .cast("double")
            .alias("total"),
            F.sum(F.when(in_baseline, F.col("net_amount") * doubled_offset))
            .cast("double")
            .alias("tilt"),
            money_sum_or_zero("net_amount", where=in_recent).alias("actual_revenue"),
        )
        .filter("total IS NOT NULL")
    )
    slope = F.col("tilt") / (2 * sum_squared_deviations)
    intercept = F.col("total") / num_days - slope * mean_day
    expected_revenue = (intercept + slope * mean_recent_day) * recent.days
    return sums_df.select(
        "merchant_id",
        intercept.alias("intercept"),
        slope.alias("slope"),
        expected_revenue.alias("expected_revenue"),
        "actual_revenue",
        (expected_revenue - F.col("actual_revenue").cast("double")).alias("shortfall"),
    )
