"""Shopper retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.functions.money import safe_divide
from starmart.functions.times import as_date, week_start
from starmart.settings import DateRange


def compute_weekly_cohort_retention(
    orders: DataFrame, users: DataFrame, calendar: DateRange
) -> DataFrame:
    """Compute weekly retention for cohorts defined by acquisition channel and week of first settled order.

    Guests have no history and are excluded. Orders are first aggregated to one row per shopper and
    week, so no window partition has more rows than the calendar has weeks.
    """
    order_date = as_date("ordered_at")
    registered_users = users.filter("NOT is_guest").select(
        "user_id", "acquisition_channel"
    )
    shopper_weeks = (
        orders.filter(F.col("is_settled") & calendar.contains(order_date))
        .groupBy("user_id", week_start(order_date).alias("week"))
        .agg(F.count_distinct("order_id").alias("orders"))
        .join(registered_users, "user_id")
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    cohort_keys = ["cohort_week", "acquisition_channel"]
    return (
        shopper_weeks.groupBy(
            *cohort_keys, F.expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(*sql_exprs("sum(orders) AS orders", "count(*) AS active_shoppers"))
        .withColumn(
            "cohort_size",
            F.first("active_shoppers").over(
                Window.partitionBy(*cohort_keys).orderBy("week_no")
            ),
        )
        .withColumn("return_rate", safe_divide("active_shoppers", "cohort_size"))
    )
