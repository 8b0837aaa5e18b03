"""Generated date and time-of-day dimensions. Their size is fixed, so they are safe to broadcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.bands import DAYPARTS
from starmart.functions.columns import sql_exprs
from starmart.functions.keys import surrogate_key
from starmart.settings import DateRange

# The conformed star uses YYYYMMDD date keys, and its week number is the year-to-date count of Mondays.
_CONFORMED_NUMBERING = (
    "year(date_day) * 10000 + month(date_day) * 100 + day(date_day) AS conformed_date_key",
    "CAST((dayofyear(date_day) + 6 - weekday(date_day)) DIV 7 AS INT) AS conformed_week",
)


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return one row per day with a hashed key. ``day_of_week`` is 0 on Sunday; weeks are ISO weeks."""
    day = F.date_add(F.lit(date_range.first), F.expr("CAST(id AS INT)"))
    days = spark.range(date_range.days, numPartitions=1).select(day.alias("date_day"))
    return days.select(
        surrogate_key("date_day").alias("date_key"),
        *sql_exprs(
            "date_day",
            "year(date_day) AS year_number",
            "quarter(date_day) AS quarter_number",
            "month(date_day) AS month_number",
            "date_format(date_day, 'MMMM') AS month_name",
            "day(date_day) AS day_of_month",
            "dayofweek(date_day) - 1 AS day_of_week",
            "date_format(date_day, 'EEEE') AS day_name",
            "weekofyear(date_day) AS week_of_year",
            "weekday(date_day) >= 5 AS is_weekend",
        ),
    )


def with_conformed_numbering(days: DataFrame) -> DataFrame:
    return days.selectExpr("*", *_CONFORMED_NUMBERING)


def build_hours_of_day(spark: SparkSession) -> DataFrame:
    """Return one row per hour. Business hours run from 09:00 to 18:59."""
    hours = spark.range(24, numPartitions=1).selectExpr("CAST(id AS INT) AS hour_24")
    return hours.select(
        F.expr("hour_24 AS time_key"),
        "hour_24",
        F.expr("format_string('%1$02d:00-%1$02d:59', hour_24) AS hour_label"),
        DAYPARTS.of("hour_24").alias("daypart"),
        F.expr("hour_24 BETWEEN 9 AND 18 AS is_business_hour"),
    )
