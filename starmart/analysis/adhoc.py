"""Ad hoc SQL over any layer of the warehouse."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.staging import STAGING_VIEWS
from starmart.plans.star import Star
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.store import MissingTableError
from starmart.sources.warehouse import Warehouse

SALES_MIX_SQL = """
SELECT month_number, product_category, price_tier, acquisition_channel,
       count(*) AS line_count,
       count(DISTINCT order_id) AS orders,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS net_revenue
FROM fct_order_items
JOIN dim_dates USING (date_key)
JOIN dim_products USING (product_sk)
JOIN dim_users USING (user_sk)
WHERE is_settled
GROUP BY ALL
"""

TIER_MOVES_SQL = """
WITH versions AS (
    SELECT merchant_id, valid_from AS moved_on, is_current, coalesce(merchant_tier, 'unknown') AS to_tier,
           lag(coalesce(merchant_tier, 'unknown')) OVER (PARTITION BY merchant_id ORDER BY valid_from) AS from_tier
    FROM merchants_snapshot
), moves AS (
    SELECT moved_on, from_tier, to_tier, is_current,
           sum(net_revenue) FILTER (WHERE activity_date < moved_on) AS revenue_before,
           sum(net_revenue) FILTER (WHERE activity_date >= moved_on) AS revenue_after
    FROM versions
    LEFT JOIN mart_merchant_daily AS mart
        ON mart.merchant_id = versions.merchant_id AND datediff(activity_date, moved_on) BETWEEN -14 AND 13
    WHERE from_tier != to_tier
    GROUP BY versions.merchant_id, moved_on, from_tier, to_tier, is_current
)
SELECT moved_on, from_tier, to_tier, count(*) AS merchants, count_if(is_current) AS still_current,
       CAST(coalesce(sum(revenue_before), 0) AS DECIMAL(18,2)) AS revenue_before,
       CAST(coalesce(sum(revenue_after), 0) AS DECIMAL(18,2)) AS revenue_after
FROM moves
GROUP BY ALL
"""

_HISTORIES = {
    "merchants_snapshot": "history/merchants",
    "products_snapshot": "history/products",
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


def register_model_views(star: Star) -> None:
    """Register the raw tables, staging views and star schema tables as temporary views.

    Tables that have not been delivered or built are skipped, so only queries that reference them fail.
    """
    for name in (*RAW_TABLES, *STAGING_VIEWS, *star.definitions()):
        try:
            star.table(name).createOrReplaceTempView(name)
        except MissingTableError:
            star.spark.catalog.dropTempView(name)


def register_history_views(warehouse: Warehouse) -> None:
    """Register a temporary view for each existing history table, and drop the views of missing ones."""
    for view_name, table_name in _HISTORIES.items():
        if warehouse.table(table_name).exists():
            warehouse.read(table_name).createOrReplaceTempView(view_name)
        else:
            warehouse.spark.catalog.dropTempView(view_name)


def run_script(spark: SparkSession, script: str) -> DataFrame:
    """Run semicolon-separated SQL statements and return the result of the last one."""
    statements = [
        text
        for text in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", text, flags=re.DOTALL).strip()
    ]
    if not statements:
        raise ValueError("the script holds no statement")
    for statement in statements[:-1]:
        spark.sql(statement)
    return spark.sql(statements[-1])
