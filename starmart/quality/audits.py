"""Audits that report the details and impact of data quality issues, beyond a check's pass or fail."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.codes import NULL_PLACEHOLDER, UNKNOWN_HASH_KEY
from starmart.functions.columns import sql_exprs, named_sql_exprs, fill_null
from starmart.functions.keys import concat_key_fields
from starmart.functions.money import to_money, money_sum, money_sum_or_zero
from starmart.functions.times import calendar_date_or_unknown
from starmart.operators.frames import union_all
from starmart.operators.joins import merge_aggregates, prepare_for_skew_join
from starmart.operators.sizing import repartition_by_keys
from starmart.settings import DateRange


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its total and distinct row counts.

    One distinct row indicates a retried load; more indicate conflicting records. Duplicates are
    detected on the key alone, so full rows are compared only for those few keys.
    """
    duplicate_keys = df.groupBy(*key_columns).count().filter("count > 1").drop("count")
    return (
        df.join(
            prepare_for_skew_join(duplicate_keys, key_columns[0]),
            list(key_columns),
            "left_semi",
        )
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(*sql_exprs("sum(copies) AS n_records", "count(*) AS distinct_rows"))
        .select(
            concat_key_fields(*key_columns).alias("key_value"),
            "n_records",
            "distinct_rows",
        )
    )


def find_invalid_measures(
    df: DataFrame,
    key_columns: Sequence[str],
    positive: Sequence[str],
    non_negative: Sequence[str],
) -> DataFrame:
    """Return each null or out-of-range measure with its row key and occurrence count (``copies``)."""
    measures = [*positive, *non_negative]
    # This pre-filter can be pushed down to the scan; the exact filter cannot.
    candidates = df.filter(
        " OR ".join(f"{name} IS NULL OR {name} <= 0" for name in measures)
    )
    measure_values = candidates.select(
        *key_columns, *(to_money(name).alias(name) for name in measures)
    )
    allows_zero = F.col("column_name").isin(*non_negative)
    problem_sql = "CASE WHEN bad_value IS NULL THEN 'null' WHEN bad_value = 0 THEN 'zero' ELSE 'negative' END"
    return (
        measure_values.unpivot(list(key_columns), measures, "column_name", "bad_value")
        .filter(
            F.expr("bad_value IS NULL OR bad_value < 0")
            | (F.expr("bad_value = 0") & ~allows_zero)
        )
        .groupBy(
            "column_name", concat_key_fields(*key_columns).alias("row_key"), "bad_value"
        )
        .count()
        .selectExpr(
            "column_name",
            "row_key",
            "bad_value",
            f"{problem_sql} AS problem",
            "count AS copies",
        )
    )


def value_counts(
    df: DataFrame, accepted_values: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Count rows per value of each coded column. ``is_declared`` is null for nulls and columns with no value list."""
    value = F.col("value_field")
    is_declared_exprs = [
        F.when(F.col("column_name") == name, value.isin(*values))
        for name, values in accepted_values.items()
        if values
    ]
    return (
        df.unpivot([], list(accepted_values), "column_name", "value")
        .groupBy(
            "column_name", fill_null("value", NULL_PLACEHOLDER).alias("value_field")
        )
        .agg(F.count("*").alias("n_records"))
        .withColumn(
            "is_declared",
            F.when(
                value != NULL_PLACEHOLDER,
                F.coalesce(*is_declared_exprs, F.expr("boolean(NULL)")),
            ),
        )
    )


def summarize_fact_health(
    sales_fact: DataFrame, merchant_mart: DataFrame, source_lines: DataFrame
) -> DataFrame:
    """Return one row of quality metrics for the layered sales fact, with fact, mart and source revenue."""
    count_exprs = {
        "fact_rows": "count(*)",
        "surplus_rows": "count(*) - 1",
        "null_measure_rows": "count_if(net_amount IS NULL)",
        "orphan_user_rows": f"count_if(user_sk = '{UNKNOWN_HASH_KEY}')",
        "orphan_product_rows": f"count_if(product_sk = '{UNKNOWN_HASH_KEY}')",
        "orphan_date_rows": f"count_if(date_key = '{UNKNOWN_HASH_KEY}')",
    }
    line_metrics = sales_fact.groupBy("order_id", "line_no").agg(
        *named_sql_exprs(count_exprs),
        money_sum_or_zero("net_amount").alias("fact_revenue"),
        money_sum_or_zero("net_amount", where="is_settled").alias("settled_revenue"),
    )
    fact_metrics = line_metrics.agg(
        *named_sql_exprs({name: f"coalesce(sum({name}), 0)" for name in count_exprs}),
        *(
            money_sum_or_zero(name).alias(name)
            for name in ("fact_revenue", "settled_revenue")
        ),
    )
    mart_revenue = merchant_mart.agg(
        money_sum_or_zero("net_revenue").alias("mart_revenue")
    )
    source_revenue = source_lines.agg(
        money_sum_or_zero("net_amount").alias("source_revenue")
    )
    return merge_aggregates([fact_metrics, mart_revenue, source_revenue])


def compare_build_revenue(
    layered_sales: DataFrame,
    conformed_sales: DataFrame,
    calendar: DateRange,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compare daily settled revenue between the two builds and break down any difference by cause.

    The facts are compared line by line. A line adds to ``lost_amount`` if the layered fact has
    no amount for it, and to ``repeated_amount`` for every layered row after the first.
    ``num_partitions`` comes from ``estimate_partition_count`` and bounds the lines compared per task.
    """
    line_columns = [
        calendar_date_or_unknown("activity_date", calendar).alias("activity_date"),
        "order_id",
        "line_no",
    ]
    amount_dfs = (
        sales.filter("boolean(is_settled)").select(
            *line_columns, F.col("net_amount").alias(build)
        )
        for build, sales in (("layered", layered_sales), ("conformed", conformed_sales))
    )
    line_totals = (
        repartition_by_keys(
            union_all(amount_dfs, fill_missing=True),
            num_partitions,
            "order_id",
            "line_no",
        )
        .groupBy("activity_date", "order_id", "line_no")
        .agg(
            *(money_sum(build).alias(build) for build in ("layered", "conformed")),
            F.max("layered").alias("one_copy"),
        )
    )
    daily_totals = line_totals.groupBy("activity_date").agg(
        money_sum_or_zero("layered").alias("layered_revenue"),
        money_sum_or_zero("conformed").alias("conformed_revenue"),
        money_sum_or_zero("conformed", where=F.isnull("layered")).alias("lost_amount"),
        money_sum_or_zero(F.expr("layered - one_copy")).alias("repeated_amount"),
    )
    return daily_totals.selectExpr("*", "layered_revenue = conformed_revenue AS agrees")
