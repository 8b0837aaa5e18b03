"""Metric evaluation.

Each view is joined only to the dimensions the request references and aggregated independently to
the requested grouping. The aggregates are merged afterwards, which avoids fan-out between facts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import named_sql_exprs
from starmart.metrics.definitions import (
    METRICS,
    POPULATION_FILTERS,
    SUPPORTING_COUNTS,
    Metric,
)
from starmart.operators.joins import merge_aggregates
from starmart.plans.conformed.star import ConformedStar
from starmart.plans.conformed.views import HOUR_OF_DAY

ALL_DAY_HOUR = -1

_METRICS_BY_NAME = {metric.name: metric for metric in (*METRICS, *SUPPORTING_COUNTS)}
_GRAIN_KEYS = ("grain", "member")
_HOUR_COLUMN = "hour_24"
_TIME_KEYS = ("activity_date", _HOUR_COLUMN)


class MetricRequestError(ValueError):
    """Raised when a request has an invalid metric, grouping or filter."""


def evaluate_metrics(
    star: ConformedStar,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    where: str | None = None,
) -> DataFrame:
    """Evaluate the named metrics grouped by the ``by`` columns, or as a single row if ``by`` is empty.

    ``by`` and the SQL predicate ``where`` use the views' column names and must be valid for every view
    the metrics are defined on. Sales, payments and carts all have ``activity_date`` and ``hour_24``.
    """
    aggregates = [
        _aggregate_metrics(_rows(star, group, by, where), group, by)
        for group in _group_metrics_by_view(metrics, by)
    ]
    return _combine_aggregates(aggregates, by, metrics)


def evaluate_by_time(
    star: ConformedStar, metrics: Sequence[str], where: str | None = None
) -> DataFrame:
    """Evaluate metrics by ``activity_date`` and ``hour_24``, with a daily rollup as hour -1, in a single pass."""
    aggregates = []
    for group in _group_metrics_by_view(metrics, _TIME_KEYS):
        df = _rows(star, group, _TIME_KEYS, where).withColumn(
            _HOUR_COLUMN, F.expr(f"explode(array({_HOUR_COLUMN}, {ALL_DAY_HOUR}))")
        )
        aggregates.append(_aggregate_metrics(df, group, _TIME_KEYS))
    return _combine_aggregates(aggregates, _TIME_KEYS, metrics)


def evaluate_by_grains(
    star: ConformedStar,
    metrics: Sequence[str],
    grains: Sequence[str],
    where: str | None = None,
) -> DataFrame:
    """Evaluate metrics overall and by each column in ``grains`` separately, in a single pass.

    ``grain`` is ``total`` or the column name, and ``member`` is ``all`` or the column value as a string.
    """
    member_exprs = ["'all' AS total", *(f"string({name}) AS {name}" for name in grains)]
    aggregates = []
    for group in _group_metrics_by_view(metrics, grains):
        input_columns = _find_referenced_columns(group)
        df = _rows(star, group, grains, where).selectExpr(
            *(f"{name} AS _{name}" for name in input_columns), *member_exprs
        )
        df = df.unpivot(df.columns[: len(input_columns)], None, *_GRAIN_KEYS).toDF(
            *input_columns, *_GRAIN_KEYS
        )
        aggregates.append(_aggregate_metrics(df, group, _GRAIN_KEYS))
    return _combine_aggregates(aggregates, _GRAIN_KEYS, metrics)


def _group_metrics_by_view(
    metric_names: Sequence[str], by: Sequence[str]
) -> list[list[Metric]]:
    if not metric_names or len({*metric_names, *by}) < len(metric_names) + len(by):
        raise MetricRequestError(
            "name at least one metric, and no metric or grouping twice"
        )
    metrics_by_view = defaultdict(list)
    for name in metric_names:
        if name not in _METRICS_BY_NAME:
            raise MetricRequestError(
                f"unknown metric {name}; choose from {', '.join(_METRICS_BY_NAME)}"
            )
        metric = _METRICS_BY_NAME[name]
        missing = [column for column in by if column not in metric.view.offered]
        if missing:
            raise MetricRequestError(
                f"{name} cannot be grouped by {', '.join(missing)}: {metric.view.name} lacks it"
            )
        metrics_by_view[metric.view.name].append(metric)
    return list(metrics_by_view.values())


def _rows(
    star: ConformedStar, metrics: Sequence[Metric], by: Sequence[str], where: str | None
) -> DataFrame:
    view = metrics[0].view
    conditions = [
        predicate
        for predicate in (POPULATION_FILTERS.get(view.name), where)
        if predicate
    ]
    df = view.read(star, _find_referenced_columns(metrics, *by, *conditions))
    for condition in conditions:
        try:
            df = df.filter(condition)
        except AnalysisException as error:
            raise MetricRequestError(
                f"cannot filter {view.name} by {condition!r}"
            ) from error
    return df


def _find_referenced_columns(metrics: Sequence[Metric], *extra_exprs: str) -> list[str]:
    """Return the view columns named in the metrics or ``extra_exprs``. A false positive only costs an extra join."""
    tokens = set(
        re.findall(
            r"\w+",
            " ".join(
                [*(metric.expression for metric in metrics), *extra_exprs]
            ).lower(),
        )
    )
    view = metrics[0].view
    return [
        name
        for name in view.offered
        if name in tokens or (view is HOUR_OF_DAY and name == _HOUR_COLUMN)
    ]


def _aggregate_metrics(
    df: DataFrame, metrics: Sequence[Metric], keys: Sequence[str]
) -> DataFrame:
    if metrics[0].view is HOUR_OF_DAY:
        # The view has separate weekday and weekend rows, so sum attempts per hour before ranking the hours.
        df = df.groupBy(*dict.fromkeys([*keys, _HOUR_COLUMN])).agg(
            F.sum("attempts").alias("attempts")
        )
    return df.groupBy(*keys).agg(
        *named_sql_exprs({metric.name: metric.expression for metric in metrics})
    )


def _combine_aggregates(
    aggregates: Sequence[DataFrame], keys: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    exprs = (
        f"coalesce({name}, 0) AS {name}" if _METRICS_BY_NAME[name].is_total else name
        for name in metric_names
    )
    return merge_aggregates(aggregates, keys).selectExpr(*keys, *exprs)
