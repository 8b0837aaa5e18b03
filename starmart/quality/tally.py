"""Count violations for all checks on a table with a single scan and shuffle.

Each row is unpivoted into one *entry* per set of checked columns, plus one entry with a bitmask of
the row conditions it matches. Entries are partially aggregated before the shuffle, so a hot key is
shuffled only once per task. Parent table keys are unioned in as entries too, so referential
integrity checks compare counts instead of joining. Values of the same type share entry columns
(*slots*), which keeps entries narrow however many columns are checked. Strings that are only
compared with other entries are encoded as binary, which halves the size of a hashed key.

A unique key produces one distinct entry per row, so on large tables duplicate keys are counted in
a separate pass that reads only the key columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs, quoted
from starmart.functions.keys import binary_key_sql
from starmart.operators.frames import union_all
from starmart.operators.joins import merge_aggregates
from starmart.operators.repeats import count_duplicate_keys
from starmart.operators.sizing import fits_one_task
from starmart.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowAssertion,
    RowCheck,
    TableLoader,
    Unique,
    UniqueCombination,
)

# Check types that can be batched, and the batch size limit: each check takes one bit of a long.
BATCHABLE_CHECK_TYPES = (
    RowCheck,
    RowAssertion,
    Unique,
    UniqueCombination,
    AcceptedValues,
    Relationship,
)
MAX_CHECKS_PER_BATCH = 63


def count_violations(tables: TableLoader, checks: Sequence[Check]) -> DataFrame:
    """Return a single row with the violation count of each check, in order. Null means no violations."""
    df = tables(checks[0].table)
    checks_by_name = {f"check_{idx}": check for idx, check in enumerate(checks)}
    unique_checks = {
        name: check
        for name, check in checks_by_name.items()
        if isinstance(check, Unique | UniqueCombination)
    }
    if not unique_checks or fits_one_task(df):
        return _count_entry_violations(tables, checks)
    counts = [
        count_duplicate_keys(_keys(df, check)).toDF(name)
        for name, check in unique_checks.items()
    ]
    if other_checks := {
        name: check
        for name, check in checks_by_name.items()
        if name not in unique_checks
    }:
        counts.append(
            _count_entry_violations(tables, list(other_checks.values())).toDF(
                *other_checks
            )
        )
    return merge_aggregates(counts).select(*checks_by_name)


def _keys(df: DataFrame, check: Check) -> DataFrame:
    columns = [quoted(name) for name in check.columns]
    keys = df.selectExpr(*columns)
    return (
        keys.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        if isinstance(check, Unique)
        else keys
    )


def _count_entry_violations(tables: TableLoader, checks: Sequence[Check]) -> DataFrame:
    df = tables(checks[0].table)
    bit_exprs = ["0L"]
    value_exprs = {}
    parent_keys = {}
    for idx, check in enumerate(checks):
        if isinstance(check, RowAssertion):
            df = df.withColumn(f"_meets_{idx}", check.condition())
            bit_exprs.append(f"if(_meets_{idx}, {1 << idx}L, 0L)")
        elif isinstance(check, RowCheck):
            bit_exprs.append(f"if({check.broken_when}, {1 << idx}L, 0L)")
        else:
            value_exprs[idx] = [quoted(name) for name in check.columns]
        if isinstance(check, Relationship):
            parent_keys[idx] = check.parent_keys(tables)

    types = _get_column_types(df, value_exprs)
    for idx, columns in value_exprs.items():
        if isinstance(checks[idx], AcceptedValues) or (
            idx in parent_keys and parent_keys[idx].dtypes[0][1] != "string"
        ):
            continue
        value_exprs[idx] = [
            binary_key_sql(name) if types[name] == "string" else name
            for name in columns
        ]
        if idx in parent_keys and value_exprs[idx] != columns:
            parent_keys[idx] = (
                parent_keys[idx].toDF("value").selectExpr(binary_key_sql("value"))
            )

    slots = _assign_slots(df, value_exprs, parent_keys)
    slot_names = list(
        dict.fromkeys(slot for check_slots in slots.values() for slot in check_slots)
    )
    entries = [
        [str(idx), "0L", *(check_slots.get(slot, "NULL") for slot in slot_names)]
        for idx, check_slots in slots.items()
    ]
    entries.append(["-1", " | ".join(bit_exprs), *["NULL"] * len(slot_names)])

    entry_columns = ["_check", "_bits", *slot_names]
    stack_args = ", ".join(expr for entry in entries for expr in entry)
    entry_dfs = [
        df.selectExpr(
            f"stack({len(entries)}, {stack_args}) AS ({', '.join(entry_columns)})",
            "true AS _is_own",
        )
    ]
    entry_dfs += [
        keys.toDF(*slots[idx]).selectExpr("*", f"{idx} AS _check", "0L AS _bits")
        for idx, keys in parent_keys.items()
    ]
    grouped = union_all(entry_dfs, fill_missing=True).groupBy(*entry_columns)
    entry_counts = grouped.agg(
        *sql_exprs(
            "count(_is_own) AS _rows", "count(*) > count(_is_own) AS _has_parent"
        )
    )
    return entry_counts.agg(
        *(
            _violation_count_expr(idx, check, list(slots.get(idx, ())))
            for idx, check in enumerate(checks)
        )
    )


def _get_column_types(
    df: DataFrame, value_exprs: Mapping[int, Sequence[str]]
) -> dict[str, str]:
    columns = list(
        dict.fromkeys(expr for exprs in value_exprs.values() for expr in exprs)
    )
    return {
        expr: data_type
        for expr, (_, data_type) in zip(
            columns, df.selectExpr(*columns).dtypes, strict=True
        )
    }


def _assign_slots(
    df: DataFrame,
    value_exprs: Mapping[int, Sequence[str]],
    parent_keys: Mapping[int, DataFrame],
) -> dict[int, dict[str, str]]:
    """Return a mapping from slot name to source column expression for each check.

    A parent key of a different type would widen the slot's type in the union, so checks share a
    slot only when both the column type and the comparison type match.
    """
    types = _get_column_types(df, value_exprs)
    slot_names: dict[tuple[int, str, str], str] = {}

    def get_slot(idx: int, position: int, expr: str) -> str:
        comparison_type = (
            parent_keys[idx].dtypes[position][1] if idx in parent_keys else types[expr]
        )
        return slot_names.setdefault(
            (position, types[expr], comparison_type), f"_value_{len(slot_names)}"
        )

    return {
        idx: {
            get_slot(idx, position, expr): expr for position, expr in enumerate(exprs)
        }
        for idx, exprs in value_exprs.items()
    }


def _violation_count_expr(idx: int, check: Check, slots: Sequence[str]) -> Column:
    """Build the aggregate that derives a check's violations from the entry counts. ``slots`` holds its values."""
    flagged_count = f"sum(_rows * bit_get(_bits, {idx}))"
    if isinstance(check, RowAssertion) and check.max_share is not None:
        return F.expr(
            f"bigint({flagged_count} / sum(_rows) FILTER (WHERE _check = -1) > {check.max_share}D)"
        )
    if isinstance(check, RowCheck | RowAssertion):
        return F.expr(flagged_count)
    if isinstance(check, UniqueCombination):
        return F.expr(f"count_if(_check = {idx} AND _rows > 1)")
    has_value = " AND ".join(
        [f"_check = {idx}", *(f"{slot} IS NOT NULL" for slot in slots)]
    )
    if isinstance(check, AcceptedValues):
        return F.count_if(F.expr(has_value) & ~F.col(slots[0]).isin(*check.values))
    if isinstance(check, Relationship):
        return F.expr(f"sum(_rows) FILTER (WHERE {has_value} AND NOT _has_parent)")
    return F.expr(f"count_if({has_value} AND _rows > 1)")
