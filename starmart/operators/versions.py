"""Slowly changing dimensions (SCD), built from full extracts dated by ``extracted_on``.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A change in a
*tracked* column closes the current version and opens another (type 2). A change in any other
column overwrites the current version (type 1). Comparisons are null-safe, and a key that is missing
from an extract stays current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.codes import OPEN_END_DATE
from starmart.functions.columns import sql_exprs, fill_null
from starmart.operators.frames import union_all

_CURRENT_VERSION_EXPRS = (f"DATE '{OPEN_END_DATE}' AS valid_to", "true AS is_current")


def create_empty_history(extracts: DataFrame, key: str) -> DataFrame:
    """Return an empty history with the schema that merging ``extracts`` into it produces."""
    return extracts.filter("false").selectExpr(
        key,
        "extracted_on AS valid_from",
        *_CURRENT_VERSION_EXPRS,
        *_get_attribute_columns(extracts, key),
    )


def merge_extract(
    current: DataFrame, extract: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge one extract into the ``current`` versions. Extract rows that share a key must be exact duplicates.

    Returns the versions that the extract closes and all that are current afterwards. Previously
    closed versions are not needed, so the cost is one shuffle regardless of the history's length.
    """
    attributes_struct = f"struct({', '.join(_get_attribute_columns(extract, key))})"
    merge_inputs = [
        current.selectExpr(key, "valid_from", f"{attributes_struct} AS old"),
        extract.selectExpr(key, "extracted_on", f"{attributes_struct} AS new"),
    ]
    old_and_new = (
        union_all(merge_inputs, fill_missing=True)
        .groupBy(key)
        .agg(
            *sql_exprs(
                *(
                    f"max({name}) AS {name}"
                    for name in ("valid_from", "old", "extracted_on", "new")
                )
            )
        )
    )
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in tracked_columns
    )
    current_fields = ", ".join(_CURRENT_VERSION_EXPRS)
    upserted_version = f"struct(coalesce(valid_from, extracted_on) AS valid_from, {current_fields}, coalesce(new, old) AS state)"
    closed_version = "struct(valid_from, extracted_on AS valid_to, false AS is_current, old AS state)"
    new_version = f"struct(extracted_on AS valid_from, {current_fields}, new AS state)"
    versions = f"if(old IS NULL OR new IS NULL OR {is_unchanged}, array({upserted_version}), array({closed_version}, {new_version}))"
    return old_and_new.selectExpr(key, f"inline({versions})").select(
        key, "valid_from", "valid_to", "is_current", "state.*"
    )


def build_history_from_extracts(
    extracts: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    overwritten_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the full history in one pass, equivalent to merging the extracts one at a time.

    Versions are numbered from 1 per key. Rows are deduplicated first, so that a key's window holds
    one row per extract even if a row was loaded more than once.
    """
    key_window = Window.partitionBy(key).orderBy("extracted_on")
    tracked_struct = F.struct(*tracked_columns)
    flagged = (
        extracts.select(key, "extracted_on", *tracked_columns, *overwritten_columns)
        .distinct()
        .withColumns(
            {
                "first_day": F.first("extracted_on").over(key_window),
                "next_day": F.lead("extracted_on").over(key_window),
                "ends_version": ~tracked_struct.eqNullSafe(
                    F.lead(tracked_struct).over(key_window)
                ),
            }
        )
    )
    # A version's last row holds its final values, and each version starts where the previous one ended.
    return flagged.filter("ends_version").select(
        key,
        F.row_number().over(key_window).alias("version_no"),
        F.coalesce(F.lag("next_day").over(key_window), "first_day").alias("valid_from"),
        fill_null("next_day", OPEN_END_DATE).alias("valid_to"),
        F.isnull("next_day").alias("is_current"),
        *tracked_columns,
        *overwritten_columns,
    )


def _get_attribute_columns(extracts: DataFrame, key: str) -> list[str]:
    return [name for name in extracts.columns if name not in (key, "extracted_on")]
