"""Incrementally maintain an SCD Type 2 history table from dated full extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import sql_exprs
from starmart.operators.versions import create_empty_history, merge_extract
from starmart.sources.store import CommitMarker, Table

# A change to a tracked column creates a new version. Other columns are overwritten in place.
MERCHANT_TRACKED_COLUMNS = ("merchant_name", "merchant_tier", "commission_pct")
PRODUCT_TRACKED_COLUMNS = ("list_price", "status")


class InvalidExtractError(ValueError):
    """Raised when applying an extract would make the history ambiguous or change it retroactively."""


def get_applied_dates(history: Table) -> list[date]:
    """Return the dates of all applied extracts in ascending order."""
    return sorted(map(date.fromisoformat, history.mark() or ()))


def validate_extract_date(history: Table, extract_date: date) -> None:
    if (applied_dates := get_applied_dates(history)) and extract_date < applied_dates[
        -1
    ]:
        raise InvalidExtractError(
            f"the extract of {extract_date} is older than the history, which reaches {applied_dates[-1]}"
        )


def apply_extracts(
    history: Table, extracts: DataFrame, key: str, tracked: Sequence[str]
) -> None:
    """Merge extracts into the history table in ``extracted_on`` order, with one commit per extract.

    The commit marker stores a checksum of each applied extract, and only matching extracts are skipped.
    An extract is rejected if it has conflicting rows for a key, differs from the one already applied
    for its date, or is new but predates the latest applied extract. Earlier commits are not rolled back.
    """
    applied_checksums = dict(history.mark() or {})
    for extract_date, conflicting_key, checksum in _profile_extracts(extracts, key):
        if conflicting_key is not None:
            raise InvalidExtractError(
                f"the extract of {extract_date} has different rows for {key} {conflicting_key}"
            )
        if extract_date.isoformat() not in applied_checksums:
            validate_extract_date(history, extract_date)
            applied_checksums[extract_date.isoformat()] = checksum
            _merge_extract(
                history,
                extracts.filter(F.col("extracted_on") == extract_date),
                key,
                tracked,
                applied_checksums,
            )
        elif applied_checksums[extract_date.isoformat()] != checksum:
            raise InvalidExtractError(
                f"the extract of {extract_date} differs from the one already applied for that day"
            )
    if not history.exists():
        # There were no extracts. Write an empty history so readers don't fail on a missing table.
        history.replace(create_empty_history(extracts, key), partition_by="is_current")


def _profile_extracts(extracts: DataFrame, key: str) -> list[tuple[date, object, int]]:
    """Return each extract's date, a key with conflicting rows (or None), and a checksum of its rows."""
    row_struct = f"struct({', '.join(sorted(extracts.columns))})"
    per_key_df = extracts.groupBy("extracted_on", key).agg(
        *sql_exprs(f"min({row_struct}) AS low", f"max({row_struct}) AS high")
    )
    agg_exprs = sql_exprs(
        f"min({key}) FILTER (WHERE low != high)", "bit_xor(xxhash64(to_json(low)))"
    )
    return sorted(
        tuple(row)
        for row in per_key_df.groupBy("extracted_on").agg(*agg_exprs).collect()
    )


def _merge_extract(
    history: Table,
    extract_df: DataFrame,
    key: str,
    tracked: Sequence[str],
    commit_marker: CommitMarker,
) -> None:
    """Merge one extract, reading and rewriting only the current partition. Closed versions are append-only."""
    current_df = (
        history.read().filter("is_current")
        if history.exists()
        else create_empty_history(extract_df, key)
    )
    history.append(
        merge_extract(current_df, extract_df, key, tracked),
        "is_current",
        commit_marker,
        replacing={"true"},
    )
