"""Hashed surrogate keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.codes import NULL_PLACEHOLDER
from starmart.functions.columns import ColumnOrName, as_column, fill_null


def concat_key_fields(*fields: ColumnOrName) -> Column:
    """Concatenate the fields as strings separated by ``|``, replacing nulls with ``_null_``."""
    return F.concat_ws(
        "|",
        *(
            fill_null(as_column(field).cast("string"), NULL_PLACEHOLDER)
            for field in fields
        ),
    )


def surrogate_key(*fields: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 hash of a business key.

    The key depends only on its own row, so it needs no shuffle and is stable across rebuilds. Floating-point
    fields fail the query because engines format them differently. The optimiser constant-folds this type check.
    """
    has_float_field = reduce(
        or_, (F.typeof(field).isin("float", "double") for field in fields)
    )
    type_error = F.raise_error(
        "a surrogate key cannot be made of floating-point fields"
    )
    return F.when(has_float_field, type_error).otherwise(
        F.md5(concat_key_fields(*fields))
    )


def compress_key(key: str, business_key: str) -> Column:
    """Encode ``key`` as an empty string when it equals the hash of ``business_key``, to reduce shuffle size.

    Other keys are prefixed with ``=`` so that ``decompress_key`` can restore every key losslessly.
    """
    return F.when(F.col(key) == surrogate_key(business_key), "").otherwise(
        F.concat(F.lit("="), key)
    )


def decompress_key(key: str, business_key: str) -> Column:
    """Restore a key encoded by ``compress_key``."""
    return F.when(F.col(key) == "", surrogate_key(business_key)).otherwise(
        F.substr(F.col(key), F.lit(2))
    )


def binary_key_sql(key_expr: str) -> str:
    """Return SQL for an equality-preserving binary encoding of a string key, about half the size for hashed keys."""
    is_hash = (
        f"octet_length({key_expr}) = 32 AND lower(hex(unhex({key_expr}))) = {key_expr}"
    )
    return f"if({is_hash}, concat(X'01', unhex({key_expr})), concat(X'00', binary({key_expr})))"
