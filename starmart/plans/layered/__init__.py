"""The layered star schema, with hashed surrogate keys and no deduplication of source rows.

Duplicate source rows are kept and fan out in joins, and lines with no matching order, product or
merchant are dropped. The checks in ``starmart.quality`` measure both effects.
"""
