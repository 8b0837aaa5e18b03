"""The warehouse's models, as lazy DataFrame plans.

Two star schemas are built from the same staging layer. ``layered`` has hashed keys and preserves
source rows as is, including duplicates. ``conformed`` has integer keys, deduplicates rows, and
maps unmatched rows to unknown members.
"""
