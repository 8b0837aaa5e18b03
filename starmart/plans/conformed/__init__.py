"""The conformed star schema: integer keys, one row per grain, and an unknown member in each dimension.

Source rows are deduplicated. A row with no matching date, shopper, merchant, product or payment
method is assigned key -1, so every join preserves totals.
"""
