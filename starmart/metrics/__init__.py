"""Metrics layer: each metric is defined once and can be evaluated with any grouping and filter."""
