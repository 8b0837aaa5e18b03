"""Upstream and downstream model lineage across multiple teams' warehouses."""
