"""Data quality checks, audits, and publishing a table only when its checks pass."""
