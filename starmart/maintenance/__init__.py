"""Incremental table maintenance without a full rebuild: merges, appends, corrections and refreshes."""
