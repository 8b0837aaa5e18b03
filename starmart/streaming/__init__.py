"""Incremental table updates from streams, with exact results despite late or duplicate rows."""
