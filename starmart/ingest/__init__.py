"""Data ingestion: CSV exports, delivered files, and validation against source constraints."""
