"""Readers for source tables and incoming files, and storage for warehouse tables."""
