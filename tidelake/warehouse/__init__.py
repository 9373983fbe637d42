"""Warehouse tables stored as plain Parquet files with atomic commits."""

from tidelake.warehouse.snapshot import MissingTable, Snapshot

__all__ = ["MissingTable", "Snapshot"]
