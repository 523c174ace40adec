"""Incremental updates to derived tables, rebuilding only the rows affected by a new extract."""
