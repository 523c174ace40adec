"""Warehouse storage: versioned Parquet tables, control records and exports."""
