"""The shop's source tables, with readers for Parquet extracts and the live database."""
