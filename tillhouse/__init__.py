"""A layered data warehouse for an online shop, written as PySpark jobs over Parquet."""
