"""Helpers for comparing Spark and DuckDB results and inspecting query plans."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame

from tillhouse.sources.tables import EXTRACT_TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def explain_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` text. Avoids stdout capture, which is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def find_scans(plans: list[str], path_part: str) -> list[str]:
    """Return the file scan nodes in ``plans`` whose path contains ``path_part``."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [node for node in nodes if "Location:" in node and path_part in node]


def find_shuffles(plans: list[str], column: str) -> list[str]:
    """Return the Exchange nodes in ``plans`` that shuffle ``column``."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [node for node in nodes if ") Exchange\n" in node and f"{column}#" in node]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Return each shuffle's row count to three significant digits. Collect ``df`` first."""
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_plan(df))
    return list(map(float, counts))


def spark_result(df: DataFrame) -> tuple[list, Counter]:
    """Return the column names and types, and the count of each distinct row."""
    return df.dtypes, Counter(map(tuple, df.collect()))


def sql_result(extracts_dir: str, sql: str) -> tuple[list, Counter]:
    """Run DuckDB SQL over the extracts and return the result in ``spark_result`` format."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            path = Path(extracts_dir, f"{table.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in result.types)
        spark_types = [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        return list(zip(result.columns, spark_types)), Counter(result.fetchall())


def reference_connected_components(nodes, edges) -> list[tuple]:
    """Return each node with its component's smallest node and size, computed with Python sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )
