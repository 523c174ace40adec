"""Compare DataFrames by row-level diff, order-independent checksum or printable fingerprint."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, StructField

FINGERPRINT_DIGITS = 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def diff_by_key(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two DataFrames. Keys must be unique in each.

    ``problem`` is 'missing' (only expected), 'extra' (only actual) or 'different'. The structs
    ``expected`` and ``actual`` hold each side's non-key columns and are null for an absent side.
    """
    values = struct(*(name for name in expected.columns if name not in keys))
    joined = expected.select(*keys, values.alias("expected")).join(
        actual.select(*keys, values.alias("actual")), list(keys), "full"
    )
    diff_type = (
        when(col("actual").isNull(), "missing")
        .when(col("expected").isNull(), "extra")
        .otherwise("different")
    )
    is_mismatch = ~col("expected").eqNullSafe(col("actual"))
    return joined.where(is_mismatch).select(
        *keys, diff_type.alias("problem"), "expected", "actual"
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows in the symmetric difference of two DataFrames (null-safe)."""
    combined = before.withColumn("_side", lit(0)).unionByName(
        after.withColumn("_side", lit(1))
    )
    flagged = combined.groupBy(*before.columns).agg(
        (F.min("_side") == F.max("_side")).alias("_one")
    )
    return flagged.where("_one").drop("_one")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-safe 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    hash_inputs = [f"`{name}`, `{name}` IS NULL" for name in columns]
    return expr(f"xxhash64({', '.join(hash_inputs)})")


def compute_row_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce each row to its keys and a row hash to minimise shuffle size."""
    return df.select(*keys, row_hash(df.columns).alias("digest"))


def check_rows_equal(
    first: DataFrame, second: DataFrame, /, **metrics: Column
) -> DataFrame:
    """Return one row with both row counts and a ``same`` flag for order-independent equality.

    Matching rows cancel out when their hashes are XORed, so no rows are shuffled. Duplicates within
    one DataFrame would also cancel, so the hashes are summed too, truncated to avoid overflow.

    ``metrics`` are aggregates over ``first`` to compute in the same pass. They must ignore nulls.
    """

    def hash_rows(df: DataFrame, sign: int, *extra_columns: str) -> DataFrame:
        digest = row_hash(first.columns)
        return df.select(
            digest.alias("_hash"), lit(sign).alias("_sign"), *extra_columns
        )

    first_hashes = hash_rows(first, 1, "*") if metrics else hash_rows(first, 1)
    hashes = first_hashes.unionByName(hash_rows(second, -1), allowMissingColumns=True)
    mismatch_sql = (
        "sum(_sign) != 0 OR bit_xor(_hash) != 0 OR sum(_sign * (_hash >> 44)) != 0"
    )
    return hashes.select(
        expr("count_if(_sign > 0) AS first_rows"),
        expr("count_if(_sign < 0) AS second_rows"),
        expr(f"({mismatch_sql}) IS NOT TRUE AS same"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )


def fingerprints(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and a short MD5 ``fingerprint`` for each ``result_name``.

    Other tools can reproduce the fingerprint: rows are sorted, values are joined by '|' and rows
    by newlines. MD5 is sequential, so each result is concatenated in a single task. This suits
    reports whose size is bounded by their date range. For tables, use ``check_rows_equal``.
    """
    return union_all(
        _compute_fingerprint(name, result) for name, result in results.items()
    )


def _compute_fingerprint(name: str, result: DataFrame) -> DataFrame:
    line = concat_ws("|", *map(_as_text, result.schema)).alias("_line")
    lines = sort_array(collect_list(struct(*result.columns, line)))["_line"]
    return result.select(
        lit(name).alias("result_name"),
        count("*").alias("row_count"),
        md5(array_join(lines, "\n")).substr(1, FINGERPRINT_DIGITS).alias("fingerprint"),
    )


def _as_text(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        value = bround(value, 2).cast("decimal(38,2)")
    return coalesce(value.cast("string"), lit("NULL"))
