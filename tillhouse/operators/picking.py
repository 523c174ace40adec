"""Deduplicate rows by key and select values by weighted rank."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from tillhouse.operators.ranges import log_bucket
from tillhouse.storage.scratch import materialize

HISTOGRAM_BUCKETS = 4_096


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Tied rows must be exact duplicates.

    Spark also applies the rank filter before the shuffle, so each task emits one row per key
    however often the key repeats. On wide rows this is faster than an aggregation.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(desc(version_col)))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the row with the lowest ``order_cols`` per key. Tied rows must be exact duplicates.

    Using an aggregation tells the optimizer that the keys are unique, so it can eliminate a left
    join to the result from any query that uses none of its columns.
    """
    return _deduplicate_by_key(df, key_cols, min_by, order_cols)


def last_per_key(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the row with the highest ``order_cols`` per key; see ``first_per_key``."""
    return _deduplicate_by_key(df, key_cols, max_by, order_cols)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[..., Column],
    order_cols: Sequence[str],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key_cols))
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(values, struct(*order_cols)).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*")


def value_at_rank(
    df: DataFrame, column: str, weight: str, rank_for: Callable[[int], int]
) -> int | None:
    """Return the id at zero-based weighted rank ``rank_for(total_weight)``, in ascending order.

    Sorting with a large offset would send that many rows from every partition to a single task.
    Instead, a few fixed-size histograms narrow the id range to a single value. The first uses a
    logarithmic scale, which avoids an extra pass to find the initial range.
    """
    value = col(column)
    weighted = materialize(df.select(column, weight).where(value.isNotNull()))

    def collect_histogram(
        subset: DataFrame, bucket: Column
    ) -> list[tuple[int, int, int]]:
        buckets = subset.groupBy(bucket).agg(F.min(value), F.max(value), F.sum(weight))
        return sorted(row[1:] for row in buckets.collect())

    buckets = collect_histogram(weighted, log_bucket(value))
    total_weight = sum(bucket_weight for _, _, bucket_weight in buckets)
    rank = rank_for(total_weight)
    if not 0 <= rank < total_weight:
        return None
    while True:
        for low, high, bucket_weight in buckets:
            if rank < bucket_weight:
                break
            rank -= bucket_weight
        if low == high:
            return low
        width = (high - low) // HISTOGRAM_BUCKETS + 1
        bucket = call_function("div", value - low, lit(width))
        buckets = collect_histogram(weighted.where(value.between(low, high)), bucket)
